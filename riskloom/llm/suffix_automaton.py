"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

# Parallel lists indexed by state: transitions, suffix link, longest string length and first document id.
Automaton = tuple[list[dict[Hashable, int]], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[int, Sequence[Hashable]]]) -> Automaton:
    """Build an automaton from ``(doc_id, words)`` pairs in ascending id order, using fewer than two states per word."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [0]
    last = 0
    for doc_id, words in passages:
        # None is a sentinel that never occurs in text, so matches cannot cross passage boundaries.
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return transitions, suffix_links, lengths, first_doc_ids


def find_matching_spans(
    automaton: Automaton, words: Sequence[Hashable], before_doc_id: int, min_words: int
) -> list[list[int]]:
    """Return the start and stop offsets of the maximal spans covered by matches of at least ``min_words`` words.

    Only documents with an id below ``before_doc_id`` can match. A single pass tracks the matching statistic: the
    length of the longest such match ending at the current word.
    """
    transitions, suffix_links, lengths, first_doc_ids = automaton
    spans: list[list[int]] = []
    state = match_length = 0
    for stop, word in enumerate(words, 1):
        while True:
            target = transitions[state].get(word)
            if target is not None and first_doc_ids[target] < before_doc_id:
                state, match_length = target, match_length + 1
                break
            if state == 0:
                break
            state = suffix_links[state]
            match_length = lengths[state]
        if match_length >= min_words:
            if spans and spans[-1][1] >= stop - match_length:
                spans[-1][1] = stop
            else:
                spans.append([stop - match_length, stop])
    return spans
