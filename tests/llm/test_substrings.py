"""Tests for repeated span removal against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.substrings import ShardingConfig, remove_repeated_spans
from riskloom.llm.suffix_automaton import build_automaton, find_matching_spans
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_words,
)


def brute_force_removals(texts, window_size):
    seen, removed = set(), []
    for words in texts:
        ngrams = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed.append(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram in seen
                for offset in range(window_size)
            }
        )
        seen.update(ngrams)
    return removed


@given(st.lists(st.text("ab", max_size=14), max_size=5), st.integers(1, 5))
def test_automaton_matches_only_earlier_documents(texts, window_size):
    automaton = build_automaton(enumerate(texts))
    spans = [
        find_matching_spans(automaton, text, doc_id, window_size)
        for doc_id, text in enumerate(texts)
    ]
    assert [
        {i for span in doc_spans for i in range(*span)} for doc_spans in spans
    ] == brute_force_removals(texts, window_size)


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(shard_words=500),
        ShardingConfig(
            shard_words=300, broadcast_words=0, stream_words=400, anchor_variants=2
        ),
    ],
    ids=["broadcast", "shuffled and split"],
)
def test_removed_words_match_brute_force(spark, sharding):
    rng = random.Random(4)
    passage = generate_words(rng, 70)
    long_text = generate_words(rng, 3000)
    texts = [
        generate_words(rng, rng.randint(0, 40))
        + passage[rng.randint(0, 25) :]
        + generate_words(rng, 30)
        for _ in range(40)
    ]
    texts += [
        long_text,
        long_text,
        replace_random_words(rng, long_text, 40),
        long_text[100:149],
        long_text[200:250],
        [],
    ]
    texts += [
        ["la"] * 49,
        ["la"] * 300,
        ["la"] * 60,
        ["la", "di"] * 80,
        ["di", "la"] * 30,
        2 * generate_words(rng, 60),
    ]
    rng.shuffle(texts)

    results = collect_by_id(
        remove_repeated_spans(make_corpus(spark, texts), 50, sharding)
    )
    for doc_id, (words, removed_positions) in enumerate(
        zip(texts, brute_force_removals(texts, 50), strict=True)
    ):
        assert (results[doc_id].n_words, results[doc_id].n_removed) == (
            len(words),
            len(removed_positions),
        )
        assert results[doc_id].text.split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_removal_preserves_remaining_whitespace_and_is_case_sensitive(spark):
    results = collect_by_id(
        remove_repeated_spans(
            make_corpus(spark, ["a b c", "x\n\ny a\tb c z  w", "A b c"]), 3
        )
    )
    assert [results[doc_id].text for doc_id in range(3)] == [
        "a b c",
        "x\n\ny z  w",
        "A b c",
    ]
    assert [tuple(span) for span in results[1].spans] == [(2, 5)]
