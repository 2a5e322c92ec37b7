"""Corpus-based detection of person names among capitalised word pairs, for names missing from the name lists.

Each mention of a pair casts a vote based on its context: a greeting or speech verb indicates a person, while an article
or a word such as "Street" indicates a non-person. A pair is classified as a name if few mentions vote against it and
its words rarely appear in lower case. A given name's gender is inferred from titles and pronouns near its mentions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import dropwhile, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskloom.functions.expressions import literal
from riskloom.llm.chunks import DOC_KEY_FIELD, map_chunks
from riskloom.llm.entities import (
    CAPITALISED,
    ALL_CAPS,
    NAME_TO_KIND,
    TITLE_TO_KIND,
    NON_PERSON_WORDS,
)
from riskloom.llm.joins import join_lookup, broadcast_if_small
from riskloom.operators.frames import aggregate
from riskloom.runtime import store

# A pair's mean vote (-1 to 1) must exceed MIN_VOTE. At CLEAR_VOTE or above, one of its words may be a common word.
MIN_VOTE, CLEAR_VOTE = -0.25, 0.5
# A word is considered common if at least this fraction of its occurrences are lower case.
COMMON_WORD_THRESHOLD = 1 / 3
# Longer sequences of capitalised words are treated as headlines.
MAX_NAME_WORDS = 4

# Context cues: words that precede a person's name, follow it, or precede a non-person name.
_BEFORE_PERSON = frozenset(
    "ask asked author by called cc colleague contact dear friend hello hi met name signed thanks told".split()
) | {title.lower() for title in TITLE_TO_KIND}
_AFTER_PERSON = frozenset(
    "added asked died explained lives replied said says told who works writes wrote".split()
)
_BEFORE_NON_PERSON = frozenset(
    "a an at das der die ein eine el im in into la le les near our the this un une your".split()
)
_GENDER = {
    "female_name": 1,
    "she": 1,
    "her": 1,
    "male_name": -1,
    "he": -1,
    "his": -1,
    "him": -1,
}

_CAPITALISED_SEQUENCE = regex.compile(
    rf"(?P<word>{CAPITALISED})(?: (?:\p{{Lu}}\. )?(?P<word>{CAPITALISED}))++"
)
_ALTERNATE_NAME_PATTERNS = (
    regex.compile(rf"(?P<family>{CAPITALISED}), (?=(?P<given>{CAPITALISED}))"),
    regex.compile(rf"(?P<given>{ALL_CAPS}) (?=(?P<family>{ALL_CAPS}))"),
)
_WORD_BEFORE = regex.compile(
    rf"(?<=\b(?|(\p{{L}}+)[:,]?|({'|'.join(TITLE_TO_KIND)})\.) )"
)
_WORD_AFTER = regex.compile(r",? (\p{L}+)")
_PRONOUN = regex.compile(r"[^\n]{0,100}?\b([Ss]he|[Hh]er?|[Hh]i[ms])\b")


def find_name_candidates(text: str) -> Iterator[tuple[str, str, int | None, int]]:
    """Yield each candidate's given name, family name, context vote and gender (1 female, -1 male, 0 unknown).

    All-caps and "Family, Given" mentions have no vote: they are classified by the pair's regular mentions.
    """
    for sequence in _CAPITALISED_SEQUENCE.finditer(text):
        before = _WORD_BEFORE.match(text, sequence.start())
        after = _WORD_AFTER.match(text, sequence.end())
        tokens = [before[1] if before else "", *sequence.captures("word")]
        words = list(
            dropwhile(
                lambda word: word.lower() in _BEFORE_PERSON
                or word.lower() in _BEFORE_NON_PERSON,
                tokens[1:],
            )
        )
        cue = tokens[-len(words) - 1]
        is_headline = len(words) > MAX_NAME_WORDS or (
            not cue and text.startswith(".", sequence.end())
        )
        is_non_person = (
            is_headline
            or cue.lower() in _BEFORE_NON_PERSON
            or not NON_PERSON_WORDS.isdisjoint(words)
        )
        is_person = cue.lower() in _BEFORE_PERSON or (
            after is not None and after[1] in _AFTER_PERSON
        )
        pronoun = _PRONOUN.match(text, sequence.end())
        gender = _GENDER.get(TITLE_TO_KIND.get(cue)) or (
            _GENDER[pronoun[1].lower()] if pronoun else 0
        )
        for given, family in dict.fromkeys(pairwise(words)):
            if given != family:
                vote = -1 if is_non_person else int(is_person and family == words[-1])
                yield given, family, vote, _GENDER.get(NAME_TO_KIND.get(given), gender)
    for pattern in _ALTERNATE_NAME_PATTERNS:
        for pair in dict.fromkeys(
            match.group("given", "family") for match in pattern.finditer(text)
        ):
            yield *(
                word.capitalize() if word.isupper() else word for word in pair
            ), None, 0


def _build_candidate_table(texts: DataFrame) -> DataFrame:
    def extract_candidates(chunk: pa.RecordBatch) -> list:
        chunk_texts = chunk.column("text").to_pylist()
        records = [
            (row_idx, *candidate)
            for row_idx, text in enumerate(chunk_texts)
            for candidate in find_name_candidates(text)
        ]
        row_indices, *fields = ([record[i] for record in records] for i in range(5))
        return [
            chunk.column("doc_key").take(pa.array(row_indices, pa.int64())),
            *fields,
        ]

    candidates = map_chunks(
        texts,
        extract_candidates,
        f"{DOC_KEY_FIELD}, given string, family string, vote int, gender int",
    )
    return store(
        candidates.selectExpr(
            "doc_key", "struct(given, family) AS pair", "vote", "gender"
        )
    )


def _find_common_words(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each lower-cased ``word`` from ``pairs`` that often appears in lower case in the corpus."""
    candidate_words = broadcast_if_small(
        pairs.selectExpr(
            "explode(array(given, family, pair.given, pair.family)) AS word"
        ).distinct()
    )
    if candidate_words.isEmpty():
        return candidate_words
    # Match standalone words only: parts of addresses and paths say nothing about a word's usual casing.
    word_pattern = literal(r"(?<!\S)\p{L}++(?=[,.;:!?]?(?!\S))")
    occurrences = texts.selectExpr(
        f"explode(regexp_extract_all(text, {word_pattern}, 0)) AS word"
    )
    # Spark pushes a broadcast semi join below the aggregation; any other semi join runs after it.
    word_counts = aggregate(occurrences, ["word"], {"uses": "count(*)"}).join(
        candidate_words, "word", "left_semi"
    )
    word_counts = word_counts.selectExpr(
        "lower(word) AS word", "uses", "IF(word = lower(word), uses, 0) AS lower_uses"
    )
    lowercase_ratios = aggregate(
        word_counts, ["word"], {"share": "sum(lower_uses) / sum(uses)"}
    )
    return store(
        lowercase_ratios.filter(f"share >= {COMMON_WORD_THRESHOLD}D").select("word")
    )


def learn_names(texts: DataFrame) -> DataFrame:
    """Return ``names``, an array of ``word`` and ``kind`` structs, for each ``doc_key`` whose ``text`` names a person.

    A given name has the same kind across the corpus, falling back to ``given_name`` when its gender cues are tied.
    """
    candidates = _build_candidate_table(texts)
    pairs = aggregate(
        candidates, ["pair"], {"vote": "avg(vote)", "gender": "sum(gender)"}
    ).filter(f"vote > {MIN_VOTE}")
    pairs = store(
        pairs.selectExpr(
            "*", "lower(pair.given) AS given", "lower(pair.family) AS family"
        )
    )
    common_words = _find_common_words(texts, pairs)
    for part in ("given", "family"):
        pairs = join_lookup(
            pairs,
            common_words.selectExpr(f"word AS {part}", f"1 AS ordinary_{part}"),
            part,
            "left",
        )
    person_names = pairs.filter(
        f"coalesce(ordinary_given, 0) + coalesce(ordinary_family, 0) <= int(vote >= {CLEAR_VOTE})"
    )

    kind = "CASE sign(sum(gender)) WHEN 1 THEN 'female_name' WHEN -1 THEN 'male_name' ELSE 'given_name' END"
    person_names = join_lookup(
        person_names, aggregate(person_names, ["given"], {"kind": kind}), "given"
    ).select("pair", "kind")
    name_parts = (
        "stack(2, pair.given, kind, pair.family, 'family_name') AS (word, kind)"
    )
    name_parts = join_lookup(candidates, person_names, "pair").selectExpr(
        "doc_key", name_parts
    )
    # A middle name ends one pair and begins the next. It is treated as a given name because those kinds sort last.
    return aggregate(
        name_parts,
        ["doc_key"],
        {"names": "sort_array(collect_set(struct(word, kind)))"},
    )
