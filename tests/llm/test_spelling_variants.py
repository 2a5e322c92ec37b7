"""Tests for spelling variant grouping against a brute-force reference. All words and misspellings are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.position_index import PositionIndex, build_bitsets
from riskloom.llm.spelling_variants import (
    VariantConfig,
    assign_blocks,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.support import table


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def make_occurrences(spark, counts):
    counts_df = table(spark, counts.items(), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "n", "'mine' AS block"
    )


@given(st.integers(1, 4), st.data())
def test_position_index_finds_exactly_the_words_one_edit_away(width, data):
    words = data.draw(
        st.lists(
            st.text("abc", min_size=width, max_size=width + 1), min_size=1, max_size=70
        )
    )
    code_points = np.array(
        [list(map(ord, word.ljust(width + 1, "a"))) for word in words]
    )
    index = PositionIndex(code_points, np.array([len(word) > width for word in words]))
    matches = index.search(
        slice(None),
        build_bitsets(np.zeros(len(words), int), 1).repeat(len(words), axis=0),
    ).one_edit
    expected = [
        [
            is_one_edit_apart(left, right) and width in (len(left), len(right))
            for right in words
        ]
        for left in words
    ]
    assert (
        np.unpackbits(
            matches.view(np.uint8), axis=1, count=len(words), bitorder="little"
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "variants",
    [VariantConfig(), VariantConfig(min_chars=1, min_count=1, block_words=3)],
)
def test_forms_roots_and_counts_match_brute_force(spark, variants):
    rng = random.Random(13)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(1500)]
    counts = {word: rng.choice([2, 3, 3, 6, 12, 25]) for word in words}
    chain = {"z" * (5 + step): 3 * 2**step for step in range(11)}
    counts |= {
        **chain,
        "xy" * 1500: 8,
        "xy" * 1499 + "y": 4,
        "xy" * 700 + "q" + "xy" * 800: 3,
        None: 5,
        "": 5,
    }
    eligible_counts = {
        w: n
        for w, n in counts.items()
        if len(w or "") >= variants.min_chars and n >= variants.min_count
    }
    result = sorted(group_variants(make_occurrences(spark, counts), variants).collect())
    assert result == brute_force_variants(eligible_counts)
    assert {row.root for row in result if row.word in chain} == {"z" * 15}


def test_common_prefix_does_not_create_oversized_blocks(spark):
    words = [
        ("sharedstem" + "".join(suffix), 3) for suffix in product("abcdefgh", repeat=4)
    ]
    assignments = assign_blocks(table(spark, words, "word string, n long"), 100)
    sizes = [size for _, size in assignments.groupBy("block").count().collect()]
    assert max(sizes) <= 100 and sum(sizes) <= 10 * len(words)


def test_block_larger_than_page_size_is_fully_searched(spark):
    counts = {"stem" + "".join(suffix): 3 for suffix in product("abcdefg", repeat=4)}
    assert group_variants(make_occurrences(spark, counts)).groupBy(
        "n_near", "form"
    ).count().collect() == [(24, None, 7**4)]


def test_tokenizer_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE, Straße-four×X 12abcde3 ŒUVRES"),
        (None, "again"),
        (None, "again"),
        (2, None),
        (3, ""),
    ]
    docs = table(spark, rows, "doc_id long, text string").selectExpr(
        "*", "0 AS word", "0 AS run"
    )
    words = [row.word for row in extract_word_occurrences(docs).collect()]
    assert words == ["École", "straße", "four×x", "abcde", "uvres", "again", "again"]
    assert group_variants(extract_word_occurrences(docs.limit(0))).collect() == []
