"""Tests comparing line deduplication with all-pairs search, and bit-parallel edit distance with the full DP table."""

import random

import pytest

from riskloom.llm.edit_distance import banded_levenshtein
from riskloom.llm.joins import with_partner
from riskloom.llm.lines import (
    deduplicate_lines,
    remove_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm.support import collect_by_id, make_corpus, table

LETTERS = "abcé語🙂"


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def mutate_text(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_levenshtein_is_exact_up_to_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 9, 90])))
        for _ in range(500)
    ]
    pairs = table(
        spark,
        [(text, mutate_text(rng, text, rng.randint(0, 9))) for text in texts],
        "a string, b string",
    )
    for left, right, distance in pairs.selectExpr(
        "*", banded_levenshtein("a", "b", max_edits)
    ).collect():
        assert distance == min(levenshtein(left, right), max_edits + 1)


@pytest.mark.parametrize("max_edits", [2, 3])
def test_removes_only_exact_and_near_duplicates_of_earlier_lines(spark, max_edits):
    rng = random.Random(5)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (5, 19, 21, 22, 23, 30, 41)
    ]
    docs = [
        [mutate_text(rng, rng.choice(base_lines), rng.randint(0, 6)) for _ in range(5)]
        for _ in range(50)
    ]

    def is_duplicate(left, right):
        comparable = (
            min(len(left), len(right)) >= 20
            and abs(len(left) - len(right)) <= max_edits
        )
        return left == right or (comparable and levenshtein(left, right) <= max_edits)

    actual = collect_by_id(
        deduplicate_lines(
            make_corpus(spark, ["\n".join(lines) for lines in docs]),
            max_edits,
            tile_rows=3,
        )
    )
    seen = []
    for doc_id, lines in enumerate(docs):
        expected = [
            line
            for i, line in enumerate(lines)
            if not (line and any(is_duplicate(line, x) for x in seen + lines[:i]))
        ]
        assert actual[doc_id].text == "\n".join(expected)
        assert actual[doc_id].n_exact_lines + actual[doc_id].n_near_lines == len(
            lines
        ) - len(expected)
        seen += lines
    assert sum(row.n_near_lines for row in actual.values()) > 30


def test_templated_line_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    fields = (
        ["".join(rng.choices(LETTERS, k=rng.randint(2, 4))) for _ in range(2)]
        for _ in range(130)
    )
    lines = [f"order {number} left our store on {day}." for number, day in fields]
    lines += [
        mutate_text(rng, line, rng.randint(1, 3)).strip()
        for line in rng.sample(lines, 40)
    ]
    rng.shuffle(lines)
    expected = {
        i
        for i, line in enumerate(lines)
        if any(levenshtein(line, other) <= 2 for other in lines[:i])
    }
    assert (
        set(collect_by_id(find_duplicate_lines(make_corpus(spark, lines), tile_rows=4)))
        == expected
    )
    assert 25 < len(expected) < 120


def test_comparison_count_scales_linearly_for_templated_lines(spark, monkeypatch):
    rng, comparisons = random.Random(7), []

    def count_comparisons(later_df, earlier_df, *args):
        bucket_sizes = (
            later_df.groupBy("bucket")
            .count()
            .join(earlier_df.groupBy("bucket").count().toDF("bucket", "met"), "bucket")
        )
        comparisons[-1] += bucket_sizes.selectExpr(
            "coalesce(sum(count * met), 0)"
        ).first()[0]
        return with_partner(later_df, earlier_df, *args)

    monkeypatch.setattr("riskloom.llm.lines.with_partner", count_comparisons)
    for n_lines in (4_000, 8_000):
        comparisons.append(0)
        lines = [
            f"Thank you for your order, whose number is {rng.getrandbits(80):020x}"
            for _ in range(n_lines)
        ]
        assert find_duplicate_lines(make_corpus(spark, lines)).isEmpty()
    assert comparisons[1] < 2.2 * comparisons[0] and comparisons[1] < 5 * 8_000


def test_preserves_blank_lines_and_drops_emptied_documents(spark):
    rows = [
        (1, "menu\n\nfirst\n", 12),
        (2, " menu\r\n\nsecond", 14),
        (3, "first\n\nmenu", 11),
    ]
    rows += [(4, None, None), (5, "", 0)]
    deduplicated_df = remove_duplicate_lines(
        table(spark, rows, "doc_id long, text string, n_chars int")
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        rows[0],
        (2, "\nsecond", 7),
        rows[3],
        rows[4],
    ]
