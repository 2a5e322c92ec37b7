"""Tests comparing scaled sketches with full shingle sets."""

import random

import pytest
import xxhash

from riskloom.llm import fingerprints
from tests.llm.support import collect_by_id, make_corpus, generate_words, table

RNG = random.Random(13)
SHORT, LONG, OTHER = (
    " ".join(generate_words(RNG, size)) for size in (600, 30_000, 600)
)


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    actual = collect_by_id(
        fingerprints.sketch_documents(make_corpus(spark, [LONG, "", None]))
    )
    data = LONG.encode()
    hashes = {
        xxhash.xxh64_intdigest(data[i : i + 16], seed=42) - 2**64
        for i in range(len(data) - 15)
    }
    assert actual[0].sketch == sorted(
        value for value in hashes if -(2**63) <= value < -(2**63) + 2**59
    )
    assert actual[1].sketch == actual[2].sketch == []


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rows = [
        (SHORT, LONG + SHORT),
        (SHORT + OTHER, LONG + SHORT),
        (SHORT, LONG),
        ("hi", "hi"),
        ("hi", "ho"),
        (None, ""),
    ]
    comparison_df = fingerprints.compare_texts(
        table(spark, rows, "row string, hashes string"), "row", {"b": "hashes"}
    )
    actual = comparison_df.collect()
    assert [row.contained_in_b for row in actual] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        1,
        0,
        1,
    ]
    assert actual[0].near_b == pytest.approx(600 / 30_600, abs=0.006)
    assert [row.fingerprint == row.b_fingerprint for row in actual] == [
        False,
        False,
        False,
        True,
        False,
        True,
    ]


def test_merges_sketches(spark):
    sketches = fingerprints.sketch_documents(
        make_corpus(spark, [SHORT, OTHER, SHORT + OTHER, LONG, ""])
    )
    collection = fingerprints.build_collection_sketch(
        sketches.filter("doc_key.doc_id < 2")
    )
    actual = collect_by_id(
        fingerprints.estimate_collection_containment(sketches, collection)
    )
    assert [actual[i].containment for i in range(5)] == [
        1,
        1,
        pytest.approx(1, abs=0.02),
        0,
        None,
    ]
    union_expr = fingerprints.merge_sketches(
        fingerprints.sketch("a"), fingerprints.sketch("b")
    )
    pair_df = table(spark, [(SHORT, OTHER)], "a string, b string")
    assert pair_df.selectExpr(union_expr).first()[0] == sorted(
        row.hash for row in collection.collect()
    )
