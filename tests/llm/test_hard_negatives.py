"""Tests comparing hard negative mining with a brute-force search of each score window."""

import math
import random

import pytest

from riskloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import table
from tests.support import physical_plan

VECTOR_SCHEMA = "vec_id long, label string, embedding array<double>"
INVALID_ROWS = [
    (None, "a", [1.0]),
    (1000, None, [1.0]),
    (1010, "a", None),
    (1020, "a", [1.0, None]),
    (1030, "b", [math.nan]),
    (1040, "b", [-math.inf, 1.0]),
]


def brute_force_hard_negatives(rows, config):
    rows = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    results = []
    for anchor_id, label, vector in (row for row in rows if row[0] % 10 == 0):
        candidates = (row for row in rows if row[0] != anchor_id)
        ranked = sorted(
            (-sum(map(int.__mul__, vector, other)), vec_id, other_label)
            for vec_id, other_label, other in candidates
        )
        for negated_score, positive_id, _ in [
            entry for entry in ranked if entry[2] == label
        ][: config.positives]:
            window = range(
                -negated_score * config.lower_percent,
                -negated_score * config.upper_percent + 1,
            )
            negatives = [
                entry
                for entry in ranked
                if entry[2] != label and -100 * entry[0] in window
            ][: config.negatives]
            results += [
                (anchor_id, positive_id, rank, vec_id, -negated_score, -score)
                for rank, (score, vec_id, _) in enumerate(negatives, 1)
            ]
    return sorted(results)


def run_mining(spark, rows, config=MiningConfig()):
    vectors = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score", "0 AS x", "0 AS tile"
    )
    return mine_hard_negatives(vectors, "vec_id % 10 = 0", config)


@pytest.mark.parametrize(
    ("size", "mining"),
    [
        (1.0, MiningConfig()),
        (
            1.0,
            MiningConfig(
                positives=3,
                negatives=2,
                lower_percent=30,
                upper_percent=95,
                scale=3,
                tile_components=100,
            ),
        ),
        (3e5, MiningConfig(lower_percent=0)),
    ],
)
def test_mining_matches_brute_force(spark, size, mining):
    """Cover a vector shared by a third of the rows, labels with one or two rows, and short and empty vectors."""
    rng = random.Random(12)
    rows = [
        (
            vec_id,
            rng.choice("aabc"),
            [size * (0.5 if vec_id % 3 == 0 else rng.uniform(-1, 1)) for _ in range(4)],
        )
        for vec_id in range(-20, 280)
    ]
    rows += [
        (300, "alone", [size]),
        (310, "pair", [0.0, size]),
        (311, "pair", [0.0, size * 0.9]),
        (320, "a", []),
    ]
    expected = brute_force_hard_negatives(rows, mining)
    result = run_mining(
        spark, [*rows, *rows[:40], (0, "z", [9.0]), *INVALID_ROWS], mining
    )
    assert sorted(result.collect()) == expected and len(expected) > 100
    assert "Cartesian" not in physical_plan(
        result
    ) and "NestedLoop" not in physical_plan(result)


def test_window_bounds_are_inclusive_and_full_slot_does_not_mask_lower_slots(spark):
    scores = {
        "a": {1: 100, 2: 50, 3: -10},
        "b": {
            11: 101,
            12: 100,
            **dict.fromkeys(range(13, 20), 80),
            21: 50,
            22: 40,
            23: 39,
            24: -9,
        },
    }
    rows = [
        (vec_id, label, [float(x)])
        for label, scores_by_id in scores.items()
        for vec_id, x in scores_by_id.items()
    ]
    actual = (
        run_mining(spark, [(0, "a", [1.0]), *rows], MiningConfig(scale=1))
        .orderBy("positive_id", "rank")
        .collect()
    )
    assert [row.positive_id for row in actual] == [1] * 5 + [2] * 2
    assert [row.negative_id for row in actual] == [12, 13, 14, 15, 16, 21, 22]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        INVALID_ROWS,
        [(1, "a", [1.0]), (2, "b", [1.0])],
        [(0, "a", [1.0]), (2, "a", [1.0])],
    ],
)
def test_returns_no_negatives_without_valid_rows_anchors_or_other_labels(spark, rows):
    assert run_mining(spark, rows).collect() == []


def test_raises_on_score_overflow(spark):
    with pytest.raises(OverflowError, match="64 bits"):
        run_mining(spark, [(10, "a", [1e30])])
