"""Tests for map-side pre-aggregation of per-column value counts."""

from collections import Counter

from riskloom.operators.distribution import (
    count_array_values,
    preaggregate_value_counts,
)


def test_value_counts_are_preaggregated_per_partition_with_sql_sum_semantics(spark):
    edge_case_expr = "array(0D, -0D, double('nan'), NULL, double('inf'), 7D)[id % 6]"
    df = spark.range(0, 600, 1, 2).selectExpr(
        f"array({edge_case_expr}, id % 2) AS x", "IF(id % 6 = 5, NULL, 1) AS y"
    )
    weights = {"n": "1", "events": "y"}
    assert preaggregate_value_counts(df, "x", 2, weights).count() <= 16
    expected = [
        ("a", 0, 200, 200),
        ("a", None, 300, 300),
        ("a", 7, 100, None),
        ("b", 0, 300, 300),
        ("b", 1, 300, 200),
    ]
    assert Counter(
        map(tuple, count_array_values(df, "x", ["a", "b"], weights).collect())
    ) == Counter(expected)
