"""Tests for computing exact percentiles from only the rows near each percentile rank."""

import numpy as np

from riskloom.operators.distribution import (
    is_near_percentiles,
    with_cumulative_sums,
    compute_percentiles,
    value_counts,
)


def test_prefilter_prunes_rows_and_keeps_percentiles_exact(spark):
    sizes = [1, 2, 3, 101, 5000]
    pcts = [0, 1, 35, 50, 99, 100]
    df = (
        spark.range(5000)
        .selectExpr("id", f"explode(array{tuple(sizes)}) AS size")
        .filter("id < size")
    )
    counts = value_counts(df, ["size"], "greatest(id, size DIV 3)", {"n": "1"})
    assert (
        with_cumulative_sums(counts, ["size"])
        .filter("size = 5000")
        .filter(is_near_percentiles(pcts))
        .count()
        <= 202
    )
    actual = sorted(
        compute_percentiles(
            counts, ["size"], {f"p{pct}": pct for pct in pcts}
        ).collect()
    )
    expected = [
        (size, *np.percentile(np.maximum(np.arange(size), size // 3), pcts))
        for size in sizes
    ]
    np.testing.assert_allclose(actual, expected)
