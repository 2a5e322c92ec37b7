"""Descriptive statistics for numeric columns, all derived from one table of value counts per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.binning import bin_left_closed
from riskloom.functions.expressions import percent, round_for_comparison
from riskloom.operators.distribution import (
    FEATURE_KEY,
    compute_percentiles,
    quantile_bin_expr,
    compute_quantile_edges,
)
from riskloom.operators.frames import aggregate, with_columns, fill_missing_features
from riskloom.runtime import checkpoint

# Percentiles reported by describe(), keyed by output column name.
PERCENTILES = {
    "p1": 1,
    "p5": 5,
    "p25": 25,
    "p50": 50,
    "p75": 75,
    "p90": 90,
    "p95": 95,
    "p99": 99,
    "p999": 99.9,
}

_IS_BINARY = "count_if(value NOT IN (0, 1)) = 0"
_MISSING_COUNT = "sum(IF(value IS NULL, n, 0))"


def profile_value_counts(counts_df: DataFrame) -> DataFrame:
    """Count each feature's missing and distinct values (at 9 decimal places), and flag binary 0/1 features."""
    agg_exprs = {
        "missing_count": _MISSING_COUNT,
        "missing_pct": percent(_MISSING_COUNT, "sum(n)"),
        "unique_count": f"count(DISTINCT {round_for_comparison('value')})",
        "is_binary": _IS_BINARY,
    }
    return aggregate(counts_df, FEATURE_KEY, agg_exprs)


def _shape_statistic_expr(min_samples: int, formula: str) -> str:
    return f"CASE WHEN size < {min_samples} THEN NULL WHEN min_value = max_value THEN 0D ELSE {formula} END"


def describe(
    counts_df: DataFrame, features: Sequence[str] = (), settle: bool = False
) -> DataFrame:
    """Compute counts, range, moments, exact :data:`PERCENTILES` and outlier counts per feature.

    Variance, skewness and excess kurtosis are bias-corrected sample estimates, computed from central moments in
    a second pass. Outliers lie more than 1.5 IQR outside the quartiles. With ``settle``, the outlier and zero
    checks round to 9 decimal places. Every name in ``features`` gets a row even if the input is empty.
    """

    def maybe_round(expr: str) -> str:
        return round_for_comparison(expr) if settle else expr

    non_null_df = counts_df.filter("value IS NOT NULL")
    summary_exprs = {
        "value_count": "sum(n)",
        "sum_value": "sum(n * value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    summary_df = aggregate(non_null_df, FEATURE_KEY, summary_exprs).join(
        broadcast(compute_percentiles(counts_df, FEATURE_KEY, PERCENTILES)), "feature"
    )
    summary_df = checkpoint(
        with_columns(
            summary_df,
            {"mean": "IF(min_value = max_value, min_value, sum_value / value_count)"},
        )
    )
    fences_df = summary_df.selectExpr(
        "feature",
        "mean",
        f"{maybe_round('p25 - 1.5D * (p75 - p25)')} AS low_fence",
        f"{maybe_round('p75 + 1.5D * (p75 - p25)')} AS high_fence",
    )
    moments_df = aggregate(
        non_null_df.join(broadcast(fences_df), "feature"),
        FEATURE_KEY,
        {
            "size": "double(sum(n))",
            **{
                f"m{power}": f"sum(n * pow(value - mean, {power})) / sum(n)"
                for power in (2, 3, 4)
            },
            "outliers_low": f"sum(IF({maybe_round('value')} < low_fence, n, 0))",
            "outliers_high": f"sum(IF({maybe_round('value')} > high_fence, n, 0))",
            "zero_count": f"sum(IF({maybe_round('value')} = 0, n, 0))",
        },
    )
    skewness = "try_divide(m3 * sqrt(size * (size - 1)), pow(m2, 1.5D) * (size - 2))"
    biased_kurtosis = "try_divide(m4, m2 * m2) - 3"
    kurtosis = f"try_divide((size - 1) * ((size + 1) * ({biased_kurtosis}) + 6), (size - 2) * (size - 3))"
    stats_df = with_columns(
        moments_df.join(broadcast(summary_df), "feature"),
        {
            "variance": _shape_statistic_expr(2, "try_divide(m2 * size, size - 1)"),
            "std": "sqrt(variance)",
            "skewness": _shape_statistic_expr(3, skewness),
            "kurtosis": _shape_statistic_expr(4, kurtosis),
        },
    ).drop("size", "m2", "m3", "m4")
    profile_df = profile_value_counts(counts_df).join(
        broadcast(stats_df), "feature", "left"
    )
    if features:
        profile_df = fill_missing_features(profile_df, features)
    return profile_df.fillna(0, ["value_count", "missing_count", "sum_value"])


def skewness_label_expr(skewness: str) -> str:
    """Build an expression that labels skewness by strength and direction."""
    strength = bin_left_closed(
        f"abs({skewness})",
        [0.5, 1.0],
        ["symmetric", "moderate", "strong"],
        missing="unknown",
    )
    direction = f"CASE WHEN {skewness} >= 0.5D THEN '_right' WHEN {skewness} <= -0.5D THEN '_left' ELSE '' END"
    return f"concat({strength}, {direction})"


def compute_modes(counts_df: DataFrame, decimals: int) -> DataFrame:
    """Compute each feature's mode after rounding, choosing the smallest value on ties."""
    rounded_df = with_columns(
        counts_df.filter("value IS NOT NULL"), {"value": f"round(value, {decimals})"}
    )
    merged_df = aggregate(rounded_df, ["feature", "value"], {"n": "sum(n)"})
    return aggregate(
        merged_df, FEATURE_KEY, {"mode_value": "min_by(value, struct(-n, value))"}
    )


def compute_flag_prevalence(counts_df: DataFrame) -> DataFrame:
    """Compute each 0/1 feature's prevalence and its event rate at either value, as percentages."""

    def sum_for_value(value: int, weight: str) -> str:
        return f"sum(IF(value = {value}, {weight}, 0))"

    agg_exprs = {
        "one_count": sum_for_value(1, "n"),
        "zero_count": sum_for_value(0, "n"),
        "missing_count": _MISSING_COUNT,
        "prevalence_pct": percent(
            sum_for_value(1, "n"), f"{sum_for_value(1, 'n')} + {sum_for_value(0, 'n')}"
        ),
        "default_pct_one": percent(sum_for_value(1, "events"), sum_for_value(1, "n")),
        "default_pct_zero": percent(sum_for_value(0, "events"), sum_for_value(0, "n")),
        "is_binary": _IS_BINARY,
    }
    flags_df = (
        aggregate(counts_df, FEATURE_KEY, agg_exprs)
        .filter("is_binary")
        .drop("is_binary")
    )
    return with_columns(flags_df, {"diff_pp": "default_pct_one - default_pct_zero"})


def compute_quantile_event_rates(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the row count, event rate and range of each feature's quantile bins. Ties always share a bin."""
    edges_df = compute_quantile_edges(counts_df, FEATURE_KEY, num_bins)
    values_df = counts_df.filter("value IS NOT NULL").join(
        broadcast(edges_df), "feature"
    )
    return aggregate(
        with_columns(
            values_df, {"quantile_bin": quantile_bin_expr("value", "edges", num_bins)}
        ),
        ["feature", "quantile_bin"],
        {
            "customers": "sum(n)",
            "default_rate": "sum(events) / sum(n)",
            "feature_min": "min(value)",
            "feature_max": "max(value)",
        },
    )
