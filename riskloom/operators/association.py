"""Association statistics between numeric features and a binary target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.expressions import clip, round_for_comparison
from riskloom.functions.tails import (
    correlation_p_value,
    kolmogorov_p_value,
    normal_two_sided_p_value,
)
from riskloom.operators.distribution import (
    FEATURE_KEY,
    with_cumulative_sums,
    percentile_expr,
    percentile_neighbour_exprs,
)
from riskloom.operators.frames import aggregate, with_columns

# Aggregate expressions over a distribution weighted by `events` and `others`; null unless both classes are present.
ROC_AUC = "try_divide(sum(events * (others_below + others / 2)), double(sum(events)) * sum(others))"
KS_STATISTIC = "max(abs(try_divide(events_below + events, events_total) - try_divide(others_below + others, others_total)))"


def with_non_event_counts(distribution_df: DataFrame) -> DataFrame:
    """Add the non-event count ``others`` (``n - events``) and its ``_below`` and ``_total`` columns."""
    return with_columns(
        distribution_df,
        {
            f"others{suffix}": f"n{suffix} - events{suffix}"
            for suffix in ("", "_below", "_total")
        },
    )


def _aggregate_association_stats(distribution_df: DataFrame) -> DataFrame:
    """Aggregate value and rank statistics in one branch of the query plan, so the distribution is sorted only once."""
    # Rounding preserves order, so the ties it creates are adjacent and need no second sort.
    tie_agg_exprs = {
        "value_shift": "sum(events * deviation)",
        "value_squares": "sum(n * deviation * deviation)",
    }
    class_agg_exprs = {}
    for weight in ("n", "events"):
        tie_agg_exprs |= {
            weight: f"sum({weight})",
            f"{weight}_below": f"min({weight}_below)",
            f"{weight}_total": f"max({weight}_total)",
        }
    for weight, class_name in (("events", "default"), ("others", "non_default")):
        low_expr, high_expr = percentile_neighbour_exprs(50, weight)
        tie_agg_exprs |= {
            f"{weight}_mass": f"sum({weight} * value)",
            f"{weight}_low": low_expr,
            f"{weight}_high": high_expr,
        }
        class_agg_exprs[f"n_{class_name}"] = f"sum({weight})"
        class_agg_exprs[f"mean_{class_name}"] = (
            f"try_divide(sum({weight}_mass), sum({weight}))"
        )
        class_agg_exprs[f"median_{class_name}"] = percentile_expr(
            50, weight, (f"min({weight}_low)", f"min({weight}_high)")
        )
    values_df = with_columns(
        with_non_event_counts(distribution_df),
        {
            "deviation": "value - mass_total / n_total",
            "tie": round_for_comparison("value"),
        },
    )
    ties_df = with_non_event_counts(
        aggregate(values_df, ["feature", "tie"], tie_agg_exprs)
    )
    return aggregate(
        with_columns(ties_df, {"centred_rank": "n_below + (n - n_total) / 2"}),
        FEATURE_KEY,
        {
            **class_agg_exprs,
            "value_shift": "sum(value_shift)",
            "value_squares": "sum(value_squares)",
            "unique_count": "count(*)",
            "rank_auc": ROC_AUC,
            "ks_statistic": KS_STATISTIC,
            "rank_shift": "sum(events * centred_rank)",
            "rank_squares": "sum(n * centred_rank * centred_rank)",
        },
    )


def compute_numeric_association(counts_df: DataFrame) -> DataFrame:
    """Compute class means and medians, target correlations and two rank tests for each feature that has values.

    The Pearson (point-biserial) and Spearman correlations, the Mann-Whitney test with tie and continuity
    corrections and the two-sample Kolmogorov-Smirnov test are all derived from the same distribution. Ranks
    use values rounded to 9 decimals, and ties receive their average rank.
    """
    distribution_df = with_cumulative_sums(
        with_columns(counts_df, {"mass": "n * value"}),
        FEATURE_KEY,
        ["n", "events", "mass"],
    )
    aggregated_df = with_columns(
        _aggregate_association_stats(distribution_df),
        {
            "n_used": "n_default + n_non_default",
            "class_squares": "double(n_default) * n_non_default / n_used",
        },
    )
    rank_sum_stddev_expr = "sqrt(try_divide(class_squares * rank_squares, n_used - 1))"
    stats_df = with_columns(
        aggregated_df,
        {
            "pearson": clip(
                "try_divide(value_shift, sqrt(value_squares * class_squares))",
                -1.0,
                1.0,
            ),
            "spearman": clip(
                "try_divide(rank_shift, sqrt(rank_squares * class_squares))", -1.0, 1.0
            ),
            "cliffs_delta": "2 * rank_auc - 1",
            "z": f"coalesce(try_divide(greatest(abs(rank_shift) - 0.5D, 0D), {rank_sum_stddev_expr}), 0D)",
            "scaled_gap": "ks_statistic * sqrt(class_squares)",
        },
    )
    p_value_exprs = {
        "pearson_p_value": correlation_p_value("pearson", "n_used"),
        "mannwhitney_p_value": f"IF(rank_auc IS NULL, NULL, {normal_two_sided_p_value('z')})",
        "ks_p_value": kolmogorov_p_value("scaled_gap"),
    }
    intermediate_cols = [
        "value_shift",
        "value_squares",
        "rank_shift",
        "rank_squares",
        "class_squares",
        "z",
        "scaled_gap",
    ]
    return with_columns(stats_df, p_value_exprs).drop(*intermediate_cols)
