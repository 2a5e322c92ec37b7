"""Frequencies, event rates and association tests for categorical columns.

Feature cardinality is unbounded, so no operator here collects all of a feature's categories in a single task.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, when

from riskloom.functions.expressions import flag, literal, percent, quote_identifier
from riskloom.functions.tails import chi_square_p_value
from riskloom.operators.distribution import FEATURE_KEY, event_weight_exprs
from riskloom.operators.frames import (
    aggregate,
    posexplode_array,
    with_columns,
    explode_records,
    map_positions_to_features,
    string_array_expr,
)
from riskloom.operators.ranking import top_n_per_group
from riskloom.runtime import checkpoint

# Labels for missing values and pooled rare categories.
MISSING = "Missing"
OTHER_RARE = "Other rare"


def count_array_categories(
    df: DataFrame,
    array_expr: str,
    features: Sequence[str],
    weights: Mapping[str, str],
    null_as: str | None = None,
) -> DataFrame:
    """Sum the weights per ``feature`` and ``category`` of a string array and checkpoint the result."""
    exploded_df = posexplode_array(
        df, array_expr, [f"{weight} AS {name}" for name, weight in weights.items()]
    )
    labelled_df = with_columns(
        exploded_df, {"category": f"coalesce(value, {literal(null_as)})"}
    )
    counts_df = aggregate(
        labelled_df,
        ["position", "category"],
        {name: f"sum({name})" for name in weights},
    )
    return checkpoint(map_positions_to_features(counts_df, features))


def count_categories(
    df: DataFrame,
    columns: Sequence[str],
    target: str | None = None,
    null_as: str | None = None,
) -> DataFrame:
    """Build each column's contingency table: the row count ``n``, plus ``events`` if a target is given."""
    return count_array_categories(
        df, string_array_expr(columns), columns, event_weight_exprs(target), null_as
    )


def with_totals(counts_df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add each feature's number of ``levels`` and its total ``w_total`` for every weight ``w``."""
    total_exprs = {
        "levels": "count(*)",
        **{f"{weight}_total": f"sum({weight})" for weight in weights},
    }
    return counts_df.join(
        broadcast(aggregate(counts_df, FEATURE_KEY, total_exprs)), "feature"
    )


def pool_rare_categories(
    counts_df: DataFrame, min_rows: int, exempt_features: Collection[str] = ()
) -> DataFrame:
    """Label nulls as 'Missing', then pool categories with fewer than ``min_rows`` rows into 'Other rare'.

    Categories of ``exempt_features`` are not pooled.
    """
    sum_exprs = {"n": "sum(n)", "events": "sum(events)"}
    labelled_df = with_columns(
        counts_df, {"category": f"coalesce(category, {literal(MISSING)})"}
    )
    merged_df = aggregate(labelled_df, ["feature", "category"], sum_exprs)
    is_rare = (col("n") < min_rows) & ~col("feature").isin(list(exempt_features))
    pooled_df = merged_df.withColumn(
        "category", when(is_rare, OTHER_RARE).otherwise(col("category"))
    )
    return aggregate(pooled_df, ["feature", "category"], sum_exprs)


def get_most_frequent_values(
    df: DataFrame, category_expr: str, limit: int
) -> list[str]:
    """Return the ``limit`` most frequent values of a string expression, breaking ties in code point order."""
    counts_df = aggregate(
        df.selectExpr(f"{category_expr} AS category"), ["category"], {"n": "count(*)"}
    )
    return [
        row.category for row in counts_df.orderBy(desc("n"), "category").take(limit)
    ]


def profile_categories(counts_df: DataFrame) -> DataFrame:
    """Compute each feature's missing count, distinct count, three most frequent values and entropy.

    Features that contain only nulls are omitted.
    """
    non_null_df = counts_df.filter("category IS NOT NULL")
    stats_df = aggregate(
        with_totals(
            with_columns(counts_df, {"filled": "IF(category IS NULL, 0, n)"}),
            ["filled"],
        ),
        FEATURE_KEY,
        {
            "value_count": "sum(filled)",
            "missing_count": "sum(n - filled)",
            "unique_count": "count(category)",
            "entropy_bits": "sum(try_divide(filled, filled_total) * log2(try_divide(filled_total, filled)))",
        },
    )
    top_exprs = ", ".join(
        f"max(IF(place = {rank}, concat(category, ' (', n, ')'), NULL))"
        for rank in (1, 2, 3)
    )
    top_categories_df = aggregate(
        top_n_per_group(non_null_df, FEATURE_KEY, [desc("n"), "category"], 3, "place"),
        FEATURE_KEY,
        {
            "mode_value": "min_by(category, place)",
            "mode_count": "max(n)",
            "top3": f"concat_ws(' | ', {top_exprs})",
        },
    )
    return stats_df.join(broadcast(top_categories_df), "feature").selectExpr(
        "feature",
        "value_count",
        "missing_count",
        "unique_count",
        "mode_value",
        "mode_count",
        f"{percent('mode_count', 'value_count')} AS mode_pct",
        "entropy_bits",
        "top3",
    )


def chi_square_tests(counts_df: DataFrame, yates: bool) -> DataFrame:
    """Run Pearson's chi-square test of each feature against the target, with raw and bias-corrected Cramer's V.

    Features with a single level or a single target class are omitted. ``yates`` applies Yates' continuity
    correction to features with two levels.
    """
    contingency_df = with_totals(counts_df, ["n", "events"])
    testable_df = contingency_df.filter(
        "levels > 1 AND events_total > 0 AND events_total < n_total"
    )
    correction = "IF(levels = 2, 0.5D, 0D)" if yates else "0D"
    residual_exprs = {
        "rate": "events_total / n_total",
        "gap": f"greatest(abs(events - n * rate) - {correction}, 0D)",
    }
    agg_exprs = {
        "n": "sum(n)",
        "levels": "int(count(*))",
        "chi2": "sum(gap * gap / (n * rate * (1 - rate)))",
    }
    tests_df = with_columns(
        aggregate(with_columns(testable_df, residual_exprs), FEATURE_KEY, agg_exprs),
        {"dof": "levels - 1"},
    )
    denominator = "least(1 - 1 / (n - 1), dof - pow(dof, 2) / (n - 1))"
    corrected_v = (
        f"sqrt(try_divide(greatest(0D, chi2 / n - dof / (n - 1)), {denominator}))"
    )
    return with_columns(
        tests_df,
        {
            "p_value": chi_square_p_value("chi2", "dof"),
            "cramers_v": "sqrt(chi2 / n)",
            "corrected_cramers_v": f"IF({denominator} > 0, {corrected_v}, NULL)",
        },
    )


def compute_segment_risk(
    counts_df: DataFrame, small_sample_threshold: int
) -> DataFrame:
    """Compute each segment's default rate relative to the portfolio, and its share of customers and defaults."""
    segments_df = with_columns(
        with_totals(counts_df, ["n", "events"]), {"base": "events_total / n_total"}
    )
    return segments_df.selectExpr(
        "feature AS variable",
        "category AS segment",
        "n AS customer_count",
        "events AS default_customers",
        "events / n AS default_rate",
        "n / n_total AS customer_share",
        "try_divide(events, events_total) AS default_contribution_share",
        "try_divide(default_rate, base) AS risk_index",
        "default_rate - base AS risk_difference",
        "events * greatest(risk_difference, 0D) AS business_priority_score",
        f"{flag(f'n < {small_sample_threshold}')} AS small_sample_flag",
    )


def crosstab_event_rates(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], target: str
) -> DataFrame:
    """Compute the row count and event rate of every observed value combination in each column pair."""
    records = [
        {
            "row_variable": literal(row_variable),
            "column_variable": literal(column_variable),
            "row_level": f"string({quote_identifier(row_variable)})",
            "column_level": f"string({quote_identifier(column_variable)})",
        }
        for row_variable, column_variable in column_pairs
    ]
    agg_exprs = {
        "customer_count": "count(*)",
        "default_rate": f"avg({quote_identifier(target)})",
    }
    return aggregate(
        explode_records(df, [quote_identifier(target)], records),
        list(records[0]),
        agg_exprs,
    )
