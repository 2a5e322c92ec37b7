"""Data quality profiles. Each scans a table once, regardless of the number of columns or rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.expressions import array, literal, percent, quote_identifier
from riskloom.operators.frames import (
    aggregate,
    aggregate_records,
    posexplode_array,
    with_columns,
    fill_missing_features,
    map_positions_to_features,
    double_array_expr,
    numeric_columns,
    string_array_expr,
    string_columns,
    union_all,
)


class Rule(NamedTuple):
    """A named SQL predicate that flags rows for review. A null result does not count as a match."""

    name: str
    condition: str
    severity: str = "review"


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column."""
    records = (
        {
            "column_name": literal(name),
            "row_count": "count(*)",
            "value_count": f"count({quote_identifier(name)})",
        }
        for name in df.columns
    )
    missing_exprs = {
        "missing_count": "row_count - value_count",
        "missing_pct": percent("missing_count", "row_count"),
    }
    return with_columns(aggregate_records(df, [], records), missing_exprs).drop(
        "value_count"
    )


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null, exact distinct and duplicate counts for each of the ``keys`` present in ``df``."""
    records = (
        {
            "key_column": literal(key),
            "row_count": "count(*)",
            "null_count": f"count_if({quote_identifier(key)} IS NULL)",
            "unique_count": f"count(DISTINCT {quote_identifier(key)})",
        }
        for key in keys
        if key in df.columns
    )
    counts = aggregate_records(df, [], records)
    return counts.selectExpr(
        "key_column",
        "row_count",
        "null_count",
        f"{percent('null_count', 'row_count')} AS null_pct",
        "unique_count",
        "row_count - unique_count AS duplicate_rows",
        "try_divide(row_count, unique_count) AS rows_per_unique",
        "row_count = unique_count AS is_unique",
    )


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count total rows and duplicates beyond the first row of each composite key. Nulls compare as equal."""
    key_counts = aggregate(df, key_columns, {"n": "count(*)"})
    return key_counts.selectExpr(
        "coalesce(sum(n), 0) AS input_rows",
        "coalesce(sum(n - 1), 0) AS repeated_key_rows",
    )


def profile_time_offsets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the range and null, zero and positive counts of time offsets, which should all be in the past."""

    def build_profile_exprs(name: str) -> dict[str, str]:
        offset = quote_identifier(name)
        return {
            "column_name": literal(name),
            "min_value": f"min({offset})",
            "max_value": f"max({offset})",
            "missing_count": f"count(*) - count({offset})",
            "value_count": f"count({offset})",
            "positive_count": f"count_if({offset} > 0)",
            "positive_pct": percent(f"count_if({offset} > 0)", f"count({offset})"),
            "zero_count": f"count_if({offset} = 0)",
        }

    return aggregate_records(df, [], map(build_profile_exprs, columns))


def count_rule_matches(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that match each rule."""
    records = (
        {
            "check_name": literal(rule.name),
            "severity": literal(rule.severity),
            "match_count": f"count_if({rule.condition})",
            "total_rows": "count(*)",
        }
        for rule in rules
    )
    return with_columns(
        aggregate_records(df, [], records),
        {"match_pct": percent("match_count", "total_rows")},
    )


def _match_count_exprs(condition: str, target: str) -> dict[str, str]:
    return {
        "match_count": f"count_if({condition})",
        "events": f"sum(IF({condition}, {quote_identifier(target)}, 0))",
        "n_total": "count(*)",
        "events_total": f"sum({quote_identifier(target)})",
    }


def _compute_match_risk(match_counts: DataFrame) -> DataFrame:
    return match_counts.selectExpr(
        match_counts.columns[0],
        "match_count",
        f"{percent('match_count', 'n_total')} AS match_pct",
        f"{percent('events', 'match_count')} AS matched_event_pct",
        f"{percent('events_total - events', 'n_total - match_count')} AS other_event_pct",
        "matched_event_pct - other_event_pct AS diff_pp",
    )


def compute_rule_risk(df: DataFrame, rules: Sequence[Rule], target: str) -> DataFrame:
    """Compare the event rates, in percent, of matching and non-matching rows for each rule."""
    records = (
        {"check_name": literal(rule.name), **_match_count_exprs(rule.condition, target)}
        for rule in rules
    )
    return _compute_match_risk(aggregate_records(df, [], records))


def compute_missingness_risk(df: DataFrame, target: str) -> DataFrame:
    """Compare the event rates of null and non-null rows per ``feature``, as in :func:`compute_rule_risk`."""
    null_flags = posexplode_array(
        df,
        array(f"{quote_identifier(name)} IS NULL" for name in df.columns),
        [quote_identifier(target)],
    )
    return _compute_match_risk(
        map_positions_to_features(
            aggregate(null_flags, ["position"], _match_count_exprs("value", target)),
            df.columns,
        )
    )


def content_profile(df: DataFrame) -> DataFrame:
    """Return metrics for reconciling two copies of a table: null counts, numeric ranges and string statistics."""
    count_exprs = {"row_count": "count(*)", "null_count": "count_if(value IS NULL)"}
    range_exprs = {"min_value": "min(value)", "max_value": "max(value)"}
    string_exprs = {
        "distinct_texts": "count(DISTINCT value)",
        "total_chars": "sum(length(value))",
    }

    def profile_columns(
        array_expr: str,
        columns: list[str],
        metrics: Mapping[str, str],
        zero_fill_cols: list[str],
    ) -> DataFrame:
        metrics_df = aggregate(
            posexplode_array(df, array_expr), ["position"], {**count_exprs, **metrics}
        )
        return fill_missing_features(
            map_positions_to_features(metrics_df, columns), columns, zero_fill_cols
        )

    numeric_cols = numeric_columns(df)
    string_cols = string_columns(df)
    profiles = [
        profile_columns(
            double_array_expr(numeric_cols), numeric_cols, range_exprs, [*count_exprs]
        ),
        profile_columns(
            string_array_expr(string_cols),
            string_cols,
            string_exprs,
            [*count_exprs, *string_exprs],
        ),
    ]
    return union_all(profiles).withColumnRenamed("feature", "column_name")
