"""Approximate profiles from mergeable sketches, which need one scan and shuffle only a few kilobytes per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.expressions import literal, quote_identifier
from riskloom.operators.frames import (
    aggregate,
    aggregate_records,
    with_columns,
    report_per_table,
)

# 2^14 HyperLogLog registers give a standard error below 1%.
HLL_LOG_REGISTERS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approximate_cardinality(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Estimate each key's distinct count per table and across all tables (reported as table name 'all')."""

    def build_sketches(df: DataFrame) -> DataFrame:
        records = (
            {
                "key_column": literal(key),
                "key_rows": f"count({quote_identifier(key)})",
                "sketch": f"hll_sketch_agg({quote_identifier(key)}, {HLL_LOG_REGISTERS})",
            }
            for key in keys
            if key in df.columns
        )
        return aggregate_records(df, [], records)

    sketches = with_columns(
        report_per_table(tables, build_sketches),
        {"table_name": "explode(array(table_name, 'all'))"},
    )
    merge_exprs = {
        "key_rows": "sum(key_rows)",
        "approx_unique": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    estimates = aggregate(sketches, ["table_name", "key_column"], merge_exprs)
    return with_columns(
        estimates, {"rows_per_unique": "try_divide(key_rows, approx_unique)"}
    )


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact count, exact range and approximate percentiles of each column.

    ``percentiles`` maps output column names to percentiles between 0 and 100.
    """
    probabilities = literal([pct / 100 for pct in percentiles.values()])
    records = (
        {
            "column_name": literal(name),
            "value_count": f"count({quote_identifier(name)})",
            "min_value": f"min({quote_identifier(name)})",
            "sketched": f"percentile_approx({quote_identifier(name)}, {probabilities}, {PERCENTILE_ACCURACY})",
            "max_value": f"max({quote_identifier(name)})",
        }
        for name in columns
    )
    percentile_exprs = (
        f"get(sketched, {index}) AS {name}" for index, name in enumerate(percentiles)
    )
    profile = aggregate_records(df, [], records)
    return profile.selectExpr(
        "column_name", "value_count", "min_value", *percentile_exprs, "max_value"
    )
