"""DataFrame helpers for projecting, aggregating and reshaping with named SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.expressions import (
    array,
    finite_or_null,
    literal,
    quote_identifier,
    struct,
)
from riskloom.runtime import create_local_df

Expressions = Mapping[str, str]


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnError` listing the missing columns."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise MissingColumnError(f"{input_name} lacks: {', '.join(missing_cols)}")
    return df


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def with_columns(df: DataFrame, column_exprs: Expressions) -> DataFrame:
    """Replace or append columns in one projection. An appended column may reference those appended before it."""
    projection = {name: quote_identifier(name) for name in df.columns}
    projection.update(
        {
            name: f"{sql} AS {quote_identifier(name)}"
            for name, sql in column_exprs.items()
        }
    )
    return df.selectExpr(*projection.values())


def aggregate(
    df: DataFrame, group_cols: Sequence[str], agg_exprs: Expressions
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregate expressions."""
    return df.groupBy(*group_cols).agg(
        *(expr(f"{sql} AS {quote_identifier(name)}") for name, sql in agg_exprs.items())
    )


def explode_records(
    df: DataFrame, keep: Sequence[str], records: Iterable[Expressions]
) -> DataFrame:
    """Explode each row into one row per record of expressions, retaining the ``keep`` columns."""
    return df.selectExpr(
        *keep, f"inline({array(struct(record) for record in records)})"
    )


def aggregate_records(
    df: DataFrame, group_cols: Sequence[str], records: Iterable[Expressions]
) -> DataFrame:
    """Return one row per group and record of aggregate expressions, all computed in a single pass."""
    packed_df = aggregate(
        df, group_cols, {"records": array(struct(record) for record in records)}
    )
    return packed_df.selectExpr(*group_cols, "inline_outer(records)")


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, as Spark would otherwise include them in comparisons and averages."""
    return with_columns(
        df,
        {
            name: finite_or_null(quote_identifier(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        },
    )


def double_array_expr(columns: Sequence[str]) -> str:
    """Build an expression that packs the given columns into an array of doubles."""
    return f"CAST({array(f'double({quote_identifier(name)})' for name in columns)} AS array<double>)"


def string_array_expr(columns: Sequence[str]) -> str:
    """Build an expression that packs the given columns into an array of strings."""
    return f"CAST({array(f'string({quote_identifier(name)})' for name in columns)} AS array<string>)"


def array_to_columns(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace an array column with one named column per element."""
    other_cols = (quote_identifier(name) for name in df.columns if name != array_col)
    return df.selectExpr(
        *other_cols,
        *(
            f"{array_col}[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(output_cols)
        ),
    )


def posexplode_array(
    df: DataFrame, array_expr: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array expression into rows of ``position`` and ``value``, retaining the ``keep`` columns.

    A single loop over an array generates far less code than a separate aggregate or projection per column.
    The outer explode stops the optimizer from building the array a second time to check whether it is empty.
    """
    packed_df = df.selectExpr(*keep, f"{array_expr} AS packed")
    exploded_df = packed_df.selectExpr(
        *packed_df.columns[:-1], "posexplode_outer(packed) AS (position, value)"
    )
    return exploded_df.filter("position IS NOT NULL")


def map_positions_to_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``position`` from :func:`posexplode_array` with the ``feature`` name. Use after aggregating."""
    feature_expr = (
        f"get(CAST({literal(features)} AS array<string>), position) AS feature"
    )
    return df.selectExpr(
        feature_expr,
        *(quote_identifier(name) for name in df.columns if name != "position"),
    )


def fill_missing_features(
    stats_df: DataFrame, features: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per given feature, filling missing ones with zero in ``count_cols`` and null elsewhere."""
    features_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in features], "feature string"
    )
    joined_df = features_df.join(broadcast(stats_df), "feature", "left")
    return with_columns(
        joined_df,
        {name: f"coalesce({quote_identifier(name)}, 0)" for name in count_cols},
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_name(
    dfs_by_name: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames, adding each source's name as the first column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {source_col}", "*")
        for name, df in dfs_by_name.items()
    )


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, labelled by ``table_name``."""
    return union_with_source_name(
        {name: report_fn(df) for name, df in tables.items()}, "table_name"
    )
