"""Row numbering and top-N selection within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.operators.distribution import with_cumulative_sums_small
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.joins import join_lookup
from riskloom.runtime import store

SortOrder = Sequence[str | Column]


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``row_rank`` and ``group_size`` to every row of groups with non-null keys.

    A window would sort each group in a single task. Instead, this range-partitions on the group and sort
    columns, which also splits long runs of ties, and offsets row numbers by the group's row count in earlier
    partitions. ``order_by`` must end in a unique column so that numbering is deterministic across task retries.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    id_exprs = {
        "stretch": "spark_partition_id()",
        "place": "monotonically_increasing_id()",
    }
    indexed_df = store(with_columns(sorted_df, id_exprs))
    partition_stats = aggregate(
        indexed_df,
        [*group_by, "stretch"],
        {"n": "count(*)", "first_place": "min(place)"},
    )
    offsets = with_cumulative_sums_small(
        partition_stats, group_by, order="stretch"
    ).selectExpr(
        *group_by,
        "stretch",
        "n_below + 1 - first_place AS shift",
        "n_total AS group_size",
    )
    ranked_df = with_columns(
        join_lookup(indexed_df, offsets, [*group_by, "stretch"]),
        {"row_rank": "place + shift"},
    )
    return ranked_df.select(*df.columns, "row_rank", "group_size")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def rank_summary(
    summary_df: DataFrame, order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add row numbers to a small summary table, such as one with a row per column or model."""
    return summary_df.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by))
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows of a table of any size, ranked from 1."""
    return rank_summary(df.orderBy(*order_by).limit(n), order_by, rank_col)
