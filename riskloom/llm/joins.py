"""Joins that avoid shuffling document text where possible, and split hot keys when a shuffle is required."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.llm.corpus import DOC_KEY
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import fits_broadcast, salted_join
from riskloom.runtime import store

TILE_KEY = ("bucket", "rows", "columns")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise one side of a one-to-one join, and add a broadcast hint if it is small enough."""
    df = store(df)
    return broadcast(df) if fits_broadcast(df) else df


def _choose_join_strategy(
    lookup: DataFrame,
) -> Callable[[DataFrame, str, str], DataFrame]:
    lookup = store(lookup)
    if fits_broadcast(lookup):
        return lambda df, on, how: df.join(broadcast(lookup), on, how)
    return lambda df, on, how: salted_join(df, lookup, [on], how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with unique keys: broadcast if the lookup is small, else salted."""
    return _choose_join_strategy(lookup)(df, on, how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``excluded``, preserving all columns."""
    keys = broadcast_if_small(excluded.select("doc_key"))
    return docs.join(keys, expr(DOC_KEY) == keys["doc_key"], "left_anti")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    tile_size: int,
    size_expr: str = "1",
) -> tuple[DataFrame, ...]:
    """Partition each ``bucket`` into tiles so that every pair of left and right rows shares exactly one tile.

    A tile is identified by the ``TILE_KEY`` columns. Its ``size_expr`` values sum to about ``tile_size`` on each side.
    """
    sizes = left.selectExpr("bucket", f"{size_expr} AS size", "1 AS is_left").union(
        right.selectExpr("bucket", size_expr, "0")
    )
    side_masks = {"rows": "is_left", "columns": "(1 - is_left)"}
    tile_counts = {
        axis: f"ceil(sum(size * {mask}) / {tile_size})"
        for axis, mask in side_masks.items()
    }
    join_tile_counts = _choose_join_strategy(
        aggregate(sizes, ["bucket"], tile_counts).filter("rows * columns > 1")
    )

    def add_tile_columns(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return join_tile_counts(df, "bucket", "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({id_column}), coalesce({hashed_axis}, 1)) AS {hashed_axis}",
            f"explode(sequence(0L, coalesce({replicated_axis}, 1) - 1)) AS {replicated_axis}",
        )

    return add_tile_columns(left, "rows", "columns"), add_tile_columns(
        right, "columns", "rows"
    )


def with_partner(
    left: DataFrame, right: DataFrame, id_column: str, condition: str, tile_rows: int
) -> DataFrame:
    """Return the distinct ids of left rows that match a right row in the same ``bucket`` on ``condition``.

    In ``condition``, right-side columns have the prefix ``other_``. The semi join never materialises pairs: within
    each tile, the search for a row stops at its first match.
    """
    left_tiled, right_tiled = assign_tiles(left, right, id_column, tile_rows)
    right_tiled = right_tiled.toDF(*(f"other_{name}" for name in right_tiled.columns))
    same_tile = " AND ".join(f"{name} = other_{name}" for name in TILE_KEY)
    matched = left_tiled.join(
        right_tiled.hint("merge"), expr(f"{same_tile} AND {condition}"), "left_semi"
    )
    return matched.select(id_column).distinct()
