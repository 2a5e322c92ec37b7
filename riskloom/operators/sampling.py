"""Stratified splits, folds and samples with exact sizes.

Rows are ordered within each class by a seeded hash of their key, then split at the requested sizes. Only
the boundary hashes are collected, so the assignment is a row-level expression. It needs no join, is
independent of input partitioning and is deterministic across task retries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskloom.functions.expressions import (
    flag,
    literal,
    map_codes,
    quote_identifier,
    total,
)
from riskloom.operators.frames import aggregate, with_columns
from riskloom.runtime import collect_bounded, create_local_df

SEED = 42
MAX_CLASSES = 16
_BUCKET_BITS = 12


class StratifiedOrder:
    """A pseudo-random row ordering within each class. Each ``purpose`` gives an independent ordering.

    A hash-bucket histogram per class is collected to the driver. Collection fails if the total bucket count
    exceeds that of ``max_classes`` full histograms.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        target: str,
        purpose: str,
        seed: int = SEED,
        max_classes: int = MAX_CLASSES,
    ):
        self._target = quote_identifier(target)
        self._draw = f"xxhash64({literal(purpose)}, {seed}L, {quote_identifier(key)})"
        self._ticket = (
            f"named_struct('draw', {self._draw}, 'id', {quote_identifier(key)})"
        )
        self._tickets = df.filter(f"{self._target} IS NOT NULL").selectExpr(
            f"int({self._target}) AS stratum",
            f"shiftright({self._draw}, {64 - _BUCKET_BITS}) AS bucket",
            f"{self._ticket} AS ticket",
        )
        histogram = aggregate(self._tickets, ["stratum", "bucket"], {"n": "count(*)"})
        self._buckets: dict[int, dict[int, int]] = defaultdict(dict)
        for row in sorted(
            collect_bounded(
                histogram, max_classes << _BUCKET_BITS, "buckets of classes"
            )
        ):
            self._buckets[row.stratum][row.bucket] = row.n
        self.class_sizes = {
            stratum: sum(sizes.values()) for stratum, sizes in self._buckets.items()
        }

    def _locate(self, stratum: int, row_index: int) -> tuple[int, int, int]:
        """Map a 0-based row index within a class to (stratum, hash bucket, 1-based position in the bucket)."""
        bucket_counts = self._buckets[stratum]
        offsets = [0, *accumulate(bucket_counts.values())]
        bucket_index = bisect_right(offsets, row_index) - 1
        return (
            stratum,
            list(bucket_counts)[bucket_index],
            row_index - offsets[bucket_index] + 1,
        )

    def part(self, get_boundaries: Callable[[int], Sequence[int]]) -> str:
        """Return a SQL expression for each row's 0-based split index, which is null for unlabelled rows.

        ``get_boundaries`` takes a class size and returns the starting row offset of each split after the first.
        """
        boundaries = [
            self._locate(stratum, row_index)
            for stratum, size in self.class_sizes.items()
            for row_index in get_boundaries(size)
            if row_index < size
        ]
        boundaries_df = create_local_df(
            self._tickets.sparkSession,
            boundaries,
            "stratum int, bucket bigint, place int",
        )
        candidates_df = self._tickets.filter(
            col("bucket").isin([bucket for _, bucket, _ in boundaries])
        )
        ranked_df = with_columns(
            candidates_df,
            {
                "place": "row_number() OVER (PARTITION BY stratum, bucket ORDER BY ticket)"
            },
        )
        boundary_flags = [
            flag(
                f"{self._target} = {row.stratum} AND {self._ticket} >= {literal(row.ticket.asDict())}"
            )
            for row in ranked_df.join(
                broadcast(boundaries_df), boundaries_df.columns
            ).collect()
        ]
        return f"IF({self._target} IS NULL, NULL, {total(boundary_flags)})"


def _percent_to_row_count(total_rows: int, pct: int) -> int:
    return (total_rows * pct + 50) // 100


def stratified_split_expr(
    df: DataFrame,
    key: str,
    target: str,
    holdout_pcts: Mapping[str, int],
    remainder_name: str,
    seed: int = SEED,
) -> str:
    """Return a SQL expression for each row's split name, which is null for unlabelled rows.

    Within each class, the splits in ``holdout_pcts`` are assigned in order, each taking its percentage of
    the unassigned rows, rounded half up. The remaining rows are assigned to ``remainder_name``.
    """

    def get_boundaries(size: int) -> list[int]:
        offsets = [0]
        for pct in holdout_pcts.values():
            offsets.append(offsets[-1] + _percent_to_row_count(size - offsets[-1], pct))
        return offsets[1:]

    split_index_expr = StratifiedOrder(
        df, key, target, " ".join(holdout_pcts), seed
    ).part(get_boundaries)
    return f"get({literal([*holdout_pcts, remainder_name])}, {split_index_expr})"


def stratified_fold_expr(
    df: DataFrame, key: str, target: str, num_folds: int, seed: int = SEED
) -> str:
    """Return a SQL expression for each row's 1-based fold. Fold sizes within a class differ by at most one."""
    ordering = StratifiedOrder(df, key, target, "fold", seed)
    return f"1 + {ordering.part(lambda size: [size * fold // num_folds for fold in range(1, num_folds)])}"


def stratified_sample(
    df: DataFrame, key: str, target: str, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample about ``max_rows`` labelled rows, preserving class proportions with at least one row per class."""
    ordering = StratifiedOrder(df, key, target, "sample", seed)
    total_rows = sum(ordering.class_sizes.values())

    def get_sample_size(size: int) -> int:
        return (
            size
            if total_rows <= max_rows
            else max(1, round(Fraction(max_rows * size, total_rows)))
        )

    def class_size_expr(sizes: Mapping[int, int]) -> str:
        return f"bigint({map_codes(quote_identifier(target), sizes)})"

    sample_df = df.filter(f"{ordering.part(lambda size: [get_sample_size(size)])} = 0")
    sample_sizes = {
        stratum: get_sample_size(size) for stratum, size in ordering.class_sizes.items()
    }
    count_exprs = {
        "class_rows": class_size_expr(ordering.class_sizes),
        "class_sample_rows": class_size_expr(sample_sizes),
    }
    return with_columns(sample_df, count_exprs)
