"""Exact distributions, computed without sorting a whole group in a single task.

Rows are first aggregated into *value counts*: one row per group and distinct ``value``, with weights such as
``n`` (row count) and ``events`` (rows with target 1). Even a heavily skewed value then takes only one row.
For each weight ``w``, :func:`with_cumulative_sums` adds its sum over all smaller values (``w_below``) and over
the whole group (``w_total``). Percentiles, ranks, ROC curves and rank tests are simple aggregates over that
*distribution*.

Values are used as shuffle keys, so checkpoint any that come from a floating-point sum first: a task retried
after executor loss may sum in a different order and send its rows to a different reducer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.binning import count_edges_below
from riskloom.functions.expressions import (
    array,
    finite_or_null,
    literal,
    quote_identifier,
    round_for_comparison,
)
from riskloom.operators.batches import as_matrix, coalesce_batches
from riskloom.operators.frames import (
    aggregate,
    posexplode_array,
    with_columns,
    map_positions_to_features,
    double_array_expr,
    union_all,
)
from riskloom.operators.joins import join_lookup
from riskloom.runtime import checkpoint, get_shuffle_partitions, store

FEATURE_KEY = ("feature",)

_SKETCHED_PARTITIONS = 64
# Approximate number of array elements that a task pre-aggregates at a time.
_PREAGGREGATION_CELLS = 2_000_000
# If the requested quantiles have a common denominator d up to this limit, only rows near multiples of 1/d are used.
_FINEST_GRID = 10_000

Percent = float | Fraction


def event_weight_exprs(target: str | None) -> dict[str, str]:
    """Return the per-row weight expressions: 1 for ``n`` and, if given, the 0/1 target for ``events``."""
    return {"n": "1", "events": quote_identifier(target)} if target else {"n": "1"}


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    weights: Mapping[str, str],
) -> DataFrame:
    """Sum the weights per group and distinct value of an expression, and materialize the result."""
    values_df = df.selectExpr(
        *group_cols,
        f"double({value_expr}) AS value",
        *(f"{w} AS {name}" for name, w in weights.items()),
    )
    return store(
        aggregate(
            values_df,
            [*group_cols, "value"],
            {name: f"sum({name})" for name in weights},
        )
    )


def preaggregate_value_counts(
    df: DataFrame, array_expr: str, width: int, weights: Mapping[str, str]
) -> DataFrame:
    """Compute partial weight sums per ``position`` and ``value`` of a numeric array of length ``width``.

    Nulls become NaN. Most columns have low cardinality, so pre-aggregating each leaves Spark far fewer rows to hash.
    """
    weight_cols = list(weights)
    packed_df = df.selectExpr(
        f"CAST({array_expr} AS array<double>) AS packed",
        *(f"{weights[w]} AS {w}" for w in weight_cols),
    )
    template_df = packed_df.selectExpr(
        "int(NULL) AS position",
        "double(NULL) AS value",
        *(f"sum({w}) AS {w}" for w in weight_cols),
    )
    arrow_schema = to_arrow_schema(template_df.schema)

    def preaggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _PREAGGREGATION_CELLS // max(width, 1)):
            weight_arrays = [
                chunk[name].fill_null(0).to_numpy().astype(float)
                for name in weight_cols
            ]
            valid_masks = [
                np.array(chunk[name].is_valid()) if chunk[name].null_count else None
                for name in weight_cols
            ]
            partials = []
            for position, column in enumerate(as_matrix(chunk, "packed", width).T):
                encoded = pa.array(column.copy()).dictionary_encode()
                indices = encoded.indices.to_numpy()
                sums = (
                    pa.array(
                        np.bincount(indices, weight_array),
                        mask=(
                            None
                            if valid_mask is None
                            else np.bincount(indices, valid_mask) == 0
                        ),
                    )
                    for weight_array, valid_mask in zip(
                        weight_arrays, valid_masks, strict=True
                    )
                )
                positions = np.full(len(encoded.dictionary), position)
                partials.append(
                    pa.record_batch(
                        [positions, encoded.dictionary, *sums], arrow_schema.names
                    )
                )
            if partials:
                yield pa.concat_batches(partials).cast(arrow_schema)

    return packed_df.mapInArrow(preaggregate_partition, template_df.schema)


def count_array_values(
    df: DataFrame,
    array_expr: str,
    features: Sequence[str],
    weights: Mapping[str, str],
    settle: bool = False,
    tally: bool = True,
) -> DataFrame:
    """Compute and materialize value counts per ``feature`` of a numeric array in a single pass.

    Missing values are counted under a null ``value``. ``settle`` rounds values to 9 decimal places. ``tally``
    enables Arrow pre-aggregation; without it, Spark aggregates the exploded elements, which is slower and stores
    the same counts in a different order.
    """
    if tally:
        values_df = preaggregate_value_counts(df, array_expr, len(features), weights)
    else:
        values_df = posexplode_array(
            df, array_expr, [f"{weight} AS {name}" for name, weight in weights.items()]
        )
    values_df = with_columns(values_df, {"value": finite_or_null("value")})
    if settle:
        values_df = with_columns(values_df, {"value": round_for_comparison("value")})
    counts_df = aggregate(
        values_df, ["position", "value"], {name: f"sum({name})" for name in weights}
    )
    return store(map_positions_to_features(counts_df, features))


def count_column_values(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Compute and materialize value counts for the given numeric columns, with ``events`` if a target is given."""
    return count_array_values(
        df, double_array_expr(columns), columns, event_weight_exprs(target)
    )


def unpivot_column_values(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Unpivot to the layout of :func:`count_column_values` without aggregating, for sums that need no ordering."""
    weights = [
        f"{weight} AS {name}" for name, weight in event_weight_exprs(target).items()
    ]
    return map_positions_to_features(
        with_columns(
            posexplode_array(df, double_array_expr(columns), weights),
            {"value": finite_or_null("value")},
        ),
        columns,
    )


def _with_value_range(counts_df: DataFrame) -> DataFrame:
    """Add a ``value_range`` column that buckets values into ranges with roughly equal row counts.

    The boundaries only balance the load and never affect results. Value counts are hash-partitioned, so a
    quantile sketch of the first partitions is representative of the rest.
    """
    num_ranges = get_shuffle_partitions(counts_df.sparkSession)
    probabilities = literal([i / num_ranges for i in range(1, num_ranges)])
    sample_df = counts_df.where(f"spark_partition_id() < {_SKETCHED_PARTITIONS}")
    boundaries = sample_df.selectExpr(
        f"percentile_approx(value, {probabilities}, {10 * num_ranges})"
    ).first()[0] or [0.0]
    splits = sorted({-math.inf, *boundaries, math.inf})
    return Bucketizer(
        splits=splits, inputCol="value", outputCol="value_range"
    ).transform(counts_df)


def _window_clause(partition_cols: Sequence[str], order: str | None = None) -> str:
    partition = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    frame = (
        f"ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order
        else ""
    )
    return f"OVER ({partition} {frame})"


def with_cumulative_sums_small(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    weights: Sequence[str] = ("n",),
    order: str = "value",
) -> DataFrame:
    """Like :func:`with_cumulative_sums`, but using a plain window. Only for groups known to have few values."""
    below_exprs = {
        f"{w}_below": f"sum({w}) {_window_clause(group_cols, order)} - {w}"
        for w in weights
    }
    total_exprs = {
        f"{w}_total": f"sum({w}) {_window_clause(group_cols)}" for w in weights
    }
    return with_columns(counts_df, {**below_exprs, **total_exprs})


def _percent_to_fraction(pct: Percent) -> Fraction:
    return Fraction(str(pct)) / 100


def _lower_index_expr(pct: Percent, weight: str) -> str:
    fraction = _percent_to_fraction(pct)
    return f"((({weight}_total - 1) * {fraction.numerator}) div {fraction.denominator})"


def _sum_by_value_range(
    bucketed_df: DataFrame, group_cols: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    range_sums_df = aggregate(
        bucketed_df, [*group_cols, "value_range"], {w: f"sum({w})" for w in weights}
    )
    return with_cumulative_sums_small(range_sums_df, group_cols, weights, "value_range")


def _cumulative_sums_by_range(
    bucketed_df: DataFrame,
    range_sums_df: DataFrame,
    group_cols: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    partition_cols = [*group_cols, "value_range"]
    offsets_df = range_sums_df.selectExpr(
        *partition_cols,
        *(f"{w}_below AS {w}" for w in weights),
        *(f"{w}_total" for w in weights),
    )
    window = _window_clause(partition_cols, "value NULLS FIRST")
    below_exprs = {f"{w}_below": f"sum({w}) {window} - {w}" for w in weights}
    total_exprs = {f"{w}_total": f"first({w}_total) {window}" for w in weights}
    cumulative_df = with_columns(
        union_all([bucketed_df, offsets_df]), {**below_exprs, **total_exprs}
    )
    return cumulative_df.where("value IS NOT NULL").drop("value_range")


def with_cumulative_sums(
    counts_df: DataFrame, group_cols: Sequence[str], weights: Sequence[str] = ("n",)
) -> DataFrame:
    """Add ``w_below`` and ``w_total`` for each weight ``w`` to materialized value counts, dropping null values.

    Each group is split into value ranges that are summed in parallel. Every range starts with an offset row
    holding the weight of all lower ranges and the group total, so a single shuffle is enough.
    """
    bucketed_df = _with_value_range(counts_df.where("value IS NOT NULL"))
    return _cumulative_sums_by_range(
        bucketed_df,
        _sum_by_value_range(bucketed_df, group_cols, weights),
        group_cols,
        weights,
    )


def with_cumulative_sums_near_percentiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    pcts: Sequence[Percent],
    weight: str = "n",
) -> DataFrame:
    """Like :func:`with_cumulative_sums`, but may skip value ranges that the given percentiles do not need.

    Only the ranges containing a percentile are shuffled and sorted. This pruning is applied only when ranges
    far outnumber percentiles, as it does not pay off otherwise.
    """
    if get_shuffle_partitions(counts_df.sparkSession) <= 8 * len(pcts):
        return with_cumulative_sums(counts_df, group_cols, [weight])
    bucketed_df = _with_value_range(counts_df.where("value IS NOT NULL"))
    between_clause = f"BETWEEN {weight}_below - 1 AND {weight}_below + {weight} - 1"
    contains_percentile = " OR ".join(
        f"{_lower_index_expr(pct, weight)} {between_clause}" for pct in pcts
    )
    required_ranges_df = checkpoint(
        _sum_by_value_range(bucketed_df, group_cols, [weight]).where(
            contains_percentile
        )
    )
    join_keys = [*group_cols, "value_range"]
    return _cumulative_sums_by_range(
        join_lookup(
            bucketed_df, required_ranges_df.select(*join_keys), join_keys, "inner"
        ),
        required_ranges_df,
        group_cols,
        [weight],
    )


def at_or_above_percentile(pct: Percent, weight: str = "n") -> str:
    """Build a predicate for distribution rows whose value is at or above the group's interpolated percentile."""
    fraction = _percent_to_fraction(pct)
    last_index = f"{weight}_below + {weight} - 1"
    return f"({last_index}) * {fraction.denominator} >= ({weight}_total - 1) * {fraction.numerator}"


def percentile_neighbour_exprs(pct: Percent, weight: str = "n") -> tuple[str, str]:
    """Build aggregate expressions for the values on either side of a distribution's percentile.

    Partial results from subsets of the distribution can be merged with ``min``.
    """
    reaches_lower_index = (
        f"{weight}_below + {weight} > {_lower_index_expr(pct, weight)}"
    )
    return tuple(
        f"min(IF({weight} > 0 AND {condition}, value, NULL))"
        for condition in (reaches_lower_index, at_or_above_percentile(pct, weight))
    )


def percentile_expr(
    pct: Percent, weight: str = "n", neighbours: tuple[str, str] | None = None
) -> str:
    """Build an aggregate expression for a distribution's exact percentile, linearly interpolated at p * (n - 1).

    The position uses integer arithmetic, so a percentile that falls on a value returns exactly that value.
    """
    fraction = _percent_to_fraction(pct)
    low, high = neighbours or percentile_neighbour_exprs(pct, weight)
    remainder = (
        f"mod((max({weight}_total) - 1) * {fraction.numerator}, {fraction.denominator})"
    )
    return f"({low} + ({high} - {low}) * {remainder} / {fraction.denominator})"


def is_near_percentiles(pcts: Sequence[Percent], weight: str = "n") -> str:
    """Build a cheap, selective filter that keeps every distribution row :func:`percentile_neighbour_exprs` needs."""
    grid_size = math.lcm(*(_percent_to_fraction(pct).denominator for pct in pcts))
    if grid_size > _FINEST_GRID:
        return "TRUE"
    grid_start, grid_end = (
        f"({weight}_below + {offset}) * {grid_size} div greatest({weight}_total - 1, 1)"
        for offset in (-1, weight)
    )
    return f"{weight}_below = 0 OR {grid_start} < {grid_end}"


def compute_percentiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    pcts: Mapping[str, Percent],
    weight: str = "n",
) -> DataFrame:
    """Compute exact percentiles from materialized value counts: one row per group, one column per ``pcts`` key."""
    pct_values = list(pcts.values())
    distribution_df = with_cumulative_sums_near_percentiles(
        counts_df, group_cols, pct_values, weight
    ).where(is_near_percentiles(pct_values, weight))
    return aggregate(
        distribution_df,
        group_cols,
        {name: percentile_expr(pct, weight) for name, pct in pcts.items()},
    )


def compute_quantile_edges(
    counts_df: DataFrame, group_cols: Sequence[str], num_bins: int, weight: str = "n"
) -> DataFrame:
    """Compute the distinct quantile bin ``edges`` of each group, from its minimum to its maximum."""
    pcts = {f"edge_{i}": Fraction(100 * i, num_bins) for i in range(num_bins + 1)}
    edges_expr = f"array_distinct(array_compact({array(pcts)}))"
    return compute_percentiles(counts_df, group_cols, pcts, weight).selectExpr(
        *group_cols, f"{edges_expr} AS edges"
    )


def quantile_bin_expr(value_expr: str, edges_expr: str, num_bins: int) -> str:
    """Build an expression for a value's 1-based bin index, given edges from :func:`compute_quantile_edges`.

    Bins are right-closed, and the first and last bins are unbounded.
    """
    return f"greatest(1, least({count_edges_below(value_expr, edges_expr, num_bins)}, size({edges_expr}) - 1))"


def collect_column_percentiles(
    df: DataFrame, columns: Sequence[str], pcts: Sequence[float]
) -> dict[str, list]:
    """Collect the exact percentiles of each given column. They are ``None`` for a column without values."""
    percentiles_df = compute_percentiles(
        count_column_values(df, columns),
        FEATURE_KEY,
        {f"p_{i}": pct for i, pct in enumerate(pcts)},
    )
    return {name: [None] * len(pcts) for name in columns} | {
        name: values for name, *values in percentiles_df.collect()
    }
