"""Correlation matrices over pairwise-complete rows, and variance inflation factors.

Spark ML's correlation requires complete rows. Here, each column pair uses the rows where both values are
present, and only column-by-column matrices are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import (
    array,
    finite_or_null,
    literal,
    quote_identifier,
    round_for_comparison,
)
from riskloom.operators.batches import as_matrix, get_parent_row_indices, sum_batches
from riskloom.operators.distribution import (
    collect_column_percentiles,
    with_cumulative_sums,
)
from riskloom.operators.frames import aggregate, posexplode_array, double_array_expr
from riskloom.operators.joins import join_lookup
from riskloom.runtime import (
    repartition_and_checkpoint,
    create_local_df,
    get_shuffle_partitions,
    store,
)

# A sum of squared deviations below this fraction of the raw sum of squares is rounding error in a constant column.
_CONSTANT_TOLERANCE = 1e-13
# A column with less unexplained variance than this is treated as a linear combination of the others.
COLLINEARITY_TOLERANCE = 1e-9


def _build_long_correlation_matrix(
    spark: SparkSession,
    columns: Sequence[str],
    output_col: str,
    sums: Sequence[np.ndarray],
    at_least: float = 0.0,
) -> DataFrame:
    """Build one row per ordered column pair from its count, sum of products and first column's sum of squares."""
    pair_counts, products, squares = sums
    scale = np.sqrt(squares * squares.T)
    correlation = np.clip(
        np.divide(products, scale, out=np.zeros_like(scale), where=scale > 0), -1, 1
    )
    rows = (
        (
            columns[i],
            columns[j],
            int(pair_counts[i, j]),
            float(correlation[i, j]) if scale[i, j] > 0 else None,
        )
        for i, j in np.argwhere(np.abs(correlation) >= at_least)
    )
    return create_local_df(
        spark,
        rows,
        f"feature_1 string, feature_2 string, n_used bigint, {output_col} double",
    )


def pearson_matrix(
    df: DataFrame, columns: Sequence[str], at_least: float = 0.0
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair in a materialized DataFrame.

    Pairs with an absolute correlation below ``at_least`` are omitted.
    """
    num_columns = len(columns)
    packed_df = df.selectExpr(f"{double_array_expr(columns)} AS numbers")

    def compute_totals(batch: pa.RecordBatch) -> list[np.ndarray]:
        values = as_matrix(batch, "numbers", num_columns)
        valid_mask = np.isfinite(values)
        return [valid_mask.sum(axis=0), values.sum(axis=0, where=valid_mask)]

    counts, sums = sum_batches(packed_df, compute_totals)
    column_means = sums / np.maximum(counts, 1)

    def compute_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
        values = as_matrix(batch, "numbers", num_columns)
        valid_mask = np.isfinite(values).astype(float)
        centred = np.where(valid_mask, values - column_means, 0.0)
        return [
            valid_mask.T @ valid_mask,
            centred.T @ valid_mask,
            (centred**2).T @ valid_mask,
            centred.T @ centred,
        ]

    pair_counts, pair_sums, raw_squares, raw_products = sum_batches(
        packed_df, compute_moments
    )
    pair_means = pair_sums / np.maximum(pair_counts, 1)
    squares = raw_squares - pair_sums * pair_means
    squares[squares <= _CONSTANT_TOLERANCE * raw_squares] = 0.0
    products = raw_products - pair_sums * pair_means.T
    return _build_long_correlation_matrix(
        df.sparkSession, columns, "pearson", [pair_counts, products, squares], at_least
    )


def _append_target_sums(
    sums: Sequence[np.ndarray],
    ranks_df: DataFrame,
    weight_index_expr: str,
    packed_df: DataFrame,
) -> list[np.ndarray]:
    """Append a row and a column for a 0/1 target to each matrix of sums.

    A binary target's ranks are linear in its value, so the sums can be computed from value counts alone.
    """
    pair_counts, products, squares = (np.pad(matrix, (0, 1)) for matrix in sums)
    rank = f"ranks[{weight_index_expr}]"
    terms = {
        "n": "n",
        "events": "events",
        "product": f"events * {rank}",
        "square": f"n * pow({rank}, 2)",
    }
    moment_exprs = {name: f"sum({term})" for name, term in terms.items()}
    for position, n, events, product, square in aggregate(
        ranks_df, ["position"], moment_exprs
    ).collect():
        pair_counts[position, -1] = pair_counts[-1, position] = n
        products[position, -1] = products[-1, position] = product
        squares[position, -1], squares[-1, position] = square, events * (n - events) / n
    n, events = packed_df.selectExpr("count(*)", "count_if(is_event)").first()
    pair_counts[-1, -1] = n
    products[-1, -1] = squares[-1, -1] = events * (n - events)
    return [pair_counts, products, squares]


def spearman_matrix(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Compute the Spearman correlation of every ordered column pair, ranking within its pairwise-complete rows.

    Values are compared at 9 decimal places, and ties get their average rank.

    Each column is sorted once, as value counts with one weight per paired column: the number of rows where
    that column is non-null. Columns with the same null pattern share a weight. The ranks are then joined back
    to the rows. An optional ``target``, which must be 0/1 and non-null, is added to the matrix without that join.
    """
    if target and not columns:
        return spearman_matrix(df, [target])
    num_columns = len(columns)
    array_expr = array(
        round_for_comparison(finite_or_null(f"double({quote_identifier(name)})"))
        for name in columns
    )
    is_event = f"{quote_identifier(target)} = 1" if target else "false"
    packed_df = repartition_and_checkpoint(
        df.selectExpr(
            "monotonically_increasing_id() AS row_id",
            f"{array_expr} AS numbers",
            f"{is_event} AS is_event",
        )
    )
    null_hash_exprs = (
        f"IF(numbers[{i}] IS NULL, xxhash64(row_id), NULL)" for i in range(num_columns)
    )
    null_patterns = list(
        packed_df.selectExpr(
            *(f"struct(count({expr}), bit_xor({expr}))" for expr in null_hash_exprs)
        ).first()
    )
    not_null_conditions = [
        f"numbers[{null_patterns.index(pattern)}] IS NOT NULL"
        for pattern in null_patterns
    ]
    distinct_conditions = list(dict.fromkeys(not_null_conditions))
    weight_indices = [
        distinct_conditions.index(condition) for condition in not_null_conditions
    ]
    weights = {
        f"n{i}": f"count_if({condition})"
        for i, condition in enumerate(distinct_conditions)
    }

    values_df = posexplode_array(
        packed_df, "numbers", ["row_id", "numbers", "is_event"]
    ).filter("value IS NOT NULL")
    count_exprs = {"n": "count(*)", "events": "count_if(is_event)"}
    counts_df = store(
        aggregate(values_df, ["position", "value"], count_exprs | weights)
    )
    centred_ranks = array(f"{w}_below + ({w} - {w}_total) / 2" for w in weights)
    ranks_df = with_cumulative_sums(counts_df, ["position"], list(weights))
    ranks_df = store(
        ranks_df.selectExpr(
            "position", "value", "n", "events", f"{centred_ranks} AS ranks"
        )
    )
    ranked_values_df = join_lookup(
        values_df.drop("numbers", "is_event"),
        ranks_df.drop(*count_exprs),
        ["position", "value"],
        "inner",
    )
    ranked_rows_df = aggregate(
        ranked_values_df,
        ["row_id"],
        {"entries": "collect_list(struct(position, ranks))"},
    )
    num_weights = len(weights)

    def compute_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
        entry_lists = batch.column("entries")
        entries = pa.RecordBatch.from_struct_array(entry_lists.flatten())
        indices = (
            get_parent_row_indices(entry_lists),
            entries.column("position").to_numpy(),
        )
        valid_mask = np.zeros((len(entry_lists), num_columns))
        ranks_by_weight = np.zeros((len(entry_lists), num_columns, num_weights))
        valid_mask[indices], ranks_by_weight[indices] = 1.0, as_matrix(
            entries, "ranks", num_weights
        )
        pair_ranks = ranks_by_weight[:, :, weight_indices]
        return [
            valid_mask.T @ valid_mask,
            np.einsum("rij,rji->ij", pair_ranks, pair_ranks),
            np.einsum("rij,rij,rj->ij", pair_ranks, pair_ranks, valid_mask),
        ]

    sums = sum_batches(
        ranked_rows_df.select("entries"),
        compute_moments,
        get_shuffle_partitions(df.sparkSession),
    )
    if target:
        columns, sums = [*columns, target], _append_target_sums(
            sums, ranks_df, f"{literal(weight_indices)}[position]", packed_df
        )
    return _build_long_correlation_matrix(df.sparkSession, columns, "spearman", sums)


def compute_unexplained_variance(gram: np.ndarray) -> np.ndarray:
    """Compute 1 - R^2 for each column regressed on all others, given X'X with the intercept as its first column.

    The result is 0 for a perfectly collinear column and NaN for a constant column.
    """
    sums, raw_squares = gram[0, 1:], np.diag(gram)[1:]
    covariance = gram[1:, 1:] - np.outer(sums, sums) / max(gram[0, 0], 1)
    has_variance = np.diag(covariance) > _CONSTANT_TOLERANCE * raw_squares
    scale = np.sqrt(np.diag(covariance)[has_variance])
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(has_variance, has_variance)] / np.outer(scale, scale)
    )
    in_null_space = eigenvalues < 1e-12
    vif = (eigenvectors[:, ~in_null_space] ** 2 / eigenvalues[~in_null_space]).sum(
        axis=1
    )
    is_collinear = ((eigenvectors[:, in_null_space] ** 2).sum(axis=1) > 1e-12) | (
        vif * COLLINEARITY_TOLERANCE > 1
    )
    unexplained_variance = np.full(len(sums), np.nan)
    unexplained_variance[has_variance] = np.where(is_collinear, 0.0, 1 / vif)
    return unexplained_variance


def compute_vif(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing rate, and its variance inflation factor after median imputation."""
    num_columns = len(columns)
    materialized_df = store(df.select(*columns))
    medians = collect_column_percentiles(materialized_df, columns, [50])
    deviations = array(
        f"double({quote_identifier(name)}) - {literal(medians[name][0])}"
        for name in columns
    )

    def compute_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
        values = as_matrix(batch, "deviations", num_columns)
        missing_mask = ~np.isfinite(values)
        design_matrix = np.column_stack(
            [np.ones(len(values)), np.where(missing_mask, 0.0, values)]
        )
        return [design_matrix.T @ design_matrix, missing_mask.sum(axis=0)]

    gram, missing_counts = sum_batches(
        materialized_df.selectExpr(f"{deviations} AS deviations"), compute_moments
    )
    rows = (
        (
            name,
            missing_count / gram[0, 0] if gram[0, 0] else None,
            1 / unexplained if unexplained > 0 else None,
        )
        for name, missing_count, unexplained in zip(
            columns, missing_counts, compute_unexplained_variance(gram), strict=True
        )
    )
    return create_local_df(
        df.sparkSession, rows, "feature string, missing_share double, vif double"
    )
