"""Hard negative mining for contrastive training: rows with a different label that score just below a positive.

Each of an anchor's positives needs the top-k rows within its own score window, and these windows overlap. Their upper
bounds split the score range into disjoint slots, so a row belongs to one slot however many windows contain it:

1. Anchor blocks are paired with row blocks in tiles of bounded size, and a first pass finds the positives.
2. A second pass keeps the top-k rows per anchor and slot, first within each tile and then across tiles.
3. A window reads its own slot and all lower-scoring ones in descending score order. Its lower bound can only truncate
   that list, so rows dropped by a combiner are never needed.

Vectors are quantised and scores are exact integer inner products, so ties break the same way on every machine. Blocks
are assigned by hashing the id, so even a label or vector shared by a third of the rows causes no task skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.llm.chunks import to_padded_matrix
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ranking import top_n_per_group
from riskloom.runtime import store

# Bounds the number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1_000_000
_COLLECT_BY_SCORE_DESC = (
    "sort_array(collect_list(struct(-score AS order, id, score, slot)))"
)


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, the score window as percentages of a positive's score, scale and tile size."""

    positives: int = 5
    negatives: int = 5
    lower_percent: int = 80
    upper_percent: int = 100
    # Each component x is quantised to floor(scale * x).
    scale: int = 256
    # Approximate number of vector components per tile from each side.
    tile_components: int = 4_000_000


class _BlockGrid(NamedTuple):
    anchor_blocks: int
    row_blocks: int
    dimensions: int
    # Doubles multiply much faster, and are exact as long as no sum can reach 2 ** 53.
    number_type: type


# Maps (anchor batch, scores, same-label mask, self-match mask) to the selected (anchor indices, row indices, slots).
_Selector = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]


def _quantise_vectors(
    vectors: DataFrame, anchor_condition: str, scale: int
) -> DataFrame:
    """Quantise and materialise the valid rows, deduplicated by ``id``, with ``label``, ``vector`` and ``is_anchor``."""
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    valid = vectors.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    vector = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    rows = store(
        valid.selectExpr(
            "bigint(vec_id) AS id",
            "label",
            vector,
            f"({anchor_condition}) <=> true AS is_anchor",
        )
    )
    if rows.selectExpr("count(*) = count(DISTINCT id)").first()[0]:
        return rows
    return store(
        aggregate(
            rows, ["id"], {"first": "min(struct(label, vector, is_anchor))"}
        ).select("id", "first.*")
    )


def _plan_block_grid(rows: DataFrame, config: MiningConfig) -> _BlockGrid:
    max_squared_norm = "max(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2)))"
    stats = rows.selectExpr(
        "count_if(is_anchor)",
        "count(*)",
        "greatest(max(size(vector)), 1)",
        f"nvl({max_squared_norm}, 0)",
    )
    n_anchors, n_rows, dimensions, max_score = stats.first()
    if max_score * max(config.lower_percent, config.upper_percent, 100) >= 2**63:
        raise OverflowError(
            "the vectors are too long for their scores to fit in 64 bits; lower the scale"
        )
    rows_per_block = max(config.tile_components // dimensions, 1)
    anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = math.ceil(max(n_rows / rows_per_block, cores / anchor_blocks))
    return _BlockGrid(
        anchor_blocks,
        row_blocks,
        dimensions,
        np.float64 if max_score < 2**52 else np.int64,
    )


def _top_k_per_slot(
    anchors: DataFrame, rows: DataFrame, grid: _BlockGrid, selector: _Selector, k: int
) -> DataFrame:
    """Return the ``id`` and ``score`` of the top ``k`` rows chosen by ``selector`` per ``anchor_id`` and ``slot``."""

    def compute_tile_top_k(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
        tile_rows = tile_rows.sort_by("id")
        results = [np.zeros((4, 0), np.int64)]
        row_ids = tile_rows["id"].to_numpy()
        row_vectors = to_padded_matrix(tile_rows["vector"], grid.dimensions, 0).astype(
            grid.number_type
        )
        labels = tile_rows["label"].unique()
        row_labels = pc.index_in(tile_rows["label"], labels).to_numpy()
        batch_size = _MAX_SCORES_PER_BATCH // max(len(tile_rows), 1) + 1
        for start in range(0, len(tile_anchors) if len(tile_rows) else 0, batch_size):
            batch = tile_anchors.slice(start, batch_size)
            anchor_ids = batch["id"].to_numpy()
            anchor_labels = pc.index_in(batch["label"], labels).fill_null(-1).to_numpy()
            scores = (
                to_padded_matrix(batch["vector"], grid.dimensions, 0).astype(
                    grid.number_type
                )
                @ row_vectors.T
            ).astype(np.int64)
            anchor_idx, row_idx, slots = selector(
                batch,
                scores,
                anchor_labels[:, None] == row_labels,
                anchor_ids[:, None] == row_ids,
            )
            # Higher scores fall in earlier slots, and the sort is stable, so ties stay ordered by id.
            candidates = np.array(
                [
                    anchor_ids[anchor_idx],
                    slots,
                    row_ids[row_idx],
                    scores[anchor_idx, row_idx],
                ]
            )
            candidates = candidates[:, np.lexsort((-candidates[3], anchor_idx))]
            beyond_top_k = (candidates[:2, k:] == candidates[:2, :-k]).all(axis=0)
            results.append(
                np.delete(candidates, k + np.flatnonzero(beyond_top_k), axis=1)
            )
        return pa.table(list(np.hstack(results)), ["anchor_id", "slot", "id", "score"])

    def group_by_tile(
        df: DataFrame, n_blocks: int, n_other_blocks: int, tile_expr: str
    ) -> DataFrame:
        block_columns = {
            "own": f"pmod(xxhash64(id), {n_blocks})",
            "other": f"explode(sequence(0, {n_other_blocks - 1}))",
        }
        # Re-alias the columns so Spark can disambiguate the two sides, which come from the same table.
        tiled = (
            with_columns(df, block_columns)
            .selectExpr(*df.columns, f"int({tile_expr})")
            .toDF(*df.columns, "tile")
        )
        return tiled.repartitionById(
            grid.anchor_blocks * grid.row_blocks, "tile"
        ).groupBy("tile")

    grouped_anchors = group_by_tile(
        anchors, grid.anchor_blocks, grid.row_blocks, f"own * {grid.row_blocks} + other"
    )
    grouped_rows = group_by_tile(
        rows, grid.row_blocks, grid.anchor_blocks, f"other * {grid.row_blocks} + own"
    )
    tile_top_k = grouped_anchors.cogroup(grouped_rows).applyInArrow(
        compute_tile_top_k, "anchor_id long, slot long, id long, score long"
    )
    return top_n_per_group(
        tile_top_k, ["anchor_id", "slot"], [desc("score"), "id"], k, "place"
    )


def _find_positives(rows: DataFrame, grid: _BlockGrid, k: int) -> DataFrame:
    """Return the top ``k`` ``positives`` per ``anchor_id`` as an array sorted by descending score."""

    def select_positives(
        _: pa.Table, scores: np.ndarray, same_label: np.ndarray, is_self: np.ndarray
    ) -> tuple:
        eligible = same_label & ~is_self
        kth_idx = max(scores.shape[1] - k, 0)
        threshold = np.partition(
            np.where(eligible, scores, np.iinfo(np.int64).min), kth_idx, axis=1
        )[:, [kth_idx]]
        anchor_idx, row_idx = np.nonzero(eligible & (scores >= threshold))
        return anchor_idx, row_idx, np.zeros_like(row_idx)

    top_k = _top_k_per_slot(rows.filter("is_anchor"), rows, grid, select_positives, k)
    return aggregate(top_k, ["anchor_id"], {"positives": _COLLECT_BY_SCORE_DESC})


def _find_negative_candidates(
    anchors: DataFrame, rows: DataFrame, grid: _BlockGrid, config: MiningConfig
) -> DataFrame:
    """Return each slot's top ``candidates`` per ``anchor_id``, best first. Slot i ends at positive i's upper bound."""

    def select_negatives(
        batch: pa.Table, scores: np.ndarray, same_label: np.ndarray, _: np.ndarray
    ) -> tuple:
        # An anchor with fewer positives is padded with its last one, which preserves its slot order.
        limits = np.minimum.accumulate(
            to_padded_matrix(batch["limits"], config.positives, np.iinfo(np.int64).max),
            axis=1,
        )
        upper_bounds = limits * config.upper_percent // 100
        lower_bound = -(-limits[:, -1:] * config.lower_percent // 100)
        anchor_idx, row_idx = np.nonzero(
            ~same_label & (scores >= lower_bound) & (scores <= upper_bounds[:, :1])
        )
        return (
            anchor_idx,
            row_idx,
            (upper_bounds[anchor_idx] >= scores[anchor_idx, row_idx, None]).sum(axis=1)
            - 1,
        )

    top_k = _top_k_per_slot(anchors, rows, grid, select_negatives, config.negatives)
    return aggregate(top_k, ["anchor_id"], {"candidates": _COLLECT_BY_SCORE_DESC})


def mine_hard_negatives(
    vectors: DataFrame, anchor_condition: str, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine hard negatives for the rows of ``vec_id``, ``label`` and ``embedding`` that match ``anchor_condition``.

    Rows are ranked by descending inner product with the anchor, with ties broken by id. Positives are the top rows
    with the anchor's label, excluding the anchor itself. For each positive, the top rows with a different label within
    its score window are returned as ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. An empty window, such as for a score below zero, yields no rows, and
    neither does an empty input.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate ids are resolved by keeping the row with the smallest label and vector. Other columns are
    ignored.
    """
    rows = _quantise_vectors(vectors, anchor_condition, config.scale)
    grid = _plan_block_grid(rows, config)
    positives = store(_find_positives(rows, grid, config.positives))
    anchors = rows.filter("is_anchor").join(
        positives.selectExpr("anchor_id AS id", "positives.score AS limits"), "id"
    )
    candidates = _find_negative_candidates(anchors, rows, grid, config).join(
        positives.hint("merge"), "anchor_id"
    )

    in_window = f"own -> own.slot >= place AND 100 * own.score >= {config.lower_percent} * positive.score"
    return (
        candidates.selectExpr(
            "anchor_id", "candidates", "posexplode(positives) AS (place, positive)"
        )
        .selectExpr(
            "*",
            f"posexplode(slice(filter(candidates, {in_window}), 1, {config.negatives})) AS (at, negative)",
        )
        .selectExpr(
            "anchor_id",
            "positive.id AS positive_id",
            "at + 1 AS rank",
            "negative.id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )
