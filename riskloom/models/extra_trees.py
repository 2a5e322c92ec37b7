"""Extremely randomised trees (Geurts et al., 2006), grown level by level.

Each node samples a few features, draws a random threshold within each feature's range at that node, and picks the split
that reduces Gini impurity most. No threshold search is needed: one aggregation per level counts the rows above every
candidate threshold, across all nodes of all trees. Numeric features need a second aggregation for their ranges;
indicators can only be split between 0 and 1.

Random draws are hashes of the seed and node id, so they are independent of partitioning and task retries. Nodes are
numbered as in a binary heap, tree after tree. A node table has at most ``trees * 2 ** (max_depth + 1)`` rows regardless
of the number of applicants, which bounds the size of every broadcast in this module.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import array
from riskloom.models.design import DesignMatrix
from riskloom.models.trials import ScoredModel
from riskloom.operators.batches import as_matrix, get_parent_row_indices
from riskloom.operators.frames import aggregate, with_columns, union_all
from riskloom.operators.sampling import SEED
from riskloom.runtime import checkpoint, get_shuffle_partitions

MAX_NODES = 4_000_000
# Fixed-point scale for summing leaf rates as integers, so that identical rows get exactly equal scores.
_RATE_STEPS = 2**40
# Rows traverse each tree in blocks of about this size, so that its nodes stay in the CPU cache.
BLOCK_ROWS = 4_000
# Each task intersects node bitsets in chunks of about this many 64-bit words.
_MAX_INTERSECTION_WORDS = 8_192


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters: the number of trees, their size limits and the random seed."""

    trees: int = 160
    max_depth: int = 10
    min_leaf_rows: int = 80
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees * self.span > MAX_NODES:
            raise ValueError(
                f"{self.trees} trees of depth {self.max_depth} could have more than {MAX_NODES} nodes"
            )

    @property
    def span(self) -> int:
        """The number of node ids reserved per tree."""
        return 2 ** (self.max_depth + 1)

    @property
    def roots(self) -> str:
        """SQL generator expression for the root ``node`` of every tree."""
        return f"explode(sequence(1, {self.trees * self.span}, {self.span})) AS node"

    def child(self, is_above: str) -> str:
        """Return SQL for the id of the right child of ``node`` if ``is_above``, otherwise the left child."""
        return f"node + node % {self.span} + int({is_above})"


def pack_features(rows: DataFrame, design: DesignMatrix, *keep: str) -> DataFrame:
    """Select the ``keep`` columns and ``numbers``, and pack the indicators into ``bits``, an array of 64-bit words."""
    words = array(
        f"aggregate(indicators, 0L, (word, level) -> word | IF(shiftright(level, 6) = {idx}, shiftleft(1L, level), 0L))"
        for idx in range(len(design.layout.levels) // 64 + 1)
    )
    return rows.selectExpr(*keep, "numbers", f"{words} AS bits")


def _value(feature: str, design: DesignMatrix) -> str:
    """Return SQL for a row's value at the given feature index; numeric features precede indicators."""
    n_numeric = len(design.layout.numeric)
    level = f"{feature} - {n_numeric}" if n_numeric else feature
    indicator = f"double(shiftright(bits[shiftright({level}, 6)], {level}) & 1L)"
    return (
        f"IF({feature} < {n_numeric}, numbers[{feature}], {indicator})"
        if n_numeric
        else indicator
    )


def _group_into_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Hash-partition rows evenly and group them into ``block`` arrays. ``size`` is an upper bound on the row count."""
    n_partitions = min(
        get_shuffle_partitions(rows.sparkSession), math.ceil(size / BLOCK_ROWS)
    )
    n_blocks = n_partitions * math.ceil(size / BLOCK_ROWS / n_partitions)
    bucketed = rows.selectExpr(
        f"int(pmod(xxhash64(numbers, bits), {n_blocks})) AS lot", "struct(*) AS own"
    )
    return checkpoint(
        aggregate(
            bucketed.repartitionById(n_partitions, "lot"),
            ["lot"],
            {"block": "collect_list(own)"},
        )
    )


def _descend(
    at_roots: DataFrame,
    levels: list[DataFrame],
    design: DesignMatrix,
    forest: ForestParams,
    how: str,
) -> DataFrame:
    """Route rows from the roots through each level's splits. An 'inner' join drops rows that reach a leaf early."""
    reached = at_roots
    other_cols = at_roots.drop("node").columns
    child_expr = forest.child(f"{_value('feature', design)} > threshold")
    for splits in levels:
        reached = reached.join(
            broadcast(splits.select("node", "feature", "threshold")), "node", how
        )
        reached = reached.selectExpr(
            *other_cols, f"coalesce({child_expr}, node) AS node"
        )
    return reached


def _draw(
    nodes: DataFrame,
    reached: DataFrame | None,
    design: DesignMatrix,
    forest: ForestParams,
) -> DataFrame:
    """Sample candidate ``features`` and ``thresholds`` per node. ``reached`` is only needed for numeric features."""
    n_features = len(design.layout.terms)
    slots = range(math.isqrt(n_features))
    hashed_features = f"transform(sequence(0, {n_features - 1}), feature -> struct(xxhash64({forest.seed}, node, feature), feature))"
    candidates = with_columns(
        nodes,
        {"features": f"slice(sort_array({hashed_features}).feature, 1, {len(slots)})"},
    )
    if not design.layout.numeric:
        return with_columns(
            candidates, {"thresholds": f"array_repeat(0.5D, {len(slots)})"}
        )

    values = [_value(f"features[{slot}]", design) for slot in slots]
    bound_exprs = {
        bound: array(f"{bound}({value})" for value in values)
        for bound in ("min", "max")
    }
    ranges = aggregate(
        reached.join(broadcast(candidates.select("node", "features")), "node"),
        ["node"],
        bound_exprs,
    )
    fraction = f"shiftrightunsigned(xxhash64({forest.seed}, node, feature, 'threshold'), 11) / {2**53}L"
    thresholds = f"transform(features, (feature, slot) -> min[slot] + (max[slot] - min[slot]) * ({fraction}))"
    return with_columns(
        candidates.join(ranges, "node"), {"thresholds": thresholds}
    ).drop(*bound_exprs)


def _count_rows_above_thresholds(
    candidates: DataFrame, reached: DataFrame, design: DesignMatrix
) -> DataFrame:
    """Count the rows ``above`` each candidate threshold, as one array per ``node`` and ``target``."""
    slots = range(math.isqrt(len(design.layout.terms)))
    conditions = (
        f"{_value(f'features[{slot}]', design)} > thresholds[{slot}]" for slot in slots
    )
    joined = reached.join(broadcast(candidates.drop("n", "events")), "node")
    return aggregate(
        joined,
        ["node", "target"],
        {"above": array(f"sum(IF({cond}, n, 0))" for cond in conditions)},
    )


def _build_bitsets(indicators: pa.ListArray, n_features: int) -> np.ndarray:
    """Build row bitsets, 64 rows per word: one per indicator for rows without it, then one each for rows with it."""
    is_set = np.zeros((n_features, 64 * math.ceil(len(indicators) / 64)), bool)
    levels = indicators.flatten().to_numpy()
    is_set[levels[levels >= 0], get_parent_row_indices(indicators)[levels >= 0]] = True
    words = np.packbits(is_set, axis=1).view(np.uint64)
    return np.vstack([~words, words])


def _count_rows_with_bitsets(
    candidates: DataFrame,
    levels: list[DataFrame],
    design: DesignMatrix,
    forest: ForestParams,
) -> DataFrame:
    """Compute :func:`_count_rows_above_thresholds` per partition for indicator-only designs, without tree traversal.

    A node's rows are the intersection of the bitsets along its path, so they are found and counted 64 at a time.
    """
    n_features = len(design.layout.terms)
    split_features = np.zeros(forest.trees * forest.span, np.int32)
    if levels:
        splits = union_all(levels).select("node", "feature").toArrow()
        split_features[splits["node"].to_numpy()] = splits["feature"].to_numpy()
    [node_batch] = (
        candidates.select("node", "features").toArrow().combine_chunks().to_batches()
    )
    nodes = node_batch["node"].to_numpy()
    candidate_indices = n_features + as_matrix(
        node_batch, "features", math.isqrt(n_features)
    )
    heap_index = nodes[:, None] % forest.span
    path_nodes = heap_index >> np.arange(len(levels), dtype=np.int32)
    path_indices = split_features[
        nodes[:, None] - heap_index + path_nodes // 2
    ] + n_features * (path_nodes % 2)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            targets = batch["events"].to_numpy()
            for target in np.unique(targets):
                bitsets = _build_bitsets(
                    batch["indicators"].filter(targets == target), n_features
                )
                above = totals.setdefault(
                    target, np.zeros(candidate_indices.shape, np.int64)
                )
                chunk_size = _MAX_INTERSECTION_WORDS // bitsets.shape[1] + 1
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(nodes), chunk_size)
                ):
                    node_masks = np.bitwise_and.reduce(
                        bitsets[path_indices[chunk]], axis=1, keepdims=True
                    )
                    above[chunk] += np.bitwise_count(
                        node_masks & bitsets[candidate_indices[chunk]]
                    ).sum(axis=2, dtype=np.int32)
        for target, above in totals.items():
            count_lists = pa.FixedSizeListArray.from_arrays(
                above.ravel(), above.shape[1]
            ).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "target": np.full_like(nodes, target),
                    "above": count_lists,
                }
            )

    rows = design.observations().select("indicators", "events")
    return rows.mapInArrow(count_partition, "node int, target int, above array<bigint>")


def _find_best_splits(
    candidates: DataFrame,
    class_counts: DataFrame,
    design: DesignMatrix,
    forest: ForestParams,
) -> DataFrame:
    """Return each node's best valid split, if any, with the row and event counts ``above`` its threshold."""
    slots = range(math.isqrt(len(design.layout.terms)))
    agg_exprs = {
        "n_above": array(f"sum(above[{slot}])" for slot in slots),
        "events_above": array(f"sum(above[{slot}] * target)" for slot in slots),
    }
    counts = aggregate(class_counts, ["node"], agg_exprs)
    splits = counts.join(broadcast(candidates), "node").selectExpr(
        "node",
        "n",
        "events",
        "inline(arrays_zip(features, thresholds, n_above, events_above)) AS (feature, threshold, above, events_above)",
    )
    # The Gini impurity decrease is twice this value, minus a term that is constant across the node's splits.
    purity = (
        "pow(events_above, 2) / above + pow(events - events_above, 2) / (n - above)"
    )
    best_agg = {
        "best": f"max(struct({purity} AS purity, feature, threshold, above, events_above))"
    }
    valid_splits = splits.filter(
        f"least(above, n - above) >= {max(forest.min_leaf_rows, 1)}"
    )
    return (
        aggregate(valid_splits, ["node", "n", "events"], best_agg)
        .selectExpr("node", "n", "events", "best.*")
        .drop("purity")
    )


def _build_child_nodes(splits: DataFrame, forest: ForestParams) -> DataFrame:
    return splits.selectExpr("*", "explode(array(false, true)) AS is_above").selectExpr(
        f"{forest.child('is_above')} AS node",
        "IF(is_above, above, n - above) AS n",
        "IF(is_above, events_above, events - events_above) AS events",
    )


def grow_forest(
    design: DesignMatrix, forest: ForestParams = ForestParams()
) -> tuple[DataFrame, list[DataFrame]]:
    """Return every ``node`` with training counts ``n`` and ``events``, and each level's split features and thresholds.

    Each tree is trained on all training rows, unweighted. When traversal is needed, identical rows are merged first.
    """
    rows = pack_features(design.observations(), design, "n", "events")
    totals = rows.selectExpr("sum(n) AS n", "sum(events) AS events").filter("n > 0")
    frontier = checkpoint(totals.selectExpr(forest.roots, "n", "events"))
    if (root := frontier.first()) is None:
        raise ValueError("there are no fit rows to grow trees on")
    at_roots = None
    if design.layout.numeric:
        labelled = rows.withColumnRenamed("events", "target")
        merged = aggregate(labelled, ["numbers", "bits", "target"], {"n": "count(*)"})
        at_roots = (
            _group_into_blocks(merged, root.n)
            .selectExpr("block", forest.roots)
            .selectExpr("node", "inline(block)")
        )

    nodes, levels = [frontier], []
    while design.layout.terms and len(levels) < forest.max_depth:
        reached = (
            None
            if at_roots is None
            else _descend(at_roots, levels, design, forest, "inner")
        )
        splittable = frontier.filter(
            f"n >= {2 * forest.min_leaf_rows} AND events BETWEEN 1 AND n - 1"
        )
        candidates = checkpoint(_draw(splittable, reached, design, forest))
        if candidates.isEmpty():
            break
        counts = (
            _count_rows_with_bitsets(candidates, levels, design, forest)
            if reached is None
            else _count_rows_above_thresholds(candidates, reached, design)
        )
        levels.append(checkpoint(_find_best_splits(candidates, counts, design, forest)))
        frontier = _build_child_nodes(levels[-1], forest)
        nodes.append(frontier)
    return union_all(nodes), levels


def extra_trees(
    design: DesignMatrix, forest: ForestParams = ForestParams()
) -> ScoredModel:
    """Train a forest and score each row by its leaf's training event rate, averaged over all trees."""
    nodes, levels = grow_forest(design, forest)
    rates = nodes.selectExpr(
        "node", f"bigint(rint(events / n * {_RATE_STEPS}L)) AS rate"
    )
    at_roots = pack_features(design.rows, design, *design.identity).selectExpr(
        "*", forest.roots
    )
    leaves = _descend(at_roots, levels, design, forest, "left")
    score_agg = {"score": f"sum(rate) / {forest.trees * _RATE_STEPS}L"}
    return ScoredModel(
        aggregate(leaves.join(broadcast(rates), "node"), design.identity, score_agg)
    )
