"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.llm.joins import join_lookup
from riskloom.operators.frames import aggregate
from riskloom.runtime import store

# No step adds edges, so the initial edge count can size the partitions for every iteration.
_EDGES_PER_TASK = 500_000


def _min_parent_per_node(edges: DataFrame, num_partitions: int) -> DataFrame:
    return aggregate(edges, ["node"], {"lowest": "min(parent)"}).coalesce(
        num_partitions
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    joined = join_lookup(
        edges,
        _min_parent_per_node(edges, num_partitions).withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return store(
        joined.selectExpr("node", "coalesce(lowest, parent) AS parent")
        .distinct()
        .coalesce(num_partitions)
    )


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    joined = join_lookup(edges, _min_parent_per_node(edges, num_partitions), "node")
    reparented = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return store(reparented.distinct().coalesce(num_partitions))


def _has_converged(edges: DataFrame, num_partitions: int) -> bool:
    endpoints = edges.selectExpr("posexplode(array(parent, node)) AS (is_child, id)")
    unconverged = aggregate(
        endpoints, ["id"], {"is_unsettled": "max(is_child) = 1 AND count(*) > 1"}
    ).filter("is_unsettled")
    return unconverged.coalesce(num_partitions).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Every step is materialised, and the number of steps is logarithmic even for a
    long chain.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = store(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while not _has_converged(edges, num_partitions):
        edges = _large_star(_small_star(edges, num_partitions), num_partitions)
    return edges.selectExpr("node", "parent AS root")
