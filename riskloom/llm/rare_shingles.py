"""Split an oversized bucket of similar documents by their rarest shingles, without separating near-duplicates.

Shingles are ordered globally by frequency, rarest first. In any two documents, the first shared shingle precedes all
other shared shingles. Its position in a document therefore bounds their overlap, and with it the size of any match
that can be found through that shingle (the positional filter of Xiao et al., 2008). Pages built from one template
start with their unique shingles, and have too few left to meet the threshold once the template's shingles begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.llm.components import connected_components
from riskloom.llm.joins import join_lookup
from riskloom.operators.frames import aggregate
from riskloom.runtime import release, store


def _select_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``shingle`` that could be the first a node shares with a match of at most ``reach`` shingles."""
    entries = shingle_sets.selectExpr(
        "node", "root", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    frequencies = aggregate(
        entries,
        ["shingle"],
        {"holders": "count(*)", "is_shared": "min(root) < max(root)"},
    )
    shared = join_lookup(
        entries, frequencies.filter("is_shared").drop("is_shared"), "shingle"
    )
    by_frequency_desc = {
        "shingles": "sort_array(collect_list(struct(holders, shingle)), false).shingle"
    }
    ranked = aggregate(shared, ["node", "root", "size"], by_frequency_desc).selectExpr(
        "node", "root", "size", "posexplode(shingles) AS (followers, shingle)"
    )
    max_size_expr = (
        f"(followers + 1L) * {100 + threshold_pct} DIV {threshold_pct} - size AS reach"
    )
    return ranked.filter(
        f"100L * (followers + 1) >= {threshold_pct}L * size"
    ).selectExpr("* EXCEPT (followers)", max_size_expr)


def split_oversized_bucket(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign a sub-bucket ``part`` to each node of a stored table of ``node``, ``root`` and distinct ``shingles``.

    Two nodes with different component roots and a similarity of at least ``threshold_pct`` percent always get the same
    part. Nodes that share no prefix shingle with a possible match are omitted.
    """
    prefixes = store(_select_prefix_shingles(shingle_sets, threshold_pct))
    agg_exprs = {
        "smallest": "min(struct(size, node))",
        "longest_reach": "max(reach)",
        "is_shared": "min(root) < max(root)",
    }
    blocking_keys = aggregate(prefixes, ["shingle"], agg_exprs).filter(
        "is_shared AND smallest.size <= longest_reach"
    )
    pairs = join_lookup(prefixes, blocking_keys, "shingle").filter(
        "smallest.size <= reach AND size <= longest_reach"
    )
    components = connected_components(
        pairs.selectExpr("node", "smallest.node AS other_node")
    )
    release(prefixes)
    return components.selectExpr(
        "explode(array(node, root)) AS node", "root AS part"
    ).distinct()
