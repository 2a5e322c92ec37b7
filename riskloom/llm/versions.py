"""Deduplicate and decontaminate documents using both their original and current text.

A step that edits text, such as removing repeated lines, can remove the words that identify a document as a duplicate
or as containing a benchmark item. Later steps therefore check the original text too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.llm.corpus import DOC_KEY
from riskloom.llm.decontamination import find_benchmark_matches
from riskloom.llm.joins import join_lookup, broadcast_if_small, exclude_documents
from riskloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.operators.frames import aggregate
from riskloom.runtime import store


def _distinct_doc_keys(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{DOC_KEY} AS doc_key"
    ).distinct()


def map_originals_to_current_docs(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Map each original's ``doc_key`` to ``owner``, the key of the current document with the same id.

    Null ids and ids shared by several distinct originals are omitted.
    """
    by_id = aggregate(
        _distinct_doc_keys(originals),
        ["doc_id"],
        {"doc_key": "min(doc_key)", "n_texts": "count(*)"},
    )
    mapping = (
        _distinct_doc_keys(docs)
        .withColumnRenamed("doc_key", "owner")
        .join(by_id.filter("n_texts = 1"), "doc_id")
    )
    return store(mapping.select("doc_key", "owner"))


def deduplicate_across_versions(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Drop near-duplicates by original text and then by current text, keeping the smallest id in each group.

    Originals of previously removed documents still connect a group, but are never chosen as its survivor. The two
    versions are searched separately, since almost every document is a near-duplicate of its own original.
    """
    members = find_near_duplicate_groups(originals).join(
        map_originals_to_current_docs(docs, originals), "doc_key"
    )
    members = store(members.select("component_id", "owner"))
    groups = aggregate(
        members,
        ["component_id"],
        {"survivor": "min(owner.doc_id)", "members": "count(*)"},
    )
    duplicates = join_lookup(
        members, groups.filter("members > 1"), "component_id"
    ).filter("NOT owner.doc_id <=> survivor")
    return drop_near_duplicates(
        exclude_documents(docs, duplicates.selectExpr("owner AS doc_key"))
    )


def decontaminate_across_versions(
    docs: DataFrame, originals: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Drop documents whose current or original text contains a benchmark item."""
    changed = map_originals_to_current_docs(docs, originals).filter("doc_key <> owner")
    original_texts = originals.select("doc_id", "text")
    changed_keys = broadcast_if_small(changed.select("doc_key"))
    changed_originals = original_texts.join(
        changed_keys, expr(DOC_KEY) == changed_keys["doc_key"], "left_semi"
    )
    contaminated = (
        find_benchmark_matches(
            docs.select("doc_id", "text").union(changed_originals), benchmark
        )
        .select("doc_key")
        .distinct()
    )
    return exclude_documents(
        docs, contaminated.union(contaminated.join(changed, "doc_key").select("owner"))
    )
