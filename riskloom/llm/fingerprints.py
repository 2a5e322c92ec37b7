"""FracMinHash text sketches, implemented as Spark SQL expressions and jobs.

A sketch keeps every shingle hash in the lowest fixed fraction of the hash space, so each shingle is sampled
independently of the rest of the text. Sketches therefore merge by union and grow with the text. Unlike fixed-size
sketches, they can estimate the containment of a short text in a very long one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.expressions import quote_identifier
from riskloom.llm.corpus import select_keyed_text
from riskloom.llm.joins import join_lookup
from riskloom.operators.frames import aggregate
from riskloom.runtime import store

# Shingles are UTF-8 byte n-grams, which need no tokenisation and so work for any script.
SHINGLE_BYTES = 16
SAMPLE_FRACTION = 1 / 32
# Hash text in overlapping sections to avoid holding all of a long text's hashes in memory at once.
_SECTION_BYTES = 4096


def sketch(
    text: str, fraction: float = SAMPLE_FRACTION, shingle_bytes: int = SHINGLE_BYTES
) -> str:
    """Return SQL for a text's sampled shingle hashes, deduplicated and sorted in ascending order.

    Text shorter than ``shingle_bytes`` is a single shingle. Null or empty text produces an empty sketch.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    max_hash = -(2**63) + max(int(fraction * 2**64), 1) - 1
    text_bytes = f"binary(coalesce({text}, ''))"
    sections = (
        f"flatten(transform(array({text_bytes}), data -> "
        f"transform(sequence(1, greatest(length(data) - {shingle_bytes - 1}, 1), {_SECTION_BYTES}), "
        f"start -> substr(data, start, {_SECTION_BYTES + shingle_bytes - 1}))))"
    )
    shingle_hash = f"xxhash64(substr(section, at, {shingle_bytes}))"
    starts = f"sequence(1, greatest(length(section) - {shingle_bytes - 1}, 1))"
    sampled_hashes = f"transform(filter({starts}, at -> {shingle_hash} <= {max_hash}L), at -> {shingle_hash})"
    hashes = f"flatten(transform(filter({sections}, section -> length(section) > 0), section -> {sampled_hashes}))"
    return f"sort_array(array_distinct({hashes}))"


def merge_sketches(left: str, right: str) -> str:
    """Return SQL for the sorted union of two sketches."""
    return f"sort_array(array_union({left}, {right}))"


def containment(query: str, reference: str) -> str:
    """Return SQL estimating the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return f"try_divide(size(array_intersect({query}, {reference})), size({query}))"


def estimate_jaccard(left: str, right: str) -> str:
    """Return SQL estimating the Jaccard similarity of two texts; null if both sketches are empty."""
    return f"try_divide(size({left}) + size({right}), size(array_union({left}, {right}))) - 1"


def format_sketch(hashes: str, text: str) -> str:
    """Return SQL that formats a sketch as 16 hex digits per hash.

    An empty sketch falls back to ``#`` plus the hash of the full text, so short texts remain distinguishable.
    """
    hex_digits = (
        f"array_join(transform({hashes}, value -> lpad(hex(value), 16, '0')), '')"
    )
    return f"IF(size({hashes}) > 0, {hex_digits}, concat('#', hex(xxhash64(coalesce({text}, '')))))"


def compare_texts(
    df: DataFrame,
    text_col: str,
    reference_cols: Mapping[str, str],
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text_col`` and compare it with each named reference column.

    Each name in ``reference_cols`` adds ``<name>_fingerprint``, ``near_<name>`` (Jaccard similarity) and
    ``contained_in_<name>``. If an empty sketch leaves a score undefined, it is 1 for equal fingerprints and 0
    otherwise. Null text is treated as empty. The new columns overwrite existing columns of the same name, and each
    row is scored independently.
    """
    base_sketch = {"hashes": sketch(quote_identifier(text_col), fraction)}
    sketch_exprs = base_sketch | {
        f"{name}_hashes": sketch(quote_identifier(column), fraction)
        for name, column in reference_cols.items()
    }
    fingerprint_exprs = {
        "fingerprint": format_sketch("hashes", f"row.{quote_identifier(text_col)}")
    }
    similarity_exprs = {}
    for name, column in reference_cols.items():
        fingerprint_exprs[f"{name}_fingerprint"] = format_sketch(
            f"{name}_hashes", f"row.{quote_identifier(column)}"
        )
        exact_match = f"double(coalesce(row.{quote_identifier(text_col)}, '') = coalesce(row.{quote_identifier(column)}, ''))"
        similarity_exprs[f"near_{name}"] = (
            f"coalesce({estimate_jaccard('hashes', f'{name}_hashes')}, {exact_match})"
        )
        similarity_exprs[f"contained_in_{name}"] = (
            f"coalesce({containment('hashes', f'{name}_hashes')}, {exact_match})"
        )
    new_cols = fingerprint_exprs | similarity_exprs
    passthrough_cols = (
        f"row.{quote_identifier(name)}" for name in df.columns if name not in new_cols
    )
    sketched_df = df.selectExpr(
        "struct(*) AS row", *(f"{sql} AS {name}" for name, sql in sketch_exprs.items())
    )
    return sketched_df.selectExpr(
        *passthrough_cols, *(f"{sql} AS {name}" for name, sql in new_cols.items())
    )


def sketch_documents(docs: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Return the ``doc_key`` and ``sketch`` for each row."""
    return select_keyed_text(docs).selectExpr(
        "doc_key", f"{sketch('text', fraction)} AS sketch"
    )


def build_collection_sketch(sketches: DataFrame) -> DataFrame:
    """Merge document sketches into a collection sketch with one distinct ``hash`` per row."""
    return (
        sketches.selectExpr("explode_outer(sketch) AS hash")
        .filter("hash IS NOT NULL")
        .distinct()
    )


def estimate_collection_containment(
    sketches: DataFrame, collection: DataFrame
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_key`` in the output of :func:`build_collection_sketch`.

    The estimate is null for documents with an empty sketch.
    """
    hashes = store(sketches).selectExpr("doc_key", "explode_outer(sketch) AS hash")
    joined = join_lookup(
        hashes.filter("hash IS NOT NULL"),
        collection.selectExpr("hash", "true AS found"),
        "hash",
        "left",
    )
    with_empty_sketches = joined.unionByName(
        hashes.filter("hash IS NULL"), allowMissingColumns=True
    )
    return aggregate(
        with_empty_sketches,
        ["doc_key"],
        {"containment": "try_divide(count(found), count(hash))"},
    )
