"""Group spelling variants by linking each word to a much more frequent word at edit distance 1.

Near words (edit distance 1) are found with a :mod:`~riskloom.llm.position_index`. A single index would make every
query scan the whole vocabulary, so words are first assigned to blocks such that every near pair shares one:

- If the first difference between two near words falls in a given range, they have the same prefix before that range
  and the same suffix after it. These form the blocking key, and only the core substring within the range is indexed.
- The initial ranges are the two halves of a word. Oversized blocks are bisected again, so a stem shared by a third of
  the vocabulary costs a few more iterations rather than a quadratic search.
- Each pair is found in exactly one block, so the bitset cardinalities sum to a word's number of near words. Words are
  indexed by descending frequency, so the lowest set bit is the best match. Pairs are never materialised.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.expressions import literal
from riskloom.llm.chunks import to_code_point_matrix
from riskloom.llm.corpus import repartition_if_small
from riskloom.llm.joins import join_lookup
from riskloom.llm.position_index import PositionIndex, build_bitsets, lowest_set_bits
from riskloom.operators.frames import aggregate, with_columns, union_all
from riskloom.runtime import get_shuffle_partitions, store

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

# Small blocks are packed into pages of about this many words, one index per page. Also sizes the query batches.
_PAGE_WORDS = 768
_GROUP_WORDS = 100_000
# Groups words of length `size` or `size + 1` to find pairs whose first difference is in [`start`, `stop`).
_BLOCKING_KEY = "concat_ws(' ', size, start, stop, concat(left(word, start), right(word, size - stop)))"
_CORE_SUBSTRING = "substr(word, start + 1, stop - start + length(word) - size)"
_MATCH_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "near": pa.string(),
        "near_n": pa.int64(),
    }
)


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for word length and count, the canonical form's frequency ratio, and block splitting."""

    min_chars: int = 5
    min_count: int = 3
    form_factor: int = 2
    block_words: int = 4096


def extract_word_occurrences(
    docs_df: DataFrame, min_chars: int = VariantConfig.min_chars, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_chars`` letters, lowercasing only A-Z.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    tokens_expr = f"explode(regexp_extract_all(text, {literal(f'[{letters}]{{{min_chars},}}')}, 0)) AS run"
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_expr = (
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word"
    )
    return (
        repartition_if_small(docs_df.select("doc_id", "text"))
        .selectExpr("doc_id", tokens_expr)
        .selectExpr("doc_id", word_expr)
    )


def _bisect_blocks(entries_df: DataFrame) -> DataFrame:
    midpoint_expr = "shiftright(start + stop, 1)"
    halves_expr = f"inline(array(struct(start AS low, {midpoint_expr} AS high), struct({midpoint_expr} AS low, stop AS high)))"
    ranges_df = entries_df.selectExpr("word", "n", "size", halves_expr).where(
        "low < high"
    )
    return with_columns(
        ranges_df.withColumnsRenamed({"low": "start", "high": "stop"}),
        {"block": _BLOCKING_KEY},
    )


def assign_blocks(vocabulary_df: DataFrame, block_words: int) -> DataFrame:
    """Assign words to blocks, returning one row per ``word`` and ``block``.

    A block can exceed ``block_words`` only if its range is a single position, where the alphabet bounds its size.
    """
    sized_df = vocabulary_df.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    entries_df = _bisect_blocks(with_columns(sized_df, {"start": "0", "stop": "size"}))
    completed_dfs = []
    while True:
        block_sizes_df = aggregate(
            entries_df.where("stop - start > 1"),
            ["block"],
            {"is_crowded": f"count(*) > {block_words}"},
        )
        oversized_df = store(block_sizes_df.where("is_crowded"))
        if oversized_df.isEmpty():
            return union_all([*completed_dfs, entries_df])
        flagged_df = store(join_lookup(entries_df, oversized_df, "block", "left"))
        completed_dfs.append(flagged_df.where("is_crowded IS NULL").drop("is_crowded"))
        entries_df = _bisect_blocks(flagged_df.where("is_crowded"))


def _search_page(page: pa.Table, width: int) -> Iterator[pa.Table]:
    """Search a page of complete blocks, yielding each matched word's near-word count and best match in its block."""
    is_long, is_last = (page[name].to_numpy() for name in ("is_long", "is_last"))
    index = PositionIndex(
        to_code_point_matrix(pc.utf8_rpad(page["core"], width + 1)), is_long
    )
    unique_blocks, block_ids = np.unique(page["block"].to_numpy(), return_inverse=True)
    block_bitsets = build_bitsets(block_ids, len(unique_blocks))
    for start in range(0, len(page), 2 * _PAGE_WORDS):
        query_slice = slice(start, start + 2 * _PAGE_WORDS)
        same_start, one_edit = index.search(
            query_slice, block_bitsets[block_ids[query_slice]]
        )
        # Words with the same core prefix first differ after this range, so the next range counts them if there is one.
        match_bitsets = np.where(
            is_last[query_slice, None], one_edit, one_edit & ~same_start
        )
        match_counts = np.bitwise_count(match_bitsets).sum(axis=1, dtype=np.int64)
        matched_rows = np.flatnonzero(match_counts)
        best_matches = page.select(["word", "n"]).take(
            lowest_set_bits(match_bitsets[matched_rows])
        )
        yield pa.table(
            [
                page["word"].take(start + matched_rows),
                match_counts[matched_rows],
                *best_matches.columns,
            ],
            schema=_MATCH_SCHEMA,
        )


def _search_group(group: pa.Table) -> pa.Table:
    """Find near words in a group of equal-width blocks, skipping single-word blocks as they cannot contain a pair."""
    width = group["width"][0].as_py()
    block_ids = group["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    candidates = (
        group.drop_columns("block")
        .append_column("block", [block_ids])
        .filter(np.bincount(block_ids)[block_ids] > 1)
    )
    sorted_table = candidates.sort_by(
        [("block", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    block_starts = np.flatnonzero(np.diff(sorted_table["block"].to_numpy(), prepend=-1))
    page_starts = block_starts[np.diff(block_starts // _PAGE_WORDS, prepend=-1) > 0]
    pages = (
        sorted_table.slice(start, stop - start)
        for start, stop in pairwise([*page_starts, len(sorted_table)])
    )
    match_tables = (matches for page in pages for matches in _search_page(page, width))
    return pa.concat_tables([_MATCH_SCHEMA.empty_table(), *match_tables])


def find_near_words(
    vocabulary_df: DataFrame, block_words: int = VariantConfig.block_words
) -> DataFrame:
    """Add each word's near-word count ``n_near``, its best match ``near`` and that match's frequency ``near_n``.

    The input must be materialised, with one row per ``word`` and its frequency ``n``. Two words are near if they
    differ by one code point insertion, deletion or substitution. The best match is the most frequent, with ties
    broken by code point order.
    """
    n_buckets = math.ceil(4 * vocabulary_df.count() / _GROUP_WORDS) + 1
    entries_df = assign_blocks(vocabulary_df, block_words).selectExpr(
        "word",
        "n",
        "block",
        f"{_CORE_SUBSTRING} AS core",
        "length(word) > size AS is_long",
        "stop = size AS is_last",
        "stop - start AS width",
        f"pmod(xxhash64(block), {n_buckets}) AS share",
    )
    grouped_entries = entries_df.repartition(
        get_shuffle_partitions(vocabulary_df.sparkSession), "width", "share"
    ).groupBy("width", "share")
    agg_exprs = {
        "n": "max(n)",
        "n_near": "coalesce(sum(n_near), 0)",
        "near": "min(IF(near IS NULL, NULL, struct(-near_n, near))).near",
        "near_n": "max(near_n)",
    }
    matches_df = grouped_entries.applyInArrow(
        _search_group, from_arrow_schema(_MATCH_SCHEMA)
    )
    return aggregate(union_all([vocabulary_df, matches_df]), ["word"], agg_exprs)


def _resolve_roots(links_df: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the distance covered per iteration."""
    while True:
        joined_df = store(
            join_lookup(links_df, links_df.toDF("root", "further"), "root", "left")
        )
        links_df = joined_df.selectExpr("word", "coalesce(further, root) AS root")
        if joined_df.where("further IS NOT NULL").isEmpty():
            return links_df


def group_variants(
    occurrences_df: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Aggregate occurrences into one row per ``word`` with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words below the minimum length or count are excluded. ``form`` is the best match from :func:`find_near_words` if it
    is at least ``form_factor`` times as frequent, otherwise null. ``root`` is the end of the chain of forms, or the
    word itself if it has no form. Null words and other columns are ignored, and empty input returns no rows.
    """
    if config.form_factor <= 1:
        raise ValueError(
            "form_factor must exceed 1, or two words could be each other's form"
        )
    counts_df = store(
        aggregate(occurrences_df, ["word"], {"n": "count(*)"}).where(
            f"n >= {config.min_count}"
        )
    )
    vocabulary_df = counts_df.where(f"length(word) >= {max(config.min_chars, 1)}")

    has_form = f"near_n >= {config.form_factor} * n"
    form_exprs = {
        "form": f"IF({has_form}, near, NULL)",
        "form_n": f"IF({has_form}, near_n, NULL)",
    }
    forms_df = store(
        with_columns(
            find_near_words(vocabulary_df, config.block_words), form_exprs
        ).drop("near", "near_n")
    )
    roots_df = _resolve_roots(
        forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    joined_df = forms_df.join(roots_df.hint("merge"), "word", "left")
    return joined_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
