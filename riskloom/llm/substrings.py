"""Exact substring deduplication: use suffix automata to remove long passages that occur in an earlier document.

Matching every document against every shard of the corpus would be quadratic, so windows are first routed by anchor,
the minimum hash of a window's shorter n-grams. Identical windows have the same anchor. Consecutive windows usually
share one too, and are merged into a run. A run can be a duplicate only if its anchor occurs in multiple documents.

The reference set holds the first occurrence of each distinct run. It is sharded by each anchor's first location, so
runs from the same copied text are co-located. Every later run is streamed through its shard's automaton, which
compares the actual words to decide what to remove. The automata are broadcast if the reference set is within a size
threshold. Otherwise, each shard is shuffled only to the tasks that match against it.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.chunks import (
    DOC_KEY_FIELD,
    combined,
    encoded,
    hash_words,
    map_chunks,
    reduce_sliding_windows,
)
from riskloom.llm.corpus import select_keyed_text
from riskloom.llm.joins import join_lookup, broadcast_if_small
from riskloom.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    find_matching_spans,
)
from riskloom.operators.frames import aggregate
from riskloom.runtime import get_shuffle_partitions, store

_SPAN_COLUMNS = f"{DOC_KEY_FIELD}, start long, stop long"
_WORD_WITH_SPACE = re.compile(rb"\s*\S+\s*")


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and broadcast thresholds. These affect performance only, not the result."""

    shard_words: int = 50_000
    # Broadcast all automata if the reference set has at most this many words (about 40 bytes each).
    broadcast_words: int = 1_000_000
    # Replicate a shard across tasks if more than this many words are matched against it.
    stream_words: int = 500_000
    # Anchors with more distinct runs than this are sharded independently, to avoid skewing their neighbours' shard.
    anchor_variants: int = 64


def _build_anchored_runs(
    passages_df: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each run's word offsets ``start`` and ``stop``, its ``anchor`` and its content hash ``variant``."""

    def compute_runs(chunk: pa.RecordBatch) -> tuple:
        word_hashes, word_counts = hash_words(encoded(chunk))
        n_windows = np.maximum(word_counts - window_size + 1, 0)
        row_indices = np.repeat(np.arange(len(word_counts)), n_windows)
        window_offsets = (
            np.arange(len(row_indices))
            - (np.cumsum(n_windows) - n_windows)[row_indices]
        )
        positions = window_offsets + (np.cumsum(word_counts) - word_counts)[row_indices]
        anchors = reduce_sliding_windows(
            reduce_sliding_windows(word_hashes, ngram_size, combined),
            window_size - ngram_size + 1,
            np.minimum,
        )[positions]
        first_windows = np.flatnonzero(
            (window_offsets == 0) | (anchors != np.roll(anchors, 1))
        )
        starts = (
            window_offsets[first_windows]
            + chunk.column("start").to_numpy()[row_indices[first_windows]]
        )
        return (
            chunk.column("doc_key").take(row_indices[first_windows]),
            starts,
            starts + np.diff(first_windows, append=len(row_indices)) + window_size - 1,
            anchors[first_windows].view(np.int64),
            np.add.reduceat(
                reduce_sliding_windows(word_hashes, window_size, combined)[positions],
                first_windows,
            ).view(np.int64),
        )

    return map_chunks(
        passages_df, compute_runs, f"{_SPAN_COLUMNS}, anchor long, variant long"
    )


def _find_shared_runs(
    passages_df: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return runs whose anchor occurs under multiple document ids, with the anchor's minimum and maximum id."""
    runs_df = store(_build_anchored_runs(passages_df, window_size, ngram_size))
    id_ranges_df = aggregate(
        runs_df,
        ["anchor"],
        {"first_id": "min(doc_key.doc_id)", "last_id": "max(doc_key.doc_id)"},
    )
    return store(
        join_lookup(runs_df, id_ranges_df.filter("first_id < last_id"), "anchor")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per ``doc_key``, merging overlapping or adjacent spans that match on all other columns."""
    label_cols = [
        name for name in spans_df.columns if name not in ("doc_key", "start", "stop")
    ]
    window_spec = (
        f"PARTITION BY {', '.join(['doc_key', *label_cols])} ORDER BY start, stop"
    )
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gaps_df = spans_df.repartition("doc_key").selectExpr(
        "*", f"start > {prev_max_stop} AS after_gap"
    )
    islands_df = gaps_df.selectExpr(
        "*", f"count_if(after_gap) OVER ({window_spec}) AS island"
    )
    merged_df = aggregate(
        islands_df,
        ["doc_key", *label_cols, "island"],
        {"start": "min(start)", "stop": "max(stop)"},
    )
    fields = ", ".join(["start", "stop", *label_cols])
    return aggregate(
        merged_df, ["doc_key"], {"spans": f"sort_array(collect_list(struct({fields})))"}
    )


def _extract_passages(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return one row per merged span, with the ``text`` it covers."""
    merged_spans_df = broadcast_if_small(_merge_spans(spans_df))

    def slice_texts(chunk: pa.RecordBatch) -> tuple:
        words = [text.split() for text in encoded(chunk)]
        row_indices = pc.list_parent_indices(chunk.column("spans"))
        flat_spans = chunk.column("spans").flatten()
        bounds = zip(
            row_indices.to_pylist(),
            flat_spans.field("start").to_pylist(),
            flat_spans.field("stop").to_pylist(),
            strict=True,
        )
        return (
            chunk.column("doc_key").take(row_indices),
            flat_spans,
            [b" ".join(words[row][start:stop]) for row, start, stop in bounds],
        )

    span_type = merged_spans_df.schema["spans"].dataType.elementType.simpleString()
    passages_df = map_chunks(
        texts_df.join(merged_spans_df, "doc_key"),
        slice_texts,
        f"{DOC_KEY_FIELD}, span {span_type}, text string",
    )
    return passages_df.select("doc_key", "span.*", "text")


def _shard_passages(
    texts_df: DataFrame, window_size: int, sharding: ShardingConfig
) -> DataFrame:
    """Return reference and candidate passages, flagged by ``is_reference``. Identical windows share the shard key ``home``."""
    runs_df = _find_shared_runs(
        texts_df.selectExpr("*", "0L AS start"), window_size, math.ceil(window_size / 3)
    )
    # If a single anchor's distinct runs would overflow a shard, route its windows by their full hashes instead.
    variant_counts_df = aggregate(
        runs_df, ["anchor"], {"variants": "count(DISTINCT variant)"}
    )
    skewed_anchors_df = store(
        variant_counts_df.filter(f"variants > {sharding.shard_words // window_size}")
    )
    if not skewed_anchors_df.isEmpty():
        flagged_df = join_lookup(runs_df, skewed_anchors_df, "anchor", "left")
        skewed_passages_df = _extract_passages(
            texts_df,
            flagged_df.filter("variants IS NOT NULL").select(
                "doc_key", "start", "stop"
            ),
        )
        runs_df = (
            flagged_df.filter("variants IS NULL")
            .drop("variants")
            .unionByName(
                _find_shared_runs(skewed_passages_df, window_size, window_size)
            )
        )

    first_occurrences = {"run": "min(struct(doc_key, start, stop))"}
    first_occurrences = store(
        aggregate(
            runs_df.filter("doc_key.doc_id < last_id"),
            ["anchor", "variant"],
            first_occurrences,
        )
    )
    # Split long documents into segments, each with few enough anchors to fit in one shard.
    segment_words = max(sharding.shard_words // sharding.anchor_variants, 1)
    segment_key_expr = f"xxhash64(min(run).doc_key, min(run).start DIV {segment_words})"
    shard_keys_df = aggregate(
        first_occurrences,
        ["anchor"],
        {
            "home": f"IF(count(*) > {sharding.anchor_variants}, anchor, {segment_key_expr})"
        },
    )
    spans_df = first_occurrences.selectExpr(
        "anchor", "run.*", "true AS is_reference"
    ).union(
        runs_df.filter("doc_key.doc_id > first_id").selectExpr(
            "anchor", "doc_key", "start", "stop", "false"
        )
    )
    return store(
        _extract_passages(
            texts_df, join_lookup(spans_df, shard_keys_df, "anchor").drop("anchor")
        )
    )


def _build_reference_automaton(reference: pa.Table) -> Automaton:
    doc_ids = pc.struct_field(reference["doc_key"], "doc_id").to_pylist()
    passages = sorted(zip(doc_ids, encoded(reference), strict=True))
    return build_automaton((doc_id, text.split()) for doc_id, text in passages)


def _match_passages(
    automaton: Automaton, passages: pa.Table, window_size: int
) -> pa.Table:
    doc_ids = pc.struct_field(passages["doc_key"], "doc_id").to_pylist()
    offsets = passages["start"].to_pylist()
    matches = [
        (row, offsets[row] + start, offsets[row] + stop)
        for row, text in enumerate(encoded(passages))
        for start, stop in find_matching_spans(
            automaton, text.split(), doc_ids[row], window_size
        )
    ]
    row_indices, starts, stops = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "doc_key": passages["doc_key"].take(row_indices),
            "start": starts,
            "stop": stops,
        }
    )


def _match_by_broadcast(passages_df: DataFrame, window_size: int) -> DataFrame:
    def build_pickled_automaton(reference: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "automaton": [pickle.dumps(_build_reference_automaton(reference))],
            }
        )

    spark = passages_df.sparkSession
    reference_df = passages_df.filter("is_reference").repartition(
        spark.sparkContext.defaultParallelism, "shard"
    )
    automaton_rows = (
        reference_df.groupBy("shard")
        .applyInArrow(build_pickled_automaton, "shard long, automaton binary")
        .collect()
    )
    broadcast_automata = spark.sparkContext.broadcast(
        {row.shard: bytes(row.automaton) for row in automaton_rows}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            for shard in pc.unique(batch["shard"]).to_pylist():
                shard_passages = batch.filter(pc.equal(batch["shard"], shard))
                yield from _match_passages(
                    pickle.loads(broadcast_automata.value[shard]),
                    shard_passages,
                    window_size,
                ).to_batches()

    return (
        passages_df.filter("NOT is_reference")
        .sortWithinPartitions("shard")
        .mapInArrow(match_batches, _SPAN_COLUMNS)
    )


def _match_by_shuffle(
    passages_df: DataFrame, window_size: int, sharding: ShardingConfig
) -> DataFrame:
    def match_group(group: pa.Table) -> pa.Table:
        is_reference = group["is_reference"]
        return _match_passages(
            _build_reference_automaton(group.filter(is_reference)),
            group.filter(pc.invert(is_reference)),
            window_size,
        )

    agg_exprs = {"tasks": f"ceil(sum(stop - start) / {sharding.stream_words})"}
    task_counts_df = aggregate(
        passages_df.filter("NOT is_reference"), ["shard"], agg_exprs
    )
    salt_expr = "array(pmod(xxhash64(doc_key, start), tasks))"
    salted_df = join_lookup(passages_df, task_counts_df, "shard").selectExpr(
        "*", f"explode(IF(is_reference, sequence(0L, tasks - 1), {salt_expr})) AS task"
    )
    salted_df = salted_df.repartition(
        get_shuffle_partitions(passages_df.sparkSession), "shard", "task"
    )
    return salted_df.groupBy("shard", "task").applyInArrow(match_group, _SPAN_COLUMNS)


def find_repeated_spans(
    docs_df: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_key`` and ``spans``, as word offsets [``start``, ``stop``), for documents with duplicate passages.

    A word is in a span if it is part of ``min_words`` consecutive words that also occur in a document with a lower id.
    Words are split on ASCII whitespace and compared without normalisation. Rows with the same id are not matched
    against each other. Rows with a null id cannot be ordered, so they count as neither duplicates nor originals.
    """
    passages_df = _shard_passages(
        select_keyed_text(docs_df.filter("doc_id IS NOT NULL")), min_words, sharding
    )
    n_reference_words = (
        passages_df.filter("is_reference")
        .selectExpr("coalesce(sum(stop - start), 0)")
        .first()[0]
    )
    passages_df = passages_df.selectExpr(
        "* EXCEPT (home)",
        f"pmod(home, {n_reference_words // sharding.shard_words + 1}) AS shard",
    )
    if n_reference_words <= sharding.broadcast_words:
        return _merge_spans(_match_by_broadcast(passages_df, min_words))
    return _merge_spans(_match_by_shuffle(passages_df, min_words, sharding))


def remove_repeated_spans(
    docs_df: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document.

    Returns ``doc_key``, ``n_words``, ``n_removed``, ``spans`` and the deduplicated ``text`` for each input row.
    Words are removed with their trailing whitespace; all other whitespace is preserved.
    """

    def remove_spans(chunk: pa.RecordBatch) -> tuple:
        texts = encoded(chunk)
        spans = [doc_spans or [] for doc_spans in chunk.column("spans").to_pylist()]
        n_words = [len(text.split()) for text in texts]
        for row in (row for row, doc_spans in enumerate(spans) if doc_spans):
            words = _WORD_WITH_SPACE.findall(texts[row])
            boundaries = [
                0,
                *(offset for span in spans[row] for offset in span.values()),
                len(words),
            ]
            texts[row] = b"".join(
                b"".join(words[start:stop])
                for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        n_removed = [
            sum(span["stop"] - span["start"] for span in doc_spans)
            for doc_spans in spans
        ]
        return chunk.column("doc_key"), n_words, n_removed, spans, texts

    joined_df = select_keyed_text(docs_df).join(
        broadcast_if_small(find_repeated_spans(docs_df, min_words, sharding)),
        "doc_key",
        "left",
    )
    output_fields = "n_words long, n_removed long, spans array<struct<start: long, stop: long>>, text string"
    return map_chunks(joined_df, remove_spans, f"{DOC_KEY_FIELD}, {output_fields}")
