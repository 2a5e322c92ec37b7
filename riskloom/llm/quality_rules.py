"""Rule-based quality filtering using per-document metrics and a likelihood ratio against trusted text.

Two multinomial models are fitted on hashed byte n-grams, one on trusted texts and one on the raw corpus. A document's
score is its log-likelihood ratio divided by its n-gram count, and is compared with a fixed threshold. Byte n-grams
need no tokenizer and capture signals that word features miss, such as capitalisation, symbol runs and separators.

Counts are integers and log ratios are fixed-point, so results never depend on how the rows are partitioned.
Only the per-bucket counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.expressions import literal
from riskloom.llm.chunks import (
    DOC_KEY_FIELD,
    iter_chunks,
    combined,
    encoded,
    hash_words,
    map_chunks,
    reduce_sliding_windows,
)
from riskloom.llm.corpus import select_keyed_text
from riskloom.operators.frames import aggregate
from riskloom.runtime import run_concurrently

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Log ratios are quantised to integers with this many units per nat.
_FIXED_POINT_SCALE = 2**20
# Bytes excluded when counting word characters: whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two base rules, the n-gram models and the mean log ratio threshold."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # N-gram lengths in bytes, at most seven.
    orders: Sequence[int] = (2, 4)
    bucket_bits: int = 17
    # Smooth the trusted model with this many n-grams from the raw model, so unseen n-grams have non-zero probability.
    prior_ngrams: float = 20_000.0
    # Slightly below 0, so noise does not reject documents when the whole corpus resembles the trusted texts.
    min_log_ratio: float = -0.15


def hash_ngrams(
    texts: Sequence[bytes], rules: QualityRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the concatenated n-gram buckets of all texts and each text's n-gram count."""
    sizes = np.array([len(text) for text in texts])
    codes = np.frombuffer(b"".join([*texts, bytes(max(rules.orders))]), np.uint8)
    remaining_bytes = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    for order in rules.orders:
        packed = np.ones(len(remaining_bytes), np.uint64)
        for offset in range(order):
            packed <<= 8
            packed |= codes[offset : offset + len(packed)]
        buckets = packed[remaining_bytes >= order] * _GOLDEN_RATIO >> (
            64 - rules.bucket_bits
        )
        yield buckets.view(np.int64), np.maximum(sizes - order + 1, 0)


def count_ngrams(docs: DataFrame, rules: QualityRules = QualityRules()) -> np.ndarray:
    """Count the n-grams of the ``text`` column per hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**rules.bucket_bits, np.int64)
        for chunk in iter_chunks(batches):
            for buckets, _ in hash_ngrams(encoded(chunk), rules):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.selectExpr("coalesce(text, '') AS text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = aggregate(partial_counts, ["bucket"], {"n": "sum(n)"}).toArrow()
    counts = np.zeros(2**rules.bucket_bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_ngram_log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Return each bucket's log probability ratio of trusted text to the raw corpus, or 0 without trusted text."""
    count_jobs = {
        "raw": lambda: count_ngrams(docs, rules),
        "trusted": lambda: count_ngrams(trusted, rules),
    }
    raw_counts, trusted_counts = run_concurrently(
        docs.sparkSession, count_jobs
    ).values()
    raw_probs = (raw_counts + 0.5) / (raw_counts + 0.5).sum()
    return np.log(
        (trusted_counts / raw_probs + rules.prior_ngrams)
        / (trusted_counts.sum() + rules.prior_ngrams)
    )


def _sum_per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def _count_repeated_words(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count each text's words covered by a window that repeats in that text. Windows are compared by 64-bit hash."""
    text_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    starts = np.flatnonzero(
        text_ids[: 1 - WINDOW_WORDS] == text_ids[WINDOW_WORDS - 1 :]
    )
    windows = combined(
        reduce_sliding_windows(words, WINDOW_WORDS, combined)[starts], text_ids[starts]
    )
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    covered[starts[counts[inverse] > 1, None] + np.arange(WINDOW_WORDS)] = True
    return _sum_per_text(covered, sizes)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_key``, ``QUALITY_METRICS``, ``base_failed``, ``kept`` and mean n-gram ``log_ratio``.

    The metrics count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and
    words in repeated three-word windows. A document fails the base rules if it has too few words or too many repeated
    words. It is kept if it passes them and its log ratio is at or above the threshold.

    Null or empty text gets 0 for all metrics and the log ratio. Every input row produces a result, including duplicate
    rows and rows with a null id. Other columns are ignored.
    """
    quantised_ratios = np.rint(log_ratios * _FIXED_POINT_SCALE).astype(np.int32)

    def compute_metrics(chunk: pa.RecordBatch) -> tuple:
        texts = encoded(chunk)
        words, n_words = hash_words(texts)
        sums = [
            (_sum_per_text(quantised_ratios[buckets], sizes), sizes)
            for buckets, sizes in hash_ngrams(texts, rules)
        ]
        total, n_ngrams = np.sum(sums, axis=0)
        return (
            chunk.column("doc_key"),
            n_words,
            [
                len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            list(map(_count_duplicate_lines, texts)),
            _count_repeated_words(words, n_words),
            total / np.maximum(n_ngrams, 1) / _FIXED_POINT_SCALE,
        )

    schema = f"{DOC_KEY_FIELD}, {', '.join(f'{name} long' for name in QUALITY_METRICS)}, log_ratio double"
    return map_chunks(select_keyed_text(docs), compute_metrics, schema).selectExpr(
        "doc_key",
        *QUALITY_METRICS,
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        f"NOT base_failed AND log_ratio >= {literal(rules.min_log_ratio)} AS kept",
        "log_ratio",
    )


def apply_rules(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit both models on all rows of ``docs`` and ``trusted``, then score ``docs`` with :func:`evaluate_quality`.

    ``trusted`` needs only a ``text`` column and may come from any source. If it is empty, only the base rules apply.
    If ``docs`` is empty, so is the result.
    """
    return evaluate_quality(docs, fit_ngram_log_ratios(docs, trusted, rules), rules)
