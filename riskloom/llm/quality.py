"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed features, one on the target documents and one on the whole corpus.
A document's importance weight is its likelihood ratio, and Gumbel top-k samples by weight without replacement.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.chunks import (
    DOC_KEY_FIELD,
    iter_chunks,
    combined,
    encoded,
    hash_words,
    map_chunks,
)
from riskloom.llm.corpus import exponential_draw, select_keyed_text
from riskloom.llm.joins import join_lookup, exclude_documents
from riskloom.llm.ordering import with_running_totals
from riskloom.operators.frames import aggregate
from riskloom.runtime import store

NUM_BUCKETS = 2**16
# Additive smoothing for every bucket of both models, applied at the target's scale, to down-weight rare features.
PSEUDO_COUNT = 5.0
# Weights are normalised to an excerpt of this many words. Otherwise document length would dominate.
EXAMPLE_WORDS = 128
# A document's mean includes this many pseudo-words with ratio 1, because very short texts give little evidence.
SMOOTHING_WORDS = 8
# The default sample size is the number of documents with at least this log ratio per word.
MIN_LOG_RATIO = -0.5

# Word shapes keep punctuation and map uppercase letters, digits and other letters to one character class each.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def _to_word_shapes(text: bytes) -> bytes:
    classes = np.frombuffer(b" " + text.translate(_CHAR_CLASS_TABLE), np.uint8)
    return classes[1:][classes[1:] != classes[:-1]].tobytes()


def hash_features(texts: list[bytes], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature buckets with three rows and one column per word, and each text's word count.

    The rows are the unigram, the bigram, and the word-shape bigram combined with a repeated-word flag.
    """
    words, counts = hash_words(texts)
    shapes, _ = hash_words([_to_word_shapes(b" ".join(texts))])
    previous = np.roll([words, shapes], 1, axis=1)
    previous[:, (np.cumsum(counts) - counts)[counts > 0]] = 0
    features = [
        words,
        combined(previous[0], words),
        combined(previous[1], shapes + (previous[0] == words)),
    ]
    return ((np.array(features) >> 32) * np.uint64(n_buckets) >> 32).view(
        np.int64
    ), counts


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, n_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target documents to the whole corpus.

    Both models count each distinct text once, so duplicates do not inflate its frequency in either model. All log
    ratios are 0 if there is no target text.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_model = {"raw": np.zeros(n_buckets), "target": np.zeros(n_buckets)}
        for chunk in iter_chunks(batches):
            features, counts = hash_features(encoded(chunk), n_buckets)
            for model, sums in sums_by_model.items():
                weights = np.repeat(chunk.column(model).to_numpy(), counts)
                for row in features:
                    np.add.at(sums, row, weights)
        seen = np.flatnonzero(sums_by_model["raw"])
        yield pa.record_batch(
            {
                "bucket": seen,
                **{model: sums[seen] for model, sums in sums_by_model.items()},
            }
        )

    texts = select_keyed_text(docs).select("doc_key.*", "text")
    targets = target_ids.selectExpr("doc_id", "true AS in_target").distinct()
    flagged = texts.drop("text").join(targets, "doc_id", "left")
    dedup_weights = aggregate(
        flagged,
        ["digest"],
        {"raw": "1 / count(*)", "target": "int(max(in_target)) / count(*)"},
    )
    weighted = join_lookup(
        texts, dedup_weights.filter("raw < 1 OR target > 0"), "digest", "left"
    )
    weighted = weighted.selectExpr(
        "text", "coalesce(raw, 1) AS raw", "coalesce(target, 0) AS target"
    )
    partial_counts = weighted.mapInArrow(
        count_features, "bucket long, raw double, target double"
    )
    totals = aggregate(
        partial_counts, ["bucket"], {"raw": "sum(raw)", "target": "sum(target)"}
    ).toArrow()

    raw, target = np.zeros((2, n_buckets))
    seen = totals["bucket"].to_numpy()
    raw[seen], target[seen] = totals["raw"].to_numpy(), totals["target"].to_numpy()
    return np.log(
        (target + PSEUDO_COUNT)
        / (raw * target.sum() / max(raw.sum(), 1) + PSEUDO_COUNT)
    ).round(6)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's ``doc_key``, mean per-word ``log_ratio`` and ``log_weight`` (both null if it has no words)."""

    def sum_log_ratios(chunk: pa.RecordBatch) -> tuple:
        features, counts = hash_features(encoded(chunk), len(log_ratios))
        sums = [
            scores.sum()
            for scores in np.split(
                log_ratios[features].sum(axis=0), np.cumsum(counts)[:-1]
            )
        ]
        return chunk.column("doc_key"), counts, sums

    return map_chunks(
        select_keyed_text(docs),
        sum_log_ratios,
        f"{DOC_KEY_FIELD}, n_words long, total double",
    ).selectExpr(
        "doc_key",
        f"IF(n_words > 0, total / (n_words + {SMOOTHING_WORDS}), NULL) AS log_ratio",
        f"log_ratio * {EXAMPLE_WORDS} AS log_weight",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sampling_key`` and mark the top k rows by that key as ``kept``. Null weights are never sampled."""
    perturbed = weights.selectExpr(
        "*",
        f"coalesce(ln({exponential_draw(seed)}) - log_weight, double('inf')) AS turn",
    )
    ranked = with_running_totals(perturbed, [], ["turn", "doc_key"], {"rank": "1"})
    kept_expr = f"rank <= {k} AND log_weight IS NOT NULL AS kept"
    return ranked.selectExpr(
        *weights.columns,
        "IF(log_weight IS NULL, NULL, -turn) AS sampling_key",
        kept_expr,
    )


def resample(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample k documents that resemble those whose ``doc_id`` is in ``target_ids``.

    Returns one row per document: ``doc_key``, ``log_ratio``, ``log_weight``, ``sampling_key`` and ``kept``. ``k``
    defaults to the number of documents that reach ``MIN_LOG_RATIO``, so nothing is dropped if the corpus resembles
    its target or there is no target text. Documents without words are never sampled. Duplicate rows are kept or
    dropped together, and ties are broken by ``doc_key``.
    """
    weights = compute_importance_weights(docs, fit_log_ratios(docs, target_ids))
    weights = store(weights.dropDuplicates(["doc_key"]))
    return gumbel_top_k(
        weights,
        weights.filter(f"log_ratio >= {MIN_LOG_RATIO}").count() if k is None else k,
        seed,
    )


def filter_resampled(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Filter ``docs`` to the documents selected by :func:`resample`."""
    return exclude_documents(
        docs, resample(docs, target_ids, k, seed).filter("NOT kept")
    )
