"""Detect toxic passages as maximal-scoring segments of word log-odds, and use them to score documents.

1. Words and word stems that are significantly more common in toxic documents are scored by their log-odds under
   Dirichlet priors. All other words share one small negative score, their pooled log-odds.
2. A linear scan finds all maximal-scoring segments of a document (Ruzzo and Tompa, 1999).
3. In clean text, high segment scores follow an extreme-value distribution (Karlin and Altschul, 1990). Fitting its
   two parameters gives each passage a p-value adjusted for document length.
4. The evidence from a document's passages is summed and mapped to a probability.

Both calibration steps use leave-one-out scores: each labelled document is scored by a lexicon that excludes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from riskloom.functions.expressions import literal
from riskloom.llm.chunks import iter_field_lists
from riskloom.llm.corpus import select_keyed_text, normalised_words
from riskloom.llm.joins import join_lookup, broadcast_if_small
from riskloom.llm.logistic import fit_logistic
from riskloom.llm.near_duplicates import find_near_duplicate_groups
from riskloom.operators.frames import aggregate
from riskloom.runtime import store

STEM_LETTERS = 5
# Prior pseudo-count per term, split between the two classes in proportion to their sizes.
PSEUDO_COUNT = 1.0
# Minimum likelihood-ratio statistic (a p-value of 0.001) and log-odds for including a term in the lexicon.
MIN_STATISTIC = 10.8
MIN_LOG_ODDS = 3.0
SIGNIFICANCE = 0.05

# Prior intercept and slope for the logistic regression on evidence.
_CALIBRATION_PRIOR = np.array([-3.0, 0.5])
_PASSAGES_TYPE = "array<struct<start: int, stop: int, score: double>>"


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], gap_cost: float
) -> list[tuple]:
    """Return (start, stop, score) for each maximal segment, given the ascending positions of positive-scoring words.

    All other words score ``-gap_cost``. Each open segment points to the nearest preceding segment that starts at a
    lower cumulative score, so the search for a segment to merge with never passes the same one twice.
    """
    open_segments: list[tuple[int, int, float, float, int]] = []
    cumulative_score, next_position = 0.0, 0
    for position, score in zip(positions, scores, strict=True):
        start, low = position, cumulative_score - gap_cost * (position - next_position)
        cumulative_score = low + score
        next_position = position + 1
        lower_idx = len(open_segments) - 1
        while True:
            while lower_idx >= 0 and open_segments[lower_idx][2] >= low:
                lower_idx = open_segments[lower_idx][4]
            if lower_idx < 0 or open_segments[lower_idx][3] >= cumulative_score:
                break
            start, _, low, _, prev_idx = open_segments[lower_idx]
            del open_segments[lower_idx:]
            lower_idx = prev_idx
        open_segments.append((start, next_position, low, cumulative_score, lower_idx))
    return [(start, stop, high - low) for start, stop, low, high, _ in open_segments]


def _find_lexicon_hits(
    texts: DataFrame, lexicon: DataFrame, score_index: str
) -> DataFrame:
    """Return ``label``, ``n_words`` and lexicon ``hits`` per document, using each term's score at ``score_index``."""
    words = texts.selectExpr("doc_key", "label", f"{normalised_words('text')} AS words")
    words = words.selectExpr(
        "doc_key",
        "label",
        "size(words) AS n_words",
        "posexplode_outer(words) AS (at, word)",
    )
    word_scores = lexicon.where("NOT is_stem").selectExpr(
        "term AS word", "scores AS by_word"
    )
    stem_scores = lexicon.where("is_stem").selectExpr(
        "term AS stem", "scores AS by_stem"
    )
    stemmed = join_lookup(words, word_scores, "word", "left").selectExpr(
        "*", f"left(word, {STEM_LETTERS}) AS stem"
    )
    scored = (
        join_lookup(stemmed, stem_scores, "stem", "left")
        .selectExpr(
            "*", f"greatest(by_word[{score_index}], by_stem[{score_index}]) AS score"
        )
        .where("score IS NOT NULL OR coalesce(at, 0) = 0")
    )
    hits_expr = "sort_array(collect_set(IF(score IS NULL, NULL, struct(at, score))))"
    return aggregate(scored, ["doc_key", "label", "n_words"], {"hits": hits_expr})


def _with_passages(hits: DataFrame, gap_cost: float) -> DataFrame:
    passages_type = DataType.fromDDL(_PASSAGES_TYPE)
    schema = StructType([*hits.drop("hits").schema]).add("passages", passages_type)
    arrow_type = to_arrow_type(passages_type)

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, scores = (
                iter_field_lists(batch.column("hits"), field)
                for field in ("at", "score")
            )
            segments = [
                find_maximal_segments(*doc_hits, gap_cost)
                for doc_hits in zip(positions, scores, strict=True)
            ]
            yield batch.drop_columns("hits").append_column(
                "passages", pa.array(segments, arrow_type)
            )

    return hits.mapInArrow(find_passages, schema)


def _with_evidence(doc_passages: DataFrame, decay: float, log_rate: float) -> DataFrame:
    """Keep significant ``passages`` and add ``evidence``: their total surprisal, or the maximum if none qualify."""
    log_expected = (
        f"({literal(log_rate)} + ln(n_words) - {literal(decay)} * passage.score)"
    )
    surprisal = (
        f"IF({log_expected} < -30, -{log_expected}, -ln(-expm1(-exp({log_expected}))))"
    )
    scored_passages = (
        f"transform(passages, passage -> struct(passage, {surprisal} AS surprise))"
    )
    significant = (
        f"filter(rated, entry -> entry.surprise >= {literal(-math.log(SIGNIFICANCE))})"
    )
    total_surprisal = (
        f"aggregate({significant}, 0D, (total, entry) -> total + entry.surprise)"
    )
    fields = ", ".join(
        f"entry.passage.{name} AS {name}" for name in ("start", "stop", "score")
    )
    return doc_passages.selectExpr(
        "doc_key", "label", f"{scored_passages} AS rated"
    ).selectExpr(
        "doc_key",
        "label",
        f"greatest({total_surprisal}, array_max(rated.surprise)) AS evidence",
        f"transform({significant}, entry -> struct({fields}, exp(-entry.surprise) AS p_value)) AS passages",
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value distribution of clean-text scores, and an evidence-to-probability calibration."""

    lexicon: DataFrame
    gap_cost: float
    # In clean text, passages scoring at least s occur at a rate of exp(log_rate - decay * s) per word.
    decay: float
    log_rate: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_key``, a ``score`` from 0 to 1, and its significant ``passages``.

        Each passage has ``start`` and ``stop`` word offsets, a ``score`` and a ``p_value``. Scores depend only on
        the text. A text with no lexicon terms, including a null or empty one, gets the lowest score.
        """
        hits = _find_lexicon_hits(
            select_keyed_text(docs, "int(NULL) AS label"), self.lexicon, "2"
        )
        log_odds = f"{literal(self.intercept)} + {literal(self.slope)} * evidence"
        doc_evidence = _with_evidence(
            _with_passages(hits, self.gap_cost), self.decay, self.log_rate
        )
        return doc_evidence.selectExpr(
            "doc_key", f"1 / (1 + exp(-({log_odds}))) AS score", "passages"
        )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one document per near-duplicate group and label, so duplicates cannot inflate term significance."""
    labels = aggregate(
        labels.where("toxic IS NOT NULL"),
        ["doc_id"],
        {"label": "max(int(boolean(toxic)))"},
    )
    labelled = select_keyed_text(docs, "doc_id").join(
        broadcast_if_small(labels), "doc_id"
    )
    # Different texts may share an id, so deduplication uses a hash of the full document key as the id.
    text_expr = f"array_join({normalised_words('text')}, ' ') AS text"
    normalised = store(
        labelled.selectExpr(
            "doc_key AS own_key", "label", "xxhash64(doc_key) AS doc_id", text_expr
        )
    )
    groups = (
        find_near_duplicate_groups(normalised)
        .selectExpr("doc_key.doc_id", "component_id")
        .distinct()
    )
    members = normalised.drop("text").distinct().join(groups, "doc_id")
    representatives = aggregate(
        members, ["component_id", "label"], {"doc_key": "min(own_key)"}
    )
    return select_keyed_text(docs).join(
        broadcast_if_small(representatives.drop("component_id")), "doc_key"
    )


def _build_lexicon(examples: DataFrame) -> DataFrame:
    """Return ``term``, ``is_stem`` and three ``scores``: leave-one-clean-out, leave-one-toxic-out, and full-data."""
    distinct_words = examples.selectExpr(
        "label", f"array_distinct({normalised_words('text')}) AS words"
    )
    stems_expr = f"array_distinct(transform(words, word -> left(word, {STEM_LETTERS})))"
    terms = distinct_words.selectExpr(
        "label", f"posexplode(array(words, {stems_expr})) AS (kind, terms)"
    )
    terms = terms.selectExpr("label", "kind = 1 AS is_stem", "explode(terms) AS term")
    counts = store(
        aggregate(
            terms,
            ["term", "is_stem"],
            {"toxic": "sum(label)", "clean": "sum(1 - label)"},
        )
    )
    p_toxic = counts.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)"
    ).first()[0]

    def g_test_expr(toxic: str, clean: str) -> str:
        parts = (
            f"IF({observed} > 0, {observed} * ln(try_divide({observed}, ({toxic} + {clean}) * {literal(p_class)})), 0)"
            for observed, p_class in ((toxic, p_toxic), (clean, 1 - p_toxic))
        )
        return f"2 * ({' + '.join(parts)})"

    def score_expr(toxic: str, clean: str) -> str:
        prior = literal(PSEUDO_COUNT)
        log_odds = f"ln(({toxic} / {literal(p_toxic)} + {prior}) / ({clean} / {literal(1 - p_toxic)} + {prior}))"
        return f"IF({log_odds} >= {MIN_LOG_ODDS} AND {g_test_expr(toxic, clean)} >= {MIN_STATISTIC}, {log_odds}, NULL)"

    scores = [
        score_expr("toxic", "greatest(clean - 1, 0)"),
        score_expr("(toxic - 1)", "clean"),
        score_expr("toxic", "clean"),
    ]
    significant_terms = counts.where(f"toxic > 0 AND {scores[0]} IS NOT NULL")
    return store(
        significant_terms.selectExpr(
            "term", "is_stem", f"array({', '.join(scores)}) AS scores"
        )
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels``, a table of ``doc_id`` and ``toxic``.

    Only the first document per label is used from each group found by :func:`find_near_duplicate_groups`.
    Null labels are ignored, and a document with conflicting labels is treated as toxic. Without toxic examples,
    every document gets the same low score.
    """
    examples = _build_training_examples(docs, labels)
    lexicon = _build_lexicon(examples)
    hits = store(_find_lexicon_hits(examples, lexicon, "label"))

    def rate_expr(metric: str, label: int) -> str:
        return f"coalesce(sum({metric}) FILTER (WHERE label = {label}) / (sum(n_words * int(label = {label})) + 1), 0)"

    total_hit_score = "aggregate(hits, 0D, (total, hit) -> total + hit.score)"
    rate_exprs = (
        rate_expr("size(hits)", 1),
        rate_expr("size(hits)", 0),
        rate_expr(total_hit_score, 0),
    )
    toxic_rate, clean_rate, drift = hits.selectExpr(*rate_exprs).first()
    # The extreme-value distribution requires a negative expected score per word in clean text.
    gap_cost = round(
        max(math.log((1 - clean_rate) / (1 - toxic_rate)), 2 * drift, 1e-3), 9
    )

    doc_passages = store(_with_passages(hits, gap_cost))
    excess_expr = f"aggregate(passages, 0D, (total, passage) -> total + passage.score - {MIN_LOG_ODDS})"
    # A prior of one passage per thousand words keeps the distribution defined when clean text has no passages.
    pseudo_counts = {"size(passages)": 1, excess_expr: 1, "n_words": 1000}
    tail_exprs = (
        f"{prior} + coalesce(sum({metric}), 0)"
        for metric, prior in pseudo_counts.items()
    )
    n_passages, total_excess, n_words = (
        doc_passages.where("label = 0").selectExpr(*tail_exprs).first()
    )
    decay = round(n_passages / total_excess, 9)
    log_rate = math.log(n_passages / n_words) + decay * MIN_LOG_ODDS

    binned = _with_evidence(doc_passages, decay, log_rate).selectExpr(
        "round(log1p(evidence), 2) AS level", "label"
    )
    bins = aggregate(
        binned, ["level"], {"toxic": "sum(label)", "rows": "count(*)"}
    ).collect()
    log_evidence, n_toxic, n_rows = np.array(sorted(bins), float).reshape(-1, 3).T
    intercept, slope = fit_logistic(
        np.column_stack([log_evidence**0, np.expm1(log_evidence)]),
        n_toxic,
        n_rows,
        _CALIBRATION_PRIOR,
        0.1,
    )
    return ToxicityModel(
        lexicon, gap_cost, decay, log_rate, float(intercept), max(float(slope), 0.0)
    )
