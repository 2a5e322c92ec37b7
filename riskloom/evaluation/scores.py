"""Helpers for filtering model scores for evaluation and computing their distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.expressions import clip, finite_or_null, literal
from riskloom.operators.association import with_non_event_counts
from riskloom.operators.distribution import (
    with_cumulative_sums,
    event_weight_exprs,
    value_counts,
)
from riskloom.operators.frames import with_columns, explode_records

MODEL_KEY = ("model_id",)

# Scores are clipped to [epsilon, 1 - epsilon]: one epsilon for summary metrics, one for curves and calibration.
METRIC_EPSILON = 1e-7
CURVE_EPSILON = 1e-6


def clip_probability(score: str, epsilon: float) -> str:
    """Return an expression that clips the score to ``[epsilon, 1 - epsilon]``."""
    return clip(score, epsilon, 1 - epsilon)


def unpivot_scores(
    applicants: DataFrame, score_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot score columns to long format, using each column name as the ``model_id``."""
    return explode_records(
        applicants,
        id_cols,
        ({"model_id": literal(name), "score": name} for name in score_cols),
    )


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null, finite score."""
    return scores.filter(f"score IS NOT NULL AND {finite_or_null('score')} IS NOT NULL")


def filter_labelled_scores(
    scores: DataFrame, epsilon: float | None = None
) -> DataFrame:
    """Keep rows with a finite score and a non-null target, clipping scores if ``epsilon`` is given."""
    labelled = filter_finite_scores(scores).filter("target IS NOT NULL")
    return (
        labelled
        if epsilon is None
        else with_columns(labelled, {"score": clip_probability("score", epsilon)})
    )


def compute_score_distribution(
    labelled_scores: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute the score distribution, with event (``tp``) and non-event (``fp``) counts at or above each score."""
    counts = with_columns(
        value_counts(labelled_scores, by, "score", event_weight_exprs("target")),
        {"points": "1L"},
    )
    distribution = with_non_event_counts(
        with_cumulative_sums(counts, by, ["n", "events", "points"])
    )
    return with_columns(
        distribution,
        {"tp": "events_total - events_below", "fp": "others_total - others_below"},
    )
