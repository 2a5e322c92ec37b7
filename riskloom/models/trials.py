"""Train models concurrently, record failures and compare results on the holdout set."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation.discrimination import (
    LEADERBOARD_METRICS,
    compute_model_metrics,
    rank_models,
)
from riskloom.functions.expressions import literal
from riskloom.models.design import HOLDOUT, IS_FIT, FeatureTable
from riskloom.operators.frames import aggregate, with_columns, union_all
from riskloom.operators.sampling import stratified_fold_expr
from riskloom.runtime import (
    run_as_completed,
    checkpoint,
    run_concurrently,
    create_local_df,
)

FOLDS = 5
_METRICS = (*LEADERBOARD_METRICS, "lift_top_10", "null_log_loss")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredModel:
    """A model's per-row ``score`` (with key, ``split_name`` and ``target``) and optional feature importances."""

    scores: DataFrame
    importances: DataFrame | None = None
    converged: bool = True


@dataclass(frozen=True)
class Trial:
    """The outcome of training one model: its result and holdout metrics, or its error."""

    name: str
    measures: Mapping[str, float | None]
    result: ScoredModel | None = None
    error: str | None = None
    seconds: float | None = None

    @property
    def status(self) -> str:
        """One of 'failed', 'ok' or 'not_converged' (the model has scores, but its solver did not converge)."""
        return (
            "failed"
            if self.error
            else "not_converged" if self.result and not self.result.converged else "ok"
        )


def holdout_metrics(scores_df: DataFrame) -> DataFrame:
    """Return one model's holdout metrics as a single-row DataFrame."""
    holdout_df = scores_df.filter(f"split_name = {literal(HOLDOUT)}")
    return compute_model_metrics(holdout_df, by=[]).select(
        *LEADERBOARD_METRICS, "lift_top_10"
    )


def collect_holdout_metrics_by_model(scores_df: DataFrame) -> dict[str, dict]:
    """Collect a training run's holdout metrics to the driver, keyed by ``model_id``."""
    metrics_df = compute_model_metrics(
        scores_df.filter(f"split_name = {literal(HOLDOUT)}")
    )
    return {row.model_id: row.asDict() for row in metrics_df.collect()}


def attempt(name: str, train: Callable[[], ScoredModel]) -> Trial:
    """Train a model, then checkpoint and evaluate its scores. Record any failure so other models can continue."""
    start_time = time.monotonic()
    try:
        scored_model = train()
        scores_df = checkpoint(
            with_columns(scored_model.scores, {"model_id": literal(name)})
        )
        metrics = collect_holdout_metrics_by_model(scores_df).get(name, {})
    except Exception as error:
        logger.exception("model %s failed", name)
        return Trial(
            name,
            {},
            error=f"{type(error).__name__}: {str(error).strip()}".splitlines()[0],
        )
    return Trial(
        name,
        metrics,
        replace(scored_model, scores=scores_df),
        seconds=time.monotonic() - start_time,
    )


def run_trials(
    spark: SparkSession, trainers: Mapping[str, Callable[[], ScoredModel]]
) -> Iterator[Trial]:
    """Train the models concurrently and yield each trial as it completes."""
    for _, trial in run_as_completed(
        spark, {name: partial(attempt, name, train) for name, train in trainers.items()}
    ):
        yield trial


def require_success(trials: Iterable[Trial]) -> None:
    """Raise a ``RuntimeError`` listing the errors if any trial failed."""
    if errors := [f"{trial.name}: {trial.error}" for trial in trials if trial.error]:
        raise RuntimeError("a model failed: " + "; ".join(errors))


def union_trial_scores(trials: Iterable[Trial]) -> DataFrame:
    """Union the scores of successful trials, identified by ``model_id``. Raise ``RuntimeError`` if there are none."""
    trials = list(trials)
    if not any(trial.result for trial in trials):
        raise RuntimeError(
            "every model failed: " + "; ".join(f"{t.name}: {t.error}" for t in trials)
        )
    return union_all(trial.result.scores for trial in trials if trial.result)


def build_comparison_table(spark: SparkSession, trials: Iterable[Trial]) -> DataFrame:
    """Rank trials from best to worst by ROC AUC, average precision and lift, with failed trials last."""
    rows = (
        (
            t.name,
            t.status,
            *(t.measures.get(name) for name in _METRICS),
            t.seconds,
            t.error,
        )
        for t in trials
    )
    metrics_schema = ", ".join(
        f"{name} {'bigint' if name == 'n' else 'double'}" for name in _METRICS
    )
    comparison_df = create_local_df(
        spark,
        rows,
        f"model_id string, status string, {metrics_schema}, seconds double, error string",
    )
    return rank_models(
        comparison_df, ("roc_auc", "pr_auc", "lift_top_10", "int(error IS NULL)")
    )


def compare_models_on_holdout(
    spark: SparkSession, trainers: Mapping[str, Callable[[], ScoredModel]]
) -> DataFrame:
    """Train the models and return just their metrics, which only require scores for the holdout rows."""

    def train_and_score_holdout(train: Callable[[], ScoredModel]) -> ScoredModel:
        scored_model = train()
        return replace(
            scored_model,
            scores=scored_model.scores.filter(f"split_name = {literal(HOLDOUT)}"),
        )

    trials = run_trials(
        spark,
        {
            name: partial(train_and_score_holdout, train)
            for name, train in trainers.items()
        },
    )
    return build_comparison_table(spark, trials).drop("seconds", "null_log_loss")


def cross_validate(
    table: FeatureTable,
    train: Callable[[FeatureTable], ScoredModel],
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return out-of-fold scores for labelled rows, and the mean score across fold models for unlabelled rows.

    Preprocessing is fitted separately on each fold's training rows.
    """
    fold_expr = stratified_fold_expr(table.rows, table.key, "target", num_folds)

    def score_out_of_fold(fold: int) -> DataFrame:
        return checkpoint(
            train(table.holding_out(f"{fold_expr} = {fold}")).scores.filter(
                f"NOT {IS_FIT}"
            )
        )

    scores_by_fold = run_concurrently(
        table.rows.sparkSession,
        {fold: partial(score_out_of_fold, fold) for fold in range(1, num_folds + 1)},
    )
    scores_df = aggregate(
        union_all(scores_by_fold.values()),
        [table.key, "split_name", "target"],
        {"score": "avg(score)"},
    )
    return with_columns(scores_df, {"fold": fold_expr})
