"""Discrimination and probability accuracy metrics for default risk scores.

Spark ML's evaluator bins its curves and integrates the precision-recall curve with the trapezoidal rule.
These metrics are exact and handle ties explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from riskloom.evaluation.scores import (
    CURVE_EPSILON,
    METRIC_EPSILON,
    MODEL_KEY,
    filter_labelled_scores,
    compute_score_distribution,
)
from riskloom.functions.expressions import literal
from riskloom.functions.tails import chi_square_p_value
from riskloom.operators.association import KS_STATISTIC, ROC_AUC
from riskloom.operators.distribution import with_cumulative_sums_small
from riskloom.operators.frames import aggregate, aggregate_records, with_columns
from riskloom.operators.ranking import with_row_number, rank_summary
from riskloom.operators.sketches import PERCENTILE_ACCURACY

TOP_SHARES = (5, 10, 20, 30)
PLOT_POINTS = 900
LEADERBOARD_METRICS = (
    "n",
    "event_rate",
    "roc_auc",
    "gini",
    "pr_auc",
    "ks",
    "log_loss",
    "brier",
    "pseudo_r2",
)
# Number of evenly spaced quantiles used to approximate each class's score distribution.
SKETCH_POINTS = 1000


def _top_row_count(row_count: str, pct: int) -> str:
    return f"(({row_count} * {pct} + 99) div 100)"


def compute_model_metrics(
    scores: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute ROC AUC, average precision, KS, log loss, Brier score and top-decile lift per group.

    Tied scores that span the decile boundary contribute pro rata at their own default rate.
    """
    decile_size = _top_row_count("n_total", 10)
    n_in_decile = f"greatest(0, least(n, {decile_size} - (n_total - n_below - n)))"
    metrics = aggregate(
        compute_score_distribution(filter_labelled_scores(scores, METRIC_EPSILON), by),
        by,
        {
            "n": "sum(n)",
            "event_rate": "sum(events) / sum(n)",
            "roc_auc": ROC_AUC,
            "pr_auc": "IF(sum(others) > 0, try_divide(sum(events * (tp / (tp + fp))), sum(events)), NULL)",
            "ks": KS_STATISTIC,
            "log_loss": "-sum(events * ln(value) + others * ln(1 - value)) / sum(n)",
            "brier": "sum(events * pow(1 - value, 2) + others * pow(value, 2)) / sum(n)",
            "lift_top_10": f"try_divide(sum(events / n * {n_in_decile} / {decile_size}), sum(events) / sum(n))",
        },
    )
    return with_columns(
        metrics,
        {
            "gini": "2 * roc_auc - 1",
            "null_log_loss": "-(event_rate * ln(event_rate) + (1 - event_rate) * ln(1 - event_rate))",
            "pseudo_r2": "1 - try_divide(log_loss, null_log_loss)",
        },
    )


def rank_models(
    metrics: DataFrame, sort_metrics: Sequence[str] = ("roc_auc", "pr_auc")
) -> DataFrame:
    """Add ``league_rank`` by descending metrics, then model id. Rounding stops summation error from breaking ties."""
    order_by = [F.round(expr(metric), 13).desc_nulls_last() for metric in sort_metrics]
    return rank_summary(metrics, [*order_by, "model_id"], "league_rank")


def build_leaderboard(scores: DataFrame) -> DataFrame:
    """Rank the models from best to worst and return their metrics."""
    return rank_models(compute_model_metrics(scores)).select(
        "model_id", "league_rank", *LEADERBOARD_METRICS
    )


def with_likelihood_tests(metrics: DataFrame) -> DataFrame:
    """Add a likelihood-ratio test against the null model, AIC and BIC. Requires a ``parameter_count`` column."""
    return with_columns(
        metrics,
        {
            "lr_chi2": "2 * n * (null_log_loss - log_loss)",
            "lr_df": "parameter_count - 1",
            "lr_p_value": chi_square_p_value("IF(lr_chi2 < 0, 0D, lr_chi2)", "lr_df"),
            "aic": "2 * parameter_count + 2 * n * log_loss",
            "bic": "parameter_count * ln(n) + 2 * n * log_loss",
        },
    )


def compute_curve_points(
    scores: DataFrame, plot_points: int = PLOT_POINTS
) -> DataFrame:
    """Compute all ROC and precision-recall curve points per model. ``in_plot`` flags an evenly spaced subset."""
    num_steps = plot_points - 1
    last_index = "greatest(points_total - 1, 1)"
    nearest_step = (
        f"(2 * point_index * {num_steps} + {last_index}) div (2 * {last_index})"
    )
    nearest_point = (
        f"(2 * ({nearest_step}) * {last_index} + {num_steps}) div {2 * num_steps}"
    )
    return compute_score_distribution(
        filter_labelled_scores(scores, CURVE_EPSILON)
    ).selectExpr(
        "model_id",
        "points_total - points_below - 1 AS point_index",
        "value AS threshold",
        "tp",
        "fp",
        "try_divide(tp, events_total) AS recall",
        "try_divide(fp, others_total) AS false_positive_rate",
        "tp / (tp + fp) AS precision_rate",
        f"points_total <= {plot_points} OR {nearest_point} = point_index AS in_plot",
    )


def compute_capture_rates(
    scores: DataFrame, key: str, top_pcts: Sequence[int] = TOP_SHARES
) -> DataFrame:
    """Compute default capture rates in exactly each model's top ``top_pcts`` percent. Ties break by ascending key."""
    labelled_scores = filter_labelled_scores(scores, METRIC_EPSILON).select(
        "model_id", key, "target", "score"
    )
    records = (
        {
            "top_pct": literal(pct),
            "top_count": _top_row_count("count(*)", pct),
            "top_defaults": f"sum(IF(row_rank <= {_top_row_count('group_size', pct)}, target, 0))",
            "defaults": "sum(target)",
            "base_rate": "avg(target)",
        }
        for pct in top_pcts
    )
    counts = aggregate_records(
        with_row_number(labelled_scores, MODEL_KEY, [desc("score"), key]),
        MODEL_KEY,
        records,
    )
    rate_exprs = {
        "precision_rate": "top_defaults / top_count",
        "recall": "coalesce(try_divide(top_defaults, defaults), 0D)",
        "lift": "try_divide(precision_rate, base_rate)",
    }
    return with_columns(counts, rate_exprs).drop("defaults", "base_rate")


def approximate_discrimination(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC and KS per group to within 0.002 in a single scan, without shuffling raw scores.

    Each class is summarised by evenly spaced approximate quantiles. The sketch bounds rank error, so the
    guarantee holds for any score distribution.
    """
    probabilities = literal(
        [(step + 0.5) / SKETCH_POINTS for step in range(SKETCH_POINTS)]
    )
    sketch_exprs = {
        "size": "count(*)",
        "points": f"percentile_approx(score, {probabilities}, {PERCENTILE_ACCURACY})",
    }
    quantiles = aggregate(
        filter_labelled_scores(scores), [*by, "target"], sketch_exprs
    ).selectExpr(*by, "target", "size", "posexplode(points) AS (position, value)")
    counts = aggregate(
        quantiles,
        [*by, "value"],
        {
            "events": "sum(target)",
            "others": "sum(1 - target)",
            "n": "sum(IF(position = 0, size, 0))",
            "defaults": "sum(IF(position = 0, size * target, 0))",
        },
    )
    metric_exprs = {
        "n": "sum(n)",
        "defaults": "sum(defaults)",
        "approx_roc_auc": ROC_AUC,
        "approx_ks": KS_STATISTIC,
    }
    return aggregate(
        with_cumulative_sums_small(counts, by, ["events", "others"]), by, metric_exprs
    )
