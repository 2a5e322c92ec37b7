"""Threshold analysis: error rates, business value and decision bands. Scores at or above a threshold are flagged."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.evaluation.discrimination import TOP_SHARES
from riskloom.evaluation.scores import (
    CURVE_EPSILON,
    METRIC_EPSILON,
    MODEL_KEY,
    filter_finite_scores,
    filter_labelled_scores,
    compute_score_distribution,
)
from riskloom.functions.expressions import literal, struct
from riskloom.operators.distribution import (
    at_or_above_percentile,
    event_weight_exprs,
    percentile_expr,
    compute_percentiles,
    value_counts,
)
from riskloom.operators.frames import aggregate, aggregate_records, with_columns

FIXED_THRESHOLDS_PCT = (5, 10, 15, 20, 25, 30, 40, 50)
# Score percentiles at or above which applicants are routed to manual and strict review.
REVIEW_PERCENTILE = 70
STRICT_PERCENTILE = 90
AUTO_APPROVE = "AUTO_APPROVE"


class UnitEconomics(NamedTuple):
    """Profit per good loan, loss per default and cost per review, all in the same unit."""

    good_loan: float = 1.0
    default: float = 10.0
    review: float = 0.1


def _confusion_matrix_exprs(threshold: str, tp: str, fp: str) -> dict[str, str]:
    return {
        "threshold": threshold,
        "tp": tp,
        "fp": fp,
        "fn": f"sum(events) - {tp}",
        "tn": f"sum(others) - {fp}",
    }


def _confusion_matrix_for_condition(threshold: str, condition: str) -> dict[str, str]:
    return _confusion_matrix_exprs(
        threshold,
        f"sum(IF({condition}, events, 0))",
        f"sum(IF({condition}, others, 0))",
    )


def _confusion_matrix_at_threshold(threshold: float) -> dict[str, str]:
    return _confusion_matrix_for_condition(
        literal(threshold), f"value >= {literal(threshold)}"
    )


def _confusion_matrix_at_top_share(top_pct: int) -> dict[str, str]:
    return _confusion_matrix_for_condition(
        percentile_expr(100 - top_pct), at_or_above_percentile(100 - top_pct)
    )


def _confusion_matrix_at_best_threshold(objective: str, on_ties: str) -> dict[str, str]:
    best = f"max({struct({'merit': objective, 'on_ties': on_ties, 'value': 'value', 'tp': 'tp', 'fp': 'fp'})})"
    return _confusion_matrix_exprs(f"{best}.value", f"{best}.tp", f"{best}.fp")


def build_threshold_table(
    scores: DataFrame,
    threshold_pcts: Sequence[int] = FIXED_THRESHOLDS_PCT,
    top_pcts: Sequence[int] = TOP_SHARES,
) -> DataFrame:
    """Compute the confusion matrix and classification metrics at fixed probabilities and score percentiles."""
    cutoffs = [
        ("probability", pct, _confusion_matrix_at_threshold(pct / 100))
        for pct in threshold_pcts
    ]
    cutoffs += [
        ("top_percentile", pct, _confusion_matrix_at_top_share(pct)) for pct in top_pcts
    ]
    records = (
        {"threshold_type": literal(kind), "level_pct": literal(pct), **exprs}
        for kind, pct, exprs in cutoffs
    )
    distribution = compute_score_distribution(
        filter_labelled_scores(scores, CURVE_EPSILON)
    )
    return with_classification_metrics(
        aggregate_records(distribution, MODEL_KEY, records)
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add standard classification metrics derived from the ``tp``, ``fp``, ``fn`` and ``tn`` columns."""
    mcc_denominator = "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    return with_columns(
        counts,
        {
            "flagged_rate": "(tp + fp) / (tp + fp + fn + tn)",
            "accuracy": "(tp + tn) / (tp + fp + fn + tn)",
            "balanced_accuracy": "(coalesce(try_divide(tp, tp + fn), 0D) + try_divide(tn, tn + fp)) / 2",
            "precision_rate": "coalesce(try_divide(tp, tp + fp), 0D)",
            "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
            "specificity": "try_divide(tn, tn + fp)",
            "npv": "try_divide(tn, tn + fn)",
            "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
            "mcc": f"coalesce(try_divide(double(tp) * tn - double(fp) * fn, {mcc_denominator}), 0D)",
        },
    )


def with_error_rates(thresholds: DataFrame) -> DataFrame:
    """Add false positive and false negative rates to :func:`build_threshold_table` output; null for an absent class."""
    rate_exprs = {
        "false_positive_rate": "try_divide(fp, fp + tn)",
        "false_negative_rate": "try_divide(fn, fn + tp)",
    }
    return with_columns(thresholds, rate_exprs)


def evaluate_review_policies(
    scores: DataFrame,
    economics: UnitEconomics = UnitEconomics(),
    top_pcts: Sequence[int] = TOP_SHARES,
) -> DataFrame:
    """Compute each review policy's value and uplift over an approve-all baseline, per model with both classes.

    Flagging a default avoids its loss and flagging a good loan forgoes its profit; both incur the review cost.
    """
    # Scale Youden's J by both class sizes to get an integer, so that ties compare exactly.
    scaled_youden_j = "CAST(tp AS decimal(18)) * others_total - CAST(fp AS decimal(18)) * events_total"
    policies = {
        "fixed_0_5": _confusion_matrix_at_threshold(0.5),
        **{f"top_{pct}": _confusion_matrix_at_top_share(pct) for pct in top_pcts},
        "best_f1": _confusion_matrix_at_best_threshold(
            "tp / (tp + fp + events_total)", on_ties="-value"
        ),
        "best_youden": _confusion_matrix_at_best_threshold(
            scaled_youden_j, on_ties="value"
        ),
    }
    distribution = compute_score_distribution(
        filter_labelled_scores(scores, METRIC_EPSILON)
    )
    records = ({"policy": literal(name), **exprs} for name, exprs in policies.items())
    profit, loss, review_cost = (literal(float(amount)) for amount in economics)
    return with_columns(
        aggregate_records(
            distribution.filter("events_total > 0 AND others_total > 0"),
            MODEL_KEY,
            records,
        ),
        {
            "f1": "2 * tp / (2 * tp + fp + fn)",
            "youden_j": "tp / (tp + fn) - fp / (fp + tn)",
            "review_rate": "(tp + fp) / (tp + fp + fn + tn)",
            "recall": "tp / (tp + fn)",
            "policy_value": f"(tn - fp) * {profit} + (tp - fn) * {loss} - (tp + fp) * {review_cost}",
            "uplift": f"policy_value - ((tn + fp) * {profit} - (tp + fn) * {loss})",
        },
    )


def with_policy_returns(policies: DataFrame) -> DataFrame:
    """Add precision, uplift per 1,000 applicants and uplift relative to the approve-all baseline."""
    return with_columns(
        policies,
        {
            "precision_rate": "try_divide(tp, tp + fp)",
            "uplift_per_1000": "1000 * uplift / (tp + fp + fn + tn)",
            "relative_uplift": "try_divide(uplift, abs(policy_value - uplift))",
        },
    )


def decision(is_strict: str, is_review: str) -> str:
    """Return a CASE expression that assigns a decision band from the strict and manual review conditions."""
    return f"""CASE
        WHEN {is_strict} THEN 'STRICT_REVIEW_OR_REJECT'
        WHEN {is_review} THEN 'MANUAL_REVIEW'
        ELSE {literal(AUTO_APPROVE)}
    END"""


def summarise_decision_bands(scores: DataFrame) -> DataFrame:
    """Aggregate customer count, defaults and mean score by model and decision band. Tied scores share a band."""
    band_expr = decision(
        at_or_above_percentile(STRICT_PERCENTILE),
        at_or_above_percentile(REVIEW_PERCENTILE),
    )
    return aggregate(
        with_columns(
            compute_score_distribution(filter_labelled_scores(scores)),
            {"decision": band_expr},
        ),
        ["model_id", "decision"],
        {
            "customers": "sum(n)",
            "customer_share": "sum(n) / max(n_total)",
            "defaults": "sum(events)",
            "default_share": "try_divide(sum(events), max(events_total))",
            "default_rate": "sum(events) / sum(n)",
            "avg_score": "sum(n * value) / sum(n)",
        },
    )


def compute_band_cutoffs(scores: DataFrame) -> DataFrame:
    """Compute each model's score cutoffs for manual and strict review."""
    counts = value_counts(
        filter_finite_scores(scores), MODEL_KEY, "score", event_weight_exprs(None)
    )
    return compute_percentiles(
        counts,
        MODEL_KEY,
        {"review_cutoff": REVIEW_PERCENTILE, "strict_cutoff": STRICT_PERCENTILE},
    )
