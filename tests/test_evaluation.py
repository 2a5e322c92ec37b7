"""Tests for model evaluation and calibration against hand-computed and brute-force results."""

import numpy as np
import pandas as pd
import pytest

from riskloom.evaluation import discrimination, thresholds
from riskloom.plans.governance import tables as governance
from riskloom.runtime import create_local_df
from tests.support import (
    assert_same_rows,
    fit_logit,
    to_pandas,
    reference_ks_statistic,
    read_report,
    reference_roc_auc,
    sigmoid,
    with_intercept,
)


@pytest.fixture(scope="module")
def scores(portfolio):
    all_scores = pd.read_parquet(f"{portfolio}/model_scores.parquet")
    return all_scores[np.isfinite(all_scores.score)]


def make_scores_df(spark, **models):
    rows = [
        (name, i, target, score)
        for name, pairs in models.items()
        for i, (target, score) in enumerate(pairs)
    ]
    return create_local_df(
        spark, rows, "model_id string, id int, target int, score double"
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.8),
        (0, 0.1),
        (None, 0.5),
        (1, None),
        (0, float("nan")),
    ]
    row = discrimination.build_leaderboard(make_scores_df(spark, only=rows)).first()
    assert (row.n, row.roc_auc, row.pr_auc, row.ks, row.brier) == pytest.approx(
        (4, 0.875, 5 / 6, 0.5, 0.175)
    )


def test_policy_value_uses_unit_economics(spark):
    scores_df = make_scores_df(
        spark, only=[(1, 0.9), (0, 0.6), (1, 0.2), (0, 0.1), (0, 0.1)]
    )
    economics = thresholds.UnitEconomics(good_loan=2, default=30, review=0.5)
    row = (
        thresholds.evaluate_review_policies(scores_df, economics)
        .where("policy = 'fixed_0_5'")
        .first()
    )
    assert (row.policy_value, row.uplift) == (
        2 * 2 - 30 + 29.5 - 2.5,
        1 - (3 * 2 - 2 * 30),
    )


def test_platt_calibration_matches_logistic_fit_on_calibration_split(
    spark, portfolio, scores, tmp_path
):
    expected = []
    for _, rows in scores.groupby("model_id"):
        prob = rows.score.clip(1e-6, 1 - 1e-6)
        x = np.log(prob / (1 - prob))
        calibration_rows = rows[rows.split_name == "calibration"]
        intercept = slope = np.nan
        if calibration_rows.target.nunique() == 2:
            design = with_intercept(
                x[calibration_rows.index] * (calibration_rows.score.nunique() > 1)
            )
            intercept, slope = fit_logit(design, calibration_rows.target.to_numpy())
        expected.append(
            rows.assign(
                intercept=intercept,
                slope=slope,
                calibrated_score=sigmoid(intercept + slope * x),
            )
        )
    actual = governance.platt_calibration(spark, portfolio, tmp_path)
    assert_same_rows(actual, pd.concat(expected).drop(columns="target"), rtol=1e-7)
    losses = (
        read_report(tmp_path, "platt_validation_effect")
        .set_index(["model_id", "stage"])
        .log_loss
    )
    assert losses["backward", "after"] < losses["backward", "before"]


def test_isotonic_calibration_matches_min_max_formula(
    spark, portfolio, scores, tmp_path, setting
):
    expected = []
    for _, rows in scores.groupby("model_id"):
        points = (
            rows[rows.split_name == "calibration"]
            .groupby("score")
            .target.agg(["sum", "size"])
        )
        events, sizes = (
            np.append(0, points[name].cumsum()) for name in ("sum", "size")
        )
        fitted = [
            ((events[i:] - events[:i, None]) / (sizes[i:] - sizes[:i, None]))
            .min(axis=1)
            .max()
            for i in range(1, len(events))
        ]
        expected.append(
            rows.assign(
                calibrated_score=(
                    np.interp(rows.score, points.index, fitted) if fitted else np.nan
                )
            )
        )
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    actual = governance.isotonic_calibration(spark, portfolio, tmp_path)
    assert_same_rows(actual, pd.concat(expected).drop(columns="target"))
    assert set(read_report(tmp_path, "isotonic_validation_effect").stage) == {
        "before",
        "after",
    }


def test_approximate_discrimination_is_within_error_bound(spark, portfolio, scores):
    rows = []
    for (model, split), group in scores.dropna().groupby(["model_id", "split_name"]):
        has_both_classes = group.target.nunique() == 2
        metrics = (
            (
                reference_roc_auc(group.target, group.score),
                reference_ks_statistic(group.target, group.score),
            )
            if has_both_classes
            else (None, None)
        )
        rows.append((model, split, len(group), group.target.sum(), *metrics))
    actual = governance.approx_model_discrimination(spark, portfolio)
    assert_same_rows(
        actual, pd.DataFrame(rows, columns=actual.columns), rtol=0, atol=0.002
    )


def test_approximation_error_bound_holds_for_many_clustered_scores(spark):
    scores_df = spark.range(300_000).selectExpr(
        "'m' AS model_id", "int(rand(1) < 0.3) AS target", "rand(2) AS draw"
    )
    scores_df = scores_df.selectExpr(
        "*", "IF(draw < 0.3, 7D, 7 + 1e-9 * (randn(3) + target)) AS score"
    )
    rescaled_df = scores_df.selectExpr(
        "model_id", "target", "(score - 7) * 1e7 + 0.5 AS score"
    )
    exact = discrimination.compute_model_metrics(rescaled_df).first()
    estimate = to_pandas(
        discrimination.approximate_discrimination(scores_df, ["model_id"])
    ).iloc[0]
    assert (estimate.approx_roc_auc, estimate.approx_ks) == pytest.approx(
        (exact.roc_auc, exact.ks), abs=0.002
    )
