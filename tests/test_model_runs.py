"""Tests for model runs, checking reported metrics against values recomputed from the scores."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.plans.diagnostics.comparison import extra_trees_scores
from riskloom.plans.governance.report import model_evaluation_report
from tests.portfolio import LABELLED, NEW
from tests.support import assert_same_rows, read_report, reference_roc_auc, covers_jobs

MEMBERS = ["score_1", "score_2", "score_3"]
WEIGHTS = ["weight_1", "weight_2", "weight_3"]


def assert_best_blend(result, eval_df):
    assert len(result) == result.sk_id_curr.nunique() == LABELLED + NEW
    assert (
        result[[*MEMBERS, "blend_score"]]
        .apply(lambda score: score.between(0, 1))
        .all(axis=None)
    )
    weight_grid = [
        (a, b, 100 - a - b) for a in range(0, 101, 5) for b in range(0, 101 - a, 5)
    ]
    best_weights = max(
        weight_grid,
        key=lambda w: (
            (eval_df[MEMBERS] @ w / 100).round(9).rank() @ eval_df.target,
            w,
        ),
    )
    assert (result[WEIGHTS] == best_weights).all(axis=None)
    np.testing.assert_allclose(result.blend_score, result[MEMBERS] @ best_weights / 100)


@covers_jobs(extra_trees_scores)
def test_extra_trees_match_default_rate_and_beat_random_on_holdout(result, output):
    fit, holdout = (result[result.split_name == name] for name in ("fit", "holdout"))
    assert len(result) == LABELLED and fit.score.mean() == pytest.approx(
        fit.target.mean(), abs=1e-9
    )
    assert (
        0.55
        < reference_roc_auc(holdout.target, holdout.score)
        == pytest.approx(read_report(output, "holdout_metrics").roc_auc[0])
    )


@covers_jobs(model_evaluation_report)
def test_model_comparison_matches_individual_metric_tables(result, output, defined):
    def assert_matches(table, column_mapping):
        expected = table[table.model_id.isin(result.model_id)][
            ["model_id", *column_mapping]
        ].rename(columns=column_mapping)
        assert_same_rows(result, expected, ["model_id"])

    leaderboard, lifts, policies = map(
        defined, ("model_league_table", "top_share_lift", "review_policy_value")
    )
    assert set(result.model_id) == set(leaderboard.dropna(subset="roc_auc").model_id)
    assert_matches(
        leaderboard,
        {name: name for name in ("n", "roc_auc", "pr_auc", "ks", "log_loss", "brier")},
    )
    for pct, table in lifts.groupby("top_pct"):
        assert_matches(
            table, {name: f"{name}_top_{pct}" for name in ("lift", "recall")}
        )
    policies = policies.eval("false_positive_rate = fp / (fp + tn)")
    for prefix, policy in {
        "at_0_5": "fixed_0_5",
        "at_best_f1": "best_f1",
        "at_youden": "best_youden",
    }.items():
        metrics = ("threshold", "tp", "fp", "fn", "tn", "f1", "false_positive_rate")
        assert_matches(
            policies[policies.policy == policy],
            {name: f"{prefix}_{name}" for name in metrics},
        )

    [part_file] = Path(output, "model_comparison.csv").glob("part-*")
    assert part_file.read_text("utf-8").startswith("\N{BYTE ORDER MARK}model_id,")
    assert pd.read_csv(part_file).roc_auc.round(12).is_monotonic_decreasing
