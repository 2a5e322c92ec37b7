"""Check holdout performance of models with no closed-form solution, and Shapley values against their definition."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskloom.models.design import IS_FIT, FeatureTable
from riskloom.models.encoding import FeatureEncoder, Scaling
from riskloom.models.trials import ScoredModel, cross_validate
from riskloom.plans.diagnostics.comparison import segment_algorithm_comparison
from tests.portfolio import LABELLED, NEW
from tests.support import to_pandas, reference_roc_auc


@pytest.fixture(scope="module")
def puzzle(spark):
    """Build data where default depends on a two-feature interaction and a category; the last rows are unlabelled."""
    applicants_df = spark.range(0, 6000, 1, 4).selectExpr(
        "id",
        "rand(1) AS a",
        "rand(2) AS b",
        "IF(rand(3) < 0.2, NULL, rand(4)) AS noise",
        "char(97 + id % 3) AS kind",
    )
    default_prob_expr = (
        "0.05 + IF(a > 0.5 AND b > 0.4, 0.6, 0) + IF(kind = 'a', 0.2, 0)"
    )
    applicants_df = applicants_df.selectExpr(
        "*", f"IF(id < 5800, int(rand(5) < {default_prob_expr}), NULL) AS y"
    )
    return FeatureTable.pack(
        applicants_df, "id", "y", "IF(id < 1000, 'holdout', 'fit')"
    )


def compute_holdout_auc(scores):
    holdout = scores[scores.split_name == "holdout"]
    return reference_roc_auc(holdout.target, holdout.score)


def assert_all_applicants_scored(scores):
    assert (
        len(scores) == scores.sk_id_curr.nunique() == LABELLED + NEW
        and scores.score.between(0, 1).all()
    )
    assert (scores.split_name == "test").equals(scores.target.isna())
    for _, class_df in scores.groupby("target"):
        assert (class_df.split_name == "holdout").sum() == round(len(class_df) / 5)


def test_cross_validation_scores_are_out_of_fold(puzzle):
    def score_with_training_id_sum(table):
        training_id_sum = table.rows.where(IS_FIT).selectExpr("sum(id)").first()[0]
        return ScoredModel(
            table.rows.selectExpr(
                "id", "split_name", "target", f"{training_id_sum}D AS score"
            )
        )

    scores = to_pandas(cross_validate(puzzle, score_with_training_id_sum))
    labelled = scores.dropna()
    assert (
        labelled.score
        == labelled.id.sum() - labelled.groupby("fold").id.transform("sum")
    ).all()
    assert np.allclose(scores.score[scores.target.isna()], 0.8 * labelled.id.sum())
