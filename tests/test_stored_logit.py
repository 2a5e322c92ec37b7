"""Tests for scoring with a persisted logistic regression model."""

import numpy as np

from riskloom.models.stored_logit import NumericFeature, StoredLogit
from riskloom.runtime import create_local_df
from tests.support import physical_plan, sigmoid


def test_scoring_avoids_object_hash_aggregate(spark):
    levels = [("kind", "a", 0.5), ("kind", "Missing", -1.0), ("place", "a", 0.25)]
    coefficients_df = create_local_df(
        spark, levels, "feature string, category string, coefficient double"
    )
    model = StoredLogit(
        -1.0,
        [NumericFeature("x", 1.0, -3.0, 2.0, -0.5)],
        ["place", "kind"],
        coefficients_df,
    )
    df = create_local_df(
        spark,
        [(1, 5, "a", "a"), (2, None, None, "new")],
        "id int, x int, kind string, place string",
    )
    scores = model.score(df, ["id"])
    np.testing.assert_allclose(
        [row.score for row in sorted(scores.collect())],
        sigmoid(np.array([-2.25, -3.0])),
    )
    assert "ObjectHashAggregate" not in physical_plan(scores)
