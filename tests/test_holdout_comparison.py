"""Tests for holdout model comparisons that return only metrics."""

from riskloom.models.trials import ScoredModel, compare_models_on_holdout


def test_only_holdout_rows_are_scored(spark):
    df = spark.range(40).selectExpr(
        "id", "IF(id < 10, 'holdout', 'fit') AS split_name", "int(id % 2) AS target"
    )
    scores_df = df.selectExpr(
        "*", "IF(id < 10, 0.25D + target / 2, raise_error('scored in vain')) AS score"
    )
    [row] = compare_models_on_holdout(
        spark, {"model": lambda: ScoredModel(scores_df)}
    ).collect()
    assert (row.status, row.n, row.roc_auc) == ("ok", 10, 1.0)
