"""Tests for stratified splits, folds and samples, and for out-of-fold target encoding."""

import pandas as pd
import pytest

from riskloom.operators.sampling import stratified_fold_expr, stratified_sample
from riskloom.plans.scoring import preparation
from tests.portfolio import LABELLED, NEW
from tests.support import assert_same_rows, to_pandas, read_report, reference_roc_auc


def test_splits_and_folds_have_exact_sizes_and_are_independent(
    spark, portfolio, tmp_path
):
    assignments = to_pandas(
        preparation.stratified_split_assignment(spark, portfolio, tmp_path)
    )
    assert (
        len(assignments)
        == LABELLED
        == read_report(tmp_path, "split_profile").row_count.sum()
    )
    for _, stratum in assignments.groupby("target"):
        n_validation = round(0.2 * len(stratum))
        n_calibration = round(0.2 * (len(stratum) - n_validation))
        sizes = {
            "validation": n_validation,
            "calibration": n_calibration,
            "fit": len(stratum) - n_validation - n_calibration,
        }
        assert stratum.split_name.value_counts().to_dict() == sizes
        fold_sizes = stratum.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    for column in ("fold", "sk_id_curr"):
        assert reference_roc_auc(
            assignments.split_name == "fit", assignments[column]
        ) == pytest.approx(0.5, abs=0.05)


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark):
    applicants = spark.range(500).selectExpr(
        "id", "CASE WHEN id < 3 THEN 1 WHEN id > 9 THEN 0 END AS y"
    )

    def assign_folds(df, seed):
        return dict(
            df.selectExpr("id", stratified_fold_expr(df, "id", "y", 5, seed)).collect()
        )

    baseline = assign_folds(applicants, 42)
    assert (
        baseline
        == assign_folds(applicants.repartition(3), 42)
        != assign_folds(applicants, 43)
    )
    assert len({baseline[0], baseline[1], baseline[2]}) == 3 and baseline[5] is None


def test_stratified_sample_preserves_class_proportions(spark, portfolio):
    sample = to_pandas(preparation.stratified_row_cap(spark, portfolio))
    population = pd.read_parquet(
        f"{portfolio}/application_train.parquet", columns=["sk_id_curr", "target"]
    )
    assert sample.sk_id_curr.is_unique and len(sample.merge(population)) == len(sample)
    for target, class_sample in sample.groupby("target"):
        class_size = (population.target == target).sum()
        assert set(class_sample.class_rows) == {class_size}
        assert (
            set(class_sample.class_sample_rows)
            == {len(class_sample)}
            == {round(1000 * class_size / LABELLED)}
        )


@pytest.mark.parametrize(
    ("events", "max_rows", "drawn"),
    [(1, 5, [5, 1]), (25, 10, [8, 2]), (25, 100, [75, 25])],
)
def test_sample_sizes_round_half_to_even_and_keep_every_class(
    spark, events, max_rows, drawn
):
    applicants = spark.range(100).selectExpr("id", f"int(id < {events}) AS y")
    assert (
        list(
            to_pandas(stratified_sample(applicants, "id", "y", max_rows))
            .groupby("y")
            .size()
        )
        == drawn
    )


def test_target_encoding_uses_only_out_of_fold_rows(spark, portfolio):
    encoded = to_pandas(preparation.out_of_fold_target_encoding(spark, portfolio))
    targets = pd.read_parquet(
        f"{portfolio}/application_train.parquet", columns=["sk_id_curr", "target"]
    )
    assert len(encoded) == 2 * (LABELLED + NEW) and encoded.fold.isna().equals(
        encoded.is_train == 0
    )
    labelled, expected = encoded.merge(targets), []
    for (feature, fold), fold_df in encoded.groupby(["feature", "fold"], dropna=False):
        oof_df = labelled[(labelled.feature == feature) & (labelled.fold != fold)]
        counts, defaults = (
            fold_df.category.map(oof_df.groupby("category").target.agg(f)).fillna(0)
            for f in ("size", "sum")
        )
        rate = (defaults + fold_df.smoothing * oof_df.target.mean()) / (
            counts + fold_df.smoothing
        )
        expected.append(
            fold_df[["sk_id_curr", "feature"]].assign(
                donor_rows=counts, donor_defaults=defaults, encoded=rate
            )
        )
    assert_same_rows(encoded, pd.concat(expected))
    assert (encoded[encoded.category == "Founded this year"].donor_rows == 0).all()
