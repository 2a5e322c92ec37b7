"""Data preparation for model training: splits, sampling, encoding, feature selection and dimensionality reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.evaluation.monitoring import split_profile
from riskloom.models.compression import compress, f_test_ranking
from riskloom.models.design import FIT, HOLDOUT, FeatureTable
from riskloom.models.encoding import (
    FeatureEncoder,
    Scaling,
    apply_category_codes,
    fit_category_codes,
    target_encode,
)
from riskloom.models.scorecard import evidence_bins
from riskloom.models.trials import FOLDS
from riskloom.operators.frames import (
    aggregate,
    posexplode_array,
    with_columns,
    map_positions_to_features,
    string_columns,
    array_to_columns,
)
from riskloom.operators.sampling import (
    SEED,
    stratified_fold_expr,
    stratified_sample,
    stratified_split_expr,
)
from riskloom.plans.master.applications import all_applicants, labelled_applicants
from riskloom.plans.master.build import (
    build_full_master,
    training_master,
    with_model_features,
)
from riskloom.runtime import run_concurrently
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables, Tables, read_table

HOLDOUT_PCT = 20
# Each percentage applies to the labelled rows not yet assigned; the remainder forms the fit split.
THREE_WAY_SPLIT = {"validation": HOLDOUT_PCT, "calibration": HOLDOUT_PCT}
SAMPLE_ROWS = 1000
TARGET_ENCODED_COLUMNS = ("occupation_type", "organization_type")


def build_labelled_inputs(tables: Tables) -> FeatureTable:
    """Build the feature table for labelled applicants, with every row in the fit split."""
    return FeatureTable.pack(
        with_model_features(training_master(tables)), CUSTOMER_KEY, TARGET
    )


def build_all_inputs(tables: Tables) -> FeatureTable:
    """Build the feature table for all applicants, with every labelled row in the fit split."""
    return FeatureTable.pack(
        with_model_features(build_full_master(tables)), CUSTOMER_KEY, TARGET
    )


def build_holdout_inputs(tables: Tables, seed: int = SEED) -> FeatureTable:
    """Build the feature table for all applicants, with a 20% holdout stratified by target."""
    train_df = tables["application_train"]
    results = run_concurrently(
        train_df.sparkSession,
        {
            "inputs": lambda: build_all_inputs(tables),
            "split": lambda: stratified_split_expr(
                train_df, CUSTOMER_KEY, TARGET, {HOLDOUT: HOLDOUT_PCT}, FIT, seed
            ),
        },
    )
    return results["inputs"].holding_out(f"{results['split']} = '{HOLDOUT}'")


def stratified_split_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign each labelled applicant a split and fold, stratified by target, and write the split sizes."""
    train_df = read_table(spark, data_dir, "application_train").select(
        CUSTOMER_KEY, TARGET
    )
    expr_builders = {
        "split_name": lambda: stratified_split_expr(
            train_df, CUSTOMER_KEY, TARGET, THREE_WAY_SPLIT, FIT, seed
        ),
        "fold": lambda: stratified_fold_expr(
            train_df, CUSTOMER_KEY, TARGET, FOLDS, seed
        ),
    }
    assignments_df = with_columns(train_df, run_concurrently(spark, expr_builders))
    Reports(spark, output_dir).csv("split_profile", split_profile(assignments_df))
    return assignments_df


def stratified_row_cap(
    spark: SparkSession, data_dir: str, max_rows: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample up to ``max_rows`` labelled applicants, stratified to preserve the default rate."""
    train_df = read_table(spark, data_dir, "application_train").select(
        CUSTOMER_KEY, TARGET
    )
    return stratified_sample(train_df, CUSTOMER_KEY, TARGET, max_rows, seed)


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinal and one-hot encodings on labelled applicants and apply them to all applicants."""
    tables = RawTables(spark, data_dir)
    applicants_df = all_applicants(tables)
    categorical_columns = string_columns(applicants_df)
    codes = fit_category_codes(labelled_applicants(tables), categorical_columns)
    return apply_category_codes(
        applicants_df, [CUSTOMER_KEY, "is_train"], categorical_columns, codes
    )


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode occupation and organization type with out-of-fold default rates to avoid target leakage."""
    tables = RawTables(spark, data_dir)
    fold_expr = stratified_fold_expr(
        tables["application_train"], CUSTOMER_KEY, TARGET, FOLDS
    )
    applicants_df = all_applicants(tables).selectExpr(
        CUSTOMER_KEY,
        "is_train",
        TARGET,
        *TARGET_ENCODED_COLUMNS,
        f"{fold_expr} AS fold",
    )
    return target_encode(
        applicants_df, [CUSTOMER_KEY, "is_train"], TARGET_ENCODED_COLUMNS, FOLDS
    )


def numeric_impute_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the imputation and scaling parameters of each numeric feature, and their effect on the test set.

    Also writes the imputed and standardised features of all applicants.
    """
    feature_table = build_all_inputs(RawTables(spark, data_dir))
    encoder = FeatureEncoder(feature_table)
    standardised_df = with_columns(
        feature_table.rows, {"numbers": encoder.scaled_numbers(Scaling.STANDARD)}
    ).drop("labels")
    Reports(spark, output_dir).parquet(
        "standardised_features",
        array_to_columns(standardised_df, "numbers", encoder.numeric),
    )

    test_values_df = posexplode_array(
        feature_table.rows.filter("target IS NULL"), "numbers"
    )
    agg_exprs = {
        "n": "count(*)",
        "gaps": "count(*) - count(value)",
        "mass": "sum(value)",
        "largest": "max(abs(value))",
    }
    test_stats_df = map_positions_to_features(
        aggregate(test_values_df, ["position"], agg_exprs), feature_table.numeric
    )
    return encoder.numbers.join(broadcast(test_stats_df), "feature", "left").selectExpr(
        "feature",
        "fill_value",
        "train_filled",
        "coalesce(gaps, 0) AS test_filled",
        "center",
        "spread",
        "max_abs",
        "((coalesce(mass, 0) + gaps * fill_value) / n - center) / spread AS test_mean_standardised",
        "greatest(largest, IF(gaps > 0, abs(fill_value), NULL)) / max_abs AS test_max_scaled",
    )


def f_test_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all encoded features by univariate F-test against the target and mark the top 120 as selected."""
    return f_test_ranking(
        FeatureEncoder(build_labelled_inputs(RawTables(spark, data_dir)))
    )


def compact_svd_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 80 SVD components of the selected features per applicant and return the leading singular values."""
    compression = compress(FeatureEncoder(build_all_inputs(RawTables(spark, data_dir))))
    design = compression.design
    components_df = array_to_columns(
        design.rows.drop("indicators"), "numbers", design.layout.numeric
    )
    Reports(spark, output_dir).parquet("compact_features", components_df)
    return compression.spectrum


def woe_bin_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weight of evidence (WoE) bins of every feature, and write them with their bin edges."""
    bins_df = evidence_bins(build_labelled_inputs(RawTables(spark, data_dir)))
    return (
        Reports(spark, output_dir)
        .parquet("woe_bins", bins_df)
        .drop("edges", "exact_value")
    )
