"""Individual descriptive reports for the training master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.functions.binning import bin_left_closed
from riskloom.functions.expressions import literal, percent
from riskloom.operators.association import compute_numeric_association
from riskloom.operators.categories import (
    MISSING,
    count_categories,
    profile_categories,
    chi_square_tests,
)
from riskloom.operators.correlation import pearson_matrix, spearman_matrix
from riskloom.operators.describe import (
    profile_value_counts,
    describe,
    compute_flag_prevalence,
    compute_modes,
    compute_quantile_event_rates,
    skewness_label_expr,
)
from riskloom.operators.distribution import (
    FEATURE_KEY,
    count_column_values,
    unpivot_column_values,
)
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    fill_missing_features,
    numeric_columns,
    string_columns,
    union_all,
)
from riskloom.operators.profiling import profile_keys
from riskloom.operators.ranking import rank_summary
from riskloom.plans.master.applications import labelled_applicants
from riskloom.plans.master.audit import source_group_expr
from riskloom.plans.master.build import select_training_columns, training_master
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables

MIN_CORRELATION_ROWS = 30
MAX_MISSING_PCT = 60
TOP_FEATURE_COUNT = 25
REDUNDANCY_THRESHOLD = 0.80
MIN_RELIABLE_ROWS = 100
QUINTILES = 5

# The main risk variables, and the features reported by quintile.
MAIN_VARIABLES = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "app_age_years",
    "app_employed_years",
    "app_credit_income_ratio",
    "app_annuity_income_ratio",
    "bureau_loan_count",
    "bureau_active_count",
    "bureau_debt_to_credit_sum_ratio",
    "prev_app_count",
    "prev_refusal_rate",
    "inst_late_payment_rate",
    "inst_underpayment_rate",
    "inst_payment_ratio_mean",
    "cc_utilization_mean",
    "pos_dpd_month_rate",
)
QUINTILE_FEATURES = (
    "app_credit_income_ratio",
    "app_annuity_income_ratio",
    "app_age_years",
    "ext_source_2",
    "ext_source_3",
    "bureau_debt_to_credit_sum_ratio",
)


def count_master_values(master_df: DataFrame) -> DataFrame:
    """Count rows and defaults per value of each numeric non-key column. Most reports below use these counts."""
    return count_column_values(
        master_df, numeric_columns(master_df, [CUSTOMER_KEY]), TARGET
    )


def feature_catalog(df: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Return each column's class, source, null count and distinct count, reusing the numeric value counts."""
    string_cols = string_columns(df)
    null_count_expr = "sum(IF(category IS NULL, n, 0))"
    string_metrics = {
        "missing_count": null_count_expr,
        "missing_pct": percent(null_count_expr, "sum(n)"),
        "unique_count": "count(category)",
    }
    profiles = [
        profile_value_counts(value_counts),
        aggregate(count_categories(df, string_cols), FEATURE_KEY, string_metrics),
        profile_keys(df, [CUSTOMER_KEY]).selectExpr(
            "key_column AS feature",
            "null_count AS missing_count",
            "null_pct AS missing_pct",
            "unique_count",
        ),
    ]
    feature_class_expr = f"""CASE
        WHEN feature = {literal(CUSTOMER_KEY)} THEN 'id'
        WHEN feature = {literal(TARGET)} THEN 'target'
        WHEN array_contains({literal(string_cols)}, feature) THEN 'categorical'
        WHEN NOT is_binary THEN 'continuous'
        ELSE 'binary'
    END"""
    return fill_missing_features(
        union_all(profiles), df.columns, ["missing_count", "unique_count"]
    ).selectExpr(
        "feature",
        f"{feature_class_expr} AS feature_class",
        f"{source_group_expr('feature')} AS source_group",
        "missing_count",
        "missing_pct",
        "unique_count",
        "unique_count + int(missing_count > 0) <= 1 AS is_constant",
    )


def profile_continuous_features(value_counts: DataFrame) -> DataFrame:
    """Return zero counts, dispersion, percentiles, outlier counts and shape for non-binary numeric features."""
    return (
        describe(value_counts, settle=True)
        .filter("NOT is_binary")
        .selectExpr(
            "feature",
            "value_count",
            "missing_count",
            "unique_count",
            "zero_count",
            "mean",
            "std",
            "try_divide(std, mean) AS cv",
            "min_value",
            "p1",
            "p5",
            "p25",
            "p50",
            "p75",
            "p95",
            "p99",
            "max_value",
            "p75 - p25 AS iqr",
            "skewness",
            "kurtosis",
            "outliers_low + outliers_high AS outlier_count",
            f"{skewness_label_expr('skewness')} AS shape",
        )
    )


def with_percentages_and_range(profile: DataFrame) -> DataFrame:
    """Add percentages and the value range to a :func:`profile_continuous_features` result.

    Nulls are a percentage of all rows; zeros and outliers are percentages of non-null values.
    """
    derived_exprs = {
        "missing_pct": percent("missing_count", "value_count + missing_count"),
        "zero_pct": percent("zero_count", "value_count"),
        "outlier_pct": percent("outlier_count", "value_count"),
        "value_range": "max_value - min_value",
    }
    return with_columns(profile, derived_exprs)


def profile_binary_features(value_counts: DataFrame) -> DataFrame:
    """Return prevalence and default percentages for the binary features."""
    return compute_flag_prevalence(value_counts).filter(col("feature") != TARGET)


def rank_by_target_correlation(value_counts: DataFrame) -> DataFrame:
    """Rank numeric features by absolute Spearman correlation with default, adding missingness and ``is_binary``."""
    is_eligible = f"n_used >= {MIN_CORRELATION_ROWS} AND spearman IS NOT NULL AND feature <> '{TARGET}'"
    feature_profiles = profile_value_counts(value_counts).drop("unique_count")
    associations = (
        compute_numeric_association(value_counts)
        .filter(is_eligible)
        .join(broadcast(feature_profiles), "feature")
    )
    strength_labels = ["negligible", "very_weak", "weak", "moderate", "strong"]
    return with_columns(
        rank_summary(
            associations,
            [F.round(F.abs("spearman"), 5).desc(), "feature"],
            "driver_rank",
        ),
        {
            "coverage_pct": percent("n_used", "n_used + missing_count"),
            "strength": bin_left_closed(
                "abs(spearman)", [0.05, 0.10, 0.20, 0.30], strength_labels
            ),
        },
    )


def build_ranking_report(ranking: DataFrame) -> DataFrame:
    """Select the report columns from a :func:`rank_by_target_correlation` result."""
    return ranking.select(
        "feature",
        "driver_rank",
        "n_used",
        "coverage_pct",
        "pearson",
        "pearson_p_value",
        "spearman",
        "strength",
    )


def _filter_low_missing_continuous(features: DataFrame) -> DataFrame:
    return features.filter(f"NOT is_binary AND missing_pct <= {MAX_MISSING_PCT}")


def correlate_top_features(master_df: DataFrame, ranking: DataFrame) -> DataFrame:
    """Compute the Spearman matrix of the target and top continuous features of a materialised master table."""
    top_features = (
        _filter_low_missing_continuous(ranking)
        .orderBy("driver_rank")
        .select("feature")
        .take(TOP_FEATURE_COUNT)
    )
    return spearman_matrix(master_df, [row.feature for row in top_features], TARGET)


def find_redundant_pairs(master_df: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Find highly correlated pairs of continuous features in a materialised master table."""
    candidates = (
        _filter_low_missing_continuous(profile_value_counts(value_counts))
        .select("feature")
        .collect()
    )
    matrix = pearson_matrix(
        master_df,
        sorted(row.feature for row in candidates),
        at_least=REDUNDANCY_THRESHOLD,
    )
    return matrix.filter("feature_1 < feature_2")


def profile_string_columns(applicants: DataFrame) -> DataFrame:
    """Return the distinct count, most frequent values and entropy of each string column."""
    return profile_categories(count_categories(applicants, string_columns(applicants)))


def screen_categories(applicants: DataFrame) -> DataFrame:
    """Return each category's default rate along with its column's association with default."""
    category_counts = count_categories(
        applicants, string_columns(applicants), TARGET, null_as=MISSING
    )
    test_results = chi_square_tests(category_counts, yates=False).drop("n")
    return category_counts.join(broadcast(test_results), "feature").selectExpr(
        "feature",
        "category",
        "n AS customers",
        "events AS defaults",
        "events / n AS default_rate",
        f"n >= {MIN_RELIABLE_ROWS} AS reliable",
        "chi2",
        "dof",
        "p_value",
        "corrected_cramers_v AS cramers_v",
    )


def _checkpointed_master(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return checkpoint(
        select_training_columns(tables, columns) if columns else training_master(tables)
    )


def continuous_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distribution profile of each continuous feature in the master table."""
    return profile_continuous_features(
        count_master_values(_checkpointed_master(spark, data_dir))
    )


def binary_flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary master feature's prevalence and the default percentage when it is set and unset."""
    master_df = training_master(RawTables(spark, data_dir))
    return profile_binary_features(
        unpivot_column_values(
            master_df, numeric_columns(master_df, [CUSTOMER_KEY]), TARGET
        )
    )


def categorical_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each categorical feature of the labelled applicants."""
    return profile_string_columns(labelled_applicants(RawTables(spark, data_dir)))


def categorical_default_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-category default rates and a chi-square test for each categorical feature."""
    return screen_categories(labelled_applicants(RawTables(spark, data_dir)))


def _count_main_variable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_column_values(
        _checkpointed_master(spark, data_dir, MAIN_VARIABLES), MAIN_VARIABLES, TARGET
    )


def main_variable_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean with its 95% margin of error, variance, median and mode of the main risk variables."""
    value_counts = _count_main_variable_values(spark, data_dir)
    stats_df = describe(value_counts, MAIN_VARIABLES).join(
        broadcast(compute_modes(value_counts, 5)), "feature", "left"
    )
    return stats_df.selectExpr(
        "feature",
        "value_count",
        "mean",
        "sqrt(try_divide(variance, value_count)) AS standard_error",
        "1.96D * standard_error AS margin_95",
        "variance",
        "p50 AS median_value",
        "p90",
        "mode_value",
        "max_value - min_value AS value_range",
    )


def numeric_default_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class means, point-biserial correlation and a Kolmogorov-Smirnov test for each main risk variable."""
    return compute_numeric_association(
        _count_main_variable_values(spark, data_dir)
    ).selectExpr(
        "feature",
        "n_used",
        "mean_non_default",
        "mean_default",
        "mean_default - mean_non_default AS mean_difference",
        "pearson AS point_biserial",
        "pearson_p_value AS point_biserial_p_value",
        "ks_statistic",
        "ks_p_value",
    )


def quantile_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate by quintile for six key risk features."""
    master_df = _checkpointed_master(spark, data_dir, QUINTILE_FEATURES)
    return compute_quantile_event_rates(
        count_column_values(master_df, QUINTILE_FEATURES, TARGET), QUINTILES
    )


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric master features by their correlation with default."""
    return build_ranking_report(
        rank_by_target_correlation(
            count_master_values(_checkpointed_master(spark, data_dir))
        )
    )


def top_driver_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spearman matrix of the target and the 25 continuous features most correlated with default."""
    master_df = _checkpointed_master(spark, data_dir)
    return correlate_top_features(
        master_df, rank_by_target_correlation(count_master_values(master_df))
    )


def multicollinearity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of continuous master features with an absolute correlation of at least 0.80."""
    master_df = _checkpointed_master(spark, data_dir)
    return find_redundant_pairs(
        master_df,
        unpivot_column_values(master_df, numeric_columns(master_df, [CUSTOMER_KEY])),
    )
