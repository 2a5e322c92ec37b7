"""Segment risk analysis: default rates by segment and segment pair, with significance tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.binning import bin_left_closed
from riskloom.operators.association import compute_numeric_association
from riskloom.operators.categories import (
    count_categories,
    chi_square_tests,
    crosstab_event_rates,
    compute_segment_risk,
)
from riskloom.operators.distribution import count_column_values
from riskloom.operators.frames import (
    with_columns,
    fill_missing_features,
    union_with_source_name,
)
from riskloom.operators.ranking import top_n
from riskloom.plans.descriptive.tables import feature_catalog, count_master_values
from riskloom.plans.diagnostics.segments import (
    AFFORDABILITY_BANDS,
    CREDIT_HISTORY_BANDS,
    PAYMENT_BANDS,
    build_diagnostic_dataset_from_raw,
    materialise_diagnostic_dataset,
    with_signal_scores,
)
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import TARGET

SMALL_SEGMENT_THRESHOLD = 500
TOP_SEGMENTS = 30
MIN_CLASS_ROWS = 30

SEGMENT_VARIABLES = (
    "diag_age_group",
    "diag_name_contract_type",
    "diag_name_income_type",
    "diag_name_education_type",
    "diag_occupation_group",
    *AFFORDABILITY_BANDS,
    *CREDIT_HISTORY_BANDS,
    *PAYMENT_BANDS,
    "diag_risk_signal_group",
)
# Risk variables to cross-tabulate, as (row variable, column variable) pairs.
INTERACTION_PAIRS = (
    ("diag_credit_income_group", "diag_annuity_income_group"),
    ("diag_credit_income_group", "diag_late_payment_group"),
    ("diag_late_payment_group", "diag_underpayment_group"),
    ("diag_bureau_active_loan_group", "diag_previous_refusal_group"),
    ("diag_bureau_debt_credit_group", "diag_previous_refusal_group"),
    ("diag_credit_history_signal_score", "diag_payment_behavior_signal_score"),
)
# Master columns compared between defaulters and non-defaulters.
COMPARED_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "app_age_years",
    "app_credit_income_ratio",
    "app_annuity_income_ratio",
    "bureau_active_count",
    "bureau_overdue_loan_count",
    "bureau_debt_to_credit_sum_ratio",
    "prev_refusal_rate",
    "inst_late_payment_rate",
    "inst_underpayment_rate",
    "inst_payment_ratio_mean",
    "cc_utilization_mean",
    "pos_dpd_month_rate",
)


def count_by_segment(dataset: DataFrame) -> DataFrame:
    """Count applicants and defaults in each segment of the diagnostic dataset."""
    return count_categories(dataset, SEGMENT_VARIABLES, TARGET)


def compute_risk_index(counts: DataFrame) -> DataFrame:
    """Compute each segment's default rate relative to the portfolio default rate."""
    return compute_segment_risk(counts, SMALL_SEGMENT_THRESHOLD)


def select_riskiest_segments(risk_index: DataFrame) -> DataFrame:
    """Select the top :func:`compute_risk_index` rows by risk index (excluding small samples) and by business priority."""

    def select_top_segments(condition: str, metric: str) -> DataFrame:
        order_by = [F.round(metric, 9).desc_nulls_last(), "variable", "segment"]
        return top_n(
            risk_index.filter(condition), order_by, TOP_SEGMENTS, "list_rank"
        ).select(
            "list_rank",
            "variable",
            "segment",
            "customer_count",
            "default_customers",
            "default_rate",
            "risk_index",
            "business_priority_score",
        )

    rankings = {
        "highest_risk": select_top_segments("small_sample_flag = 0", "risk_index"),
        "business_priority": select_top_segments(
            "risk_difference > 0", "business_priority_score"
        ),
    }
    return union_with_source_name(rankings, "list_name")


def run_segment_tests(counts: DataFrame) -> DataFrame:
    """Run a chi-square test of each segment variable against default and label its effect size."""
    effect_size_expr = bin_left_closed(
        "cramers_v", [0.05, 0.10, 0.20], ["Very weak", "Weak", "Moderate", "Strong"]
    )
    return chi_square_tests(counts, yates=True).selectExpr(
        "feature AS variable",
        "n",
        "levels",
        "chi2",
        "dof",
        "p_value",
        "cramers_v",
        f"{effect_size_expr} AS effect_size_label",
    )


def run_rank_tests(scored_master: DataFrame) -> DataFrame:
    """Run rank tests between defaulters and non-defaulters on ``COMPARED_COLUMNS`` and the total signal score."""
    variables = [*COMPARED_COLUMNS, "diag_risk_signal_score"]
    test_columns = [
        "rank_auc",
        "cliffs_delta",
        "mannwhitney_p_value",
        "ks_statistic",
        "ks_p_value",
    ]
    associations = compute_numeric_association(
        count_column_values(scored_master, variables, TARGET)
    )
    results = fill_missing_features(
        associations, variables, ["n_default", "n_non_default"]
    ).selectExpr(
        "feature AS variable",
        *(
            f"{statistic}_{group}"
            for statistic in ("n", "mean", "median")
            for group in ("default", "non_default")
        ),
        *(
            f"IF(least(n_default, n_non_default) >= {MIN_CLASS_ROWS}, {column}, NULL) AS {column}"
            for column in test_columns
        ),
    )
    effect_size_expr = bin_left_closed(
        "abs(cliffs_delta)",
        [0.147, 0.33, 0.474],
        ["Very small", "Small", "Medium", "Large"],
    )
    return with_columns(results, {"effect_size_label": effect_size_expr})


def write_interactions(dataset: DataFrame, reports: Reports) -> DataFrame:
    """Write default rate and customer count matrices for each interaction pair, and return all crosstab cells."""
    crosstab = checkpoint(crosstab_event_rates(dataset, INTERACTION_PAIRS, TARGET))
    levels = sorted(
        crosstab.select("column_variable", "column_level").distinct().collect()
    )

    def write_matrix(row_variable: str, column_variable: str, metric: str) -> None:
        pair_cells = crosstab.filter(
            f"row_variable = '{row_variable}' AND column_variable = '{column_variable}'"
        )
        pivot_values = [
            level for variable, level in levels if variable == column_variable
        ]
        matrix = (
            pair_cells.groupBy("row_level")
            .pivot("column_level", pivot_values)
            .max(metric)
            .orderBy("row_level")
        )
        reports.csv(
            f"interaction_{metric}_{row_variable.removeprefix('diag_')}_by_{column_variable.removeprefix('diag_')}",
            matrix,
        )

    matrix_specs = [
        (*pair, metric)
        for pair in INTERACTION_PAIRS
        for metric in ("default_rate", "customer_count")
    ]
    run_concurrently(
        reports.spark, {spec: partial(write_matrix, *spec) for spec in matrix_specs}
    )
    return crosstab


def segment_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer segment's default rate relative to the portfolio and its share of all defaults."""
    return compute_risk_index(
        count_by_segment(build_diagnostic_dataset_from_raw(spark, data_dir))
    )


def top_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 segments by risk index (excluding small samples) and the top 30 by business priority."""
    return select_riskiest_segments(segment_risk_index(spark, data_dir))


def segment_interaction_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate six pairs of segment variables to show where risk signals compound."""
    return write_interactions(
        build_diagnostic_dataset_from_raw(spark, data_dir), Reports(spark, output_dir)
    )


def signal_score_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and lift by number of warning signals."""
    counts = count_categories(
        with_signal_scores(spark, data_dir), ["diag_risk_signal_score"], TARGET
    )
    return compute_risk_index(counts).selectExpr(
        "int(segment) AS signal_count",
        "customer_count AS customers",
        "default_customers AS defaults",
        "default_rate",
        "risk_index AS lift",
    )


def segment_chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each of the 17 segment variables for association with default and report the effect size."""
    return run_segment_tests(
        count_by_segment(build_diagnostic_dataset_from_raw(spark, data_dir))
    )


def numeric_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney and Kolmogorov-Smirnov tests between defaulters and non-defaulters, with effect sizes."""
    return run_rank_tests(
        checkpoint(with_signal_scores(spark, data_dir, COMPARED_COLUMNS))
    )


def diagnostic_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each diagnostic feature with its class, missing counts, levels and missing-value treatment."""
    dataset = materialise_diagnostic_dataset(spark, data_dir, keep=COMPARED_COLUMNS)
    treatment_expr = """CASE
        WHEN feature_class = 'categorical' THEN 'own level for unknown or no history'
        WHEN missing_count > 0 THEN 'median fill'
        ELSE 'none needed'
    END"""
    catalog = feature_catalog(dataset, count_master_values(dataset)).filter(
        "feature_class NOT IN ('id', 'target')"
    )
    return with_columns(
        catalog.drop("source_group"), {"missing_treatment": treatment_expr}
    )
