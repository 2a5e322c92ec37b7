"""Individual evaluation and monitoring tables for the scored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.evaluation import (
    calibration,
    discrimination,
    ensembles,
    monitoring,
    recalibration,
    thresholds,
)
from riskloom.evaluation.scores import MODEL_KEY, filter_finite_scores
from riskloom.functions.expressions import flag
from riskloom.operators.distribution import (
    FEATURE_KEY,
    count_array_values,
    value_counts,
)
from riskloom.operators.drift import stability_indexes
from riskloom.operators.frames import (
    aggregate,
    fill_missing_features,
    double_array_expr,
    numeric_columns,
)
from riskloom.plans.master.applications import labelled_applicants
from riskloom.plans.master.build import build_full_master
from riskloom.runtime import checkpoint
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables, read_table

# Applicant attributes used to group the fairness checks.
FAIRNESS_FEATURES = (
    "code_gender",
    "name_contract_type",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "occupation_type",
    "organization_type",
)
# Applications have no date column, so days since registration is used as a proxy to form cohorts.
COHORT_COLUMN = "days_registration"

# Populations monitored for drift. The first is the baseline.
_POPULATIONS = {
    split: flag(f"split_name = '{split}'") for split in ("fit", "validation", "test")
}


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores of all models."""
    return read_table(spark, data_dir, "model_scores")


def model_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact discrimination and probability accuracy metrics."""
    return discrimination.build_leaderboard(read_scores(spark, data_dir))


def threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics at twelve thresholds."""
    return thresholds.build_threshold_table(read_scores(spark, data_dir))


def top_share_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's default capture rate and lift in the riskiest 5, 10, 20 and 30 percent of applicants."""
    return discrimination.compute_capture_rates(
        read_scores(spark, data_dir), CUSTOMER_KEY
    )


def roc_pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return discrimination.compute_curve_points(read_scores(spark, data_dir))


def approx_model_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of ROC AUC and the KS statistic per model and split, accurate to within 0.002."""
    return discrimination.approximate_discrimination(
        read_scores(spark, data_dir), ["model_id", "split_name"]
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per model and score decile."""
    return calibration.calibration_bins(read_scores(spark, data_dir), CUSTOMER_KEY)


def calibration_error_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's calibration errors and Hosmer-Lemeshow test. Writes each bin's contribution to the statistic."""
    bins = calibration.with_hosmer_lemeshow(calibration_deciles(spark, data_dir))
    return calibration.calibration_errors(
        Reports(spark, output_dir).keep("hosmer_lemeshow_bins", bins)
    )


def top_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the top five models' scores per applicant, using both simple and performance-weighted averages."""
    scores = read_scores(spark, data_dir)
    return ensembles.blend_best(
        scores, discrimination.build_leaderboard(scores), [CUSTOMER_KEY]
    )


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for a grid of 231 weight combinations of the top three models, and flag the best one."""
    scores = read_scores(spark, data_dir)
    return ensembles.weight_search(
        scores, discrimination.build_leaderboard(scores), CUSTOMER_KEY
    )


def _publish_calibrated_scores(
    calibrated: DataFrame, reports: Reports, report_name: str
) -> DataFrame:
    reports.csv(
        report_name,
        recalibration.calibration_effect(
            calibrated.filter("split_name = 'validation'")
        ),
    )
    key_columns = ["model_id", CUSTOMER_KEY, "split_name"]
    return calibrated.select(
        *key_columns,
        *(
            column
            for column in calibrated.columns
            if column not in (*key_columns, TARGET)
        ),
    )


def platt_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Platt scaling on the calibration split and apply it to all scores. Writes the effect on validation."""
    scores = read_scores(spark, data_dir)
    calibrated = recalibration.platt_scaled(
        scores, scores.filter("split_name = 'calibration'")
    )
    return _publish_calibrated_scores(
        calibrated, Reports(spark, output_dir), "platt_validation_effect"
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit isotonic regression on the calibration split and apply it to all scores. Writes the effect on validation."""
    scores = read_scores(spark, data_dir)
    calibrated = recalibration.isotonic_scaled(
        scores, scores.filter("split_name = 'calibration'")
    )
    return _publish_calibrated_scores(
        calibrated, Reports(spark, output_dir), "isotonic_validation_effect"
    )


def review_policy_value(
    spark: SparkSession,
    data_dir: str,
    units: thresholds.UnitEconomics = thresholds.UnitEconomics(),
) -> DataFrame:
    """Compute the value of seven review policies per model, relative to an approve-all baseline."""
    return thresholds.evaluate_review_policies(read_scores(spark, data_dir), units)


def decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and default risk of each model's auto-approve, manual review and strict review bands."""
    return thresholds.summarise_decision_bands(read_scores(spark, data_dir))


def group_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's flag rate and performance per demographic group."""
    applicants = labelled_applicants(RawTables(spark, data_dir))
    return monitoring.fairness_by_group(
        read_scores(spark, data_dir), applicants, CUSTOMER_KEY, FAIRNESS_FEATURES
    )


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's demographic parity and equal opportunity gaps for seven applicant attributes."""
    applicants = labelled_applicants(RawTables(spark, data_dir))
    group_members = monitoring.group_members(
        read_scores(spark, data_dir), applicants, CUSTOMER_KEY, FAIRNESS_FEATURES
    )
    return monitoring.fairness_spread(
        monitoring.flag_rates(group_members, FAIRNESS_FEATURES)
    )


def period_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model across five applicant cohorts that approximate time periods."""
    applicants = read_table(spark, data_dir, "application_train")
    return monitoring.backtest(
        read_scores(spark, data_dir), applicants, CUSTOMER_KEY, COHORT_COLUMN
    )


def score_stability_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-bin population stability index (PSI) of each model's scores from validation to test."""
    return monitoring.score_stability(
        read_scores(spark, data_dir), "validation", "test"
    )


def score_split_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score PSI for the validation and test splits, with the fit split as the baseline."""
    counts = value_counts(
        filter_finite_scores(read_scores(spark, data_dir)),
        MODEL_KEY,
        "score",
        _POPULATIONS,
    )
    return stability_indexes(counts, MODEL_KEY, list(_POPULATIONS))


def get_scored_applicants(scores: DataFrame) -> DataFrame:
    """Return one row per scored applicant and split, with the target label."""
    return aggregate(scores, [CUSTOMER_KEY, "split_name"], {TARGET: f"max({TARGET})"})


def feature_stability_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric master feature's PSI for the validation and test splits, with the fit split as the baseline."""
    master = build_full_master(RawTables(spark, data_dir))
    features = numeric_columns(master, [CUSTOMER_KEY, TARGET, "is_train"])
    splits = get_scored_applicants(read_scores(spark, data_dir)).drop(TARGET)
    feature_arrays = master.selectExpr(
        CUSTOMER_KEY, f"{double_array_expr(features)} AS numbers"
    ).join(splits.hint("merge"), CUSTOMER_KEY)
    counts = count_array_values(
        checkpoint(feature_arrays), "numbers", features, _POPULATIONS, settle=True
    )
    feature_psi = stability_indexes(counts, FEATURE_KEY, list(_POPULATIONS))
    fit_counts = aggregate(
        counts.filter("value IS NOT NULL"), FEATURE_KEY, {"fit_values": "sum(fit)"}
    )
    return fill_missing_features(
        fit_counts.join(broadcast(feature_psi), "feature"), features, ["fit_values"]
    )
