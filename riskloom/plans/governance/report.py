"""The evaluation report for all scored models and the governance report for the champion model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.evaluation import calibration, discrimination, monitoring, thresholds
from riskloom.evaluation.comparison import full_comparison
from riskloom.evaluation.scores import MODEL_KEY
from riskloom.operators.frames import aggregate, union_all
from riskloom.plans.governance.tables import (
    COHORT_COLUMN,
    FAIRNESS_FEATURES,
    read_scores,
    get_scored_applicants,
)
from riskloom.plans.master.applications import labelled_applicants
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY
from riskloom.sources.tables import RawTables

_IS_REVIEWED = f"decision <> '{thresholds.AUTO_APPROVE}'"

# Summary metrics for the champion model, keyed by the report table they are computed from.
_SUMMARY_METRICS = {
    "model_league_table": {
        "roc_auc": "max(roc_auc)",
        "pr_auc": "max(pr_auc)",
        "ks": "max(ks)",
    },
    "calibration_error_tests": {"ece": "max(ece)"},
    "top_share_lift": {"lift_top_10": "max(IF(top_pct = 10, lift, NULL))"},
    "review_policy_value": {
        "best_policy": "min_by(policy, struct(-round(policy_value, 6), policy))",
        "best_policy_value": "max(policy_value)",
    },
    "decision_bands": {
        "review_share": f"sum(IF({_IS_REVIEWED}, customer_share, 0D))",
        "review_default_capture": f"sum(int({_IS_REVIEWED}) * default_share)",
    },
    "fairness_gaps": {"max_parity_gap": "max(parity_gap)"},
    "period_backtest": {"min_period_auc": "min(roc_auc)"},
    "score_stability_psi": {"score_psi": "max(psi_total)"},
}


def write_governance_pack(
    scores: DataFrame, applicants: DataFrame, reports: Reports
) -> DataFrame:
    """Write the leaderboard and the champion model's governance tables, and return the champion's summary metrics."""
    report_tables = reports.keep_all(
        {
            "model_league_table": lambda: discrimination.build_leaderboard(scores),
            "split_profile": lambda: monitoring.split_profile(
                get_scored_applicants(scores)
            ),
        }
    )
    champion_rows = (
        report_tables["model_league_table"].filter("league_rank = 1").collect()
    )
    is_champion = col("model_id").isin([row.model_id for row in champion_rows])
    champion_scores = scores.filter(is_champion)
    report_tables |= reports.keep_all(
        {
            "period_backtest": lambda: monitoring.backtest(
                champion_scores, applicants, CUSTOMER_KEY, COHORT_COLUMN
            ),
            "group_fairness": lambda: monitoring.fairness_by_group(
                champion_scores, applicants, CUSTOMER_KEY, FAIRNESS_FEATURES
            ),
            "score_stability_psi": lambda: monitoring.score_stability(
                champion_scores, "validation", "test"
            ),
            "review_policy_value": lambda: thresholds.with_policy_returns(
                thresholds.evaluate_review_policies(champion_scores)
            ),
            "decision_bands": lambda: thresholds.summarise_decision_bands(
                champion_scores
            ),
            "top_share_lift": lambda: discrimination.compute_capture_rates(
                champion_scores, CUSTOMER_KEY
            ),
            "calibration_deciles": lambda: calibration.calibration_bins(
                champion_scores, CUSTOMER_KEY
            ),
        }
    )
    report_tables |= reports.keep_all(
        {
            "calibration_error_tests": lambda: calibration.calibration_errors(
                report_tables["calibration_deciles"]
            ),
            "fairness_gaps": lambda: monitoring.fairness_spread(
                report_tables["group_fairness"]
            ),
        }
    )

    metrics = union_all(
        aggregate(report_tables[name].filter(is_champion), MODEL_KEY, aggregations)
        for name, aggregations in _SUMMARY_METRICS.items()
    )
    return reports.keep(
        "champion",
        aggregate(
            metrics, MODEL_KEY, {name: f"max({name})" for name in metrics.columns[1:]}
        ),
    )


def model_governance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the champion model's governance report: policy value, decision bands, fairness, backtest and stability."""
    applicants = labelled_applicants(RawTables(spark, data_dir))
    return write_governance_pack(
        read_scores(spark, data_dir), applicants, Reports(spark, output_dir)
    )


def model_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    byte_order_mark: bool = True,
) -> DataFrame:
    """Compare all scored models on discrimination, calibration, lift and classification errors at three thresholds.

    Writes the comparison, threshold analysis, ROC/PR curves and calibration tables as spreadsheet-friendly CSV.
    """
    scores = read_scores(spark, data_dir)
    reports = Reports(spark, output_dir, byte_order_mark)
    report_tables = reports.keep_all(
        {
            "model_comparison": lambda: full_comparison(scores, CUSTOMER_KEY),
            "threshold_analysis": lambda: thresholds.with_error_rates(
                thresholds.build_threshold_table(scores)
            ),
            "roc_pr_curve_points": lambda: discrimination.compute_curve_points(scores),
            "calibration_deciles": lambda: calibration.with_hosmer_lemeshow(
                calibration.calibration_bins(scores, CUSTOMER_KEY)
            ),
        }
    )
    reports.csv(
        "calibration_error_tests",
        calibration.calibration_errors(report_tables["calibration_deciles"]),
    )
    return report_tables["model_comparison"]
