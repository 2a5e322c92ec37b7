"""Run the diagnostic study end to end."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation.calibration import (
    calibration_bins,
    calibration_errors,
    with_hosmer_lemeshow,
)
from riskloom.evaluation.discrimination import compute_curve_points
from riskloom.evaluation.thresholds import build_threshold_table, with_error_rates
from riskloom.models.design import HOLDOUT
from riskloom.operators.frames import with_columns, union_with_source_name
from riskloom.plans.descriptive.runs import portfolio_baseline
from riskloom.plans.diagnostics import comparison, explanatory, risk
from riskloom.plans.diagnostics.segments import SIGNAL_SCORES, diagnostic_dataset
from riskloom.plans.master.store import filter_labelled, load_or_build_training_master
from riskloom.runtime import run_concurrently
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY


def _write_segment_tables(dataset: DataFrame, reports: Reports) -> None:
    counts = risk.count_by_segment(dataset)
    risk_index = reports.keep("segment_risk_index", risk.compute_risk_index(counts))
    reports.csv("top_risk_segments", risk.select_riskiest_segments(risk_index))
    reports.csv("segment_chi_square_tests", risk.run_segment_tests(counts))
    reports.csv(
        "segment_interaction_matrices", risk.write_interactions(dataset, reports)
    )


def _write_explanatory_tables(dataset: DataFrame, reports: Reports) -> None:
    design = explanatory.build_explanatory_design(dataset)
    study = design.fit(explanatory.MODEL_SPECS)
    covariances = study.robust_covariances()
    reports.keep_all(
        {
            "logit_marginal_effects": study.marginal_effects,
            "logit_design_audit": design.audit,
            "logit_fit_statistics": study.fit_statistics,
            "logit_odds_ratios": partial(study.odds_ratios, covariances),
            "logit_wald_tests": partial(study.wald_tests, covariances),
            "segment_dummy_vif": partial(
                explanatory.write_dummy_inflation, design, reports
            ),
        }
    )


def _write_holdout_evaluation(
    scores_by_comparison: Mapping[str, DataFrame], reports: Reports
) -> None:
    holdout = union_with_source_name(scores_by_comparison, "comparison").filter(
        f"split_name = '{HOLDOUT}'"
    )
    holdout = with_columns(holdout, {"model_id": "concat(comparison, '/', model_id)"})
    report_tables = reports.keep_all(
        {
            "threshold_analysis": lambda: with_error_rates(
                build_threshold_table(holdout)
            ),
            "roc_pr_curve_points": lambda: compute_curve_points(holdout),
            "calibration_deciles": lambda: with_hosmer_lemeshow(
                calibration_bins(holdout, CUSTOMER_KEY)
            ),
        }
    )
    reports.csv(
        "calibration_error_tests",
        calibration_errors(report_tables["calibration_deciles"]),
    )


def _write_model_comparisons(dataset: DataFrame, reports: Reports) -> None:
    design = comparison.build_holdout_design(dataset)
    spec_builders = {
        "specification_comparison": comparison.specifications,
        "model_family_comparison": comparison.families,
    }
    tasks = {
        name: partial(
            comparison.compare_models, design, build_specs(design.layout), reports, name
        )
        for name, build_specs in spec_builders.items()
    }
    _write_holdout_evaluation(run_concurrently(reports.spark, tasks), reports)


def run_study(master: DataFrame, reports: Reports) -> DataFrame:
    """Write all diagnostic reports for a materialised master table and return its diagnostic dataset."""
    master = filter_labelled(master)
    dataset = reports.parquet("diagnostic_dataset", diagnostic_dataset(master))
    run_concurrently(
        reports.spark,
        {
            "comparisons": partial(_write_model_comparisons, dataset, reports),
            "explanations": partial(_write_explanatory_tables, dataset, reports),
            "segments": partial(_write_segment_tables, dataset, reports),
            "ranks": lambda: reports.csv(
                "numeric_rank_tests",
                risk.run_rank_tests(with_columns(master, SIGNAL_SCORES)),
            ),
        },
    )
    baseline = portfolio_baseline(dataset).first()
    reports.summary(
        "diagnostic_manifest",
        {
            "rows": baseline.n_applications,
            "columns": len(dataset.columns),
            "master_columns": len(master.columns),
            "baseline_default_rate": baseline.baseline_default_rate,
        },
    )
    return dataset


def diagnostic_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the diagnostic study on the master table in the output directory, building the table first if missing."""
    reports = Reports(spark, output_dir)
    return run_study(load_or_build_training_master(data_dir, reports), reports)
