"""End-to-end tests for pipeline runs: return values, written outputs and restart behaviour."""

import json
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.operators.frames import MissingColumnError
from riskloom.operators.joins import GrainError
from riskloom.plans.descriptive import runs as descriptive
from riskloom.plans.diagnostics.study import run_study
from riskloom.plans.master.store import (
    load_master,
    build_and_store_master,
    load_or_build_training_master,
)
from riskloom.sources.reports import Reports
from riskloom.sources.tables import MissingInputError, RawTables
from tests.portfolio import LABELLED, NEW
from tests.support import assert_same_rows, read_report, covers_jobs


def command(name, *flags):
    """Wrap a CLI command as a job function."""

    def job(spark, data_dir, output_dir):
        argv = [name, "--data", str(data_dir), "--output", str(output_dir), *flags]
        return cli.run_command(spark, cli.build_parser().parse_args(argv))

    return job


def assert_reports_written(output_dir, names):
    assert [name for name in names.split() if read_report(output_dir, name).empty] == []


@pytest.fixture(scope="module")
def built(spark, portfolio, tmp_path_factory):
    """Return an output directory containing the master table built from the test portfolio."""
    output_dir = tmp_path_factory.mktemp("built")
    build_and_store_master(RawTables(spark, portfolio), Reports(spark, output_dir))
    return output_dir


@covers_jobs(command("overview"))
def test_overview(result, output, defined):
    assert_same_rows(result, defined("delivery_overview"))
    assert_reports_written(
        output, "key_cardinality history_coverage join_explosion loans_per_customer"
    )
    assert read_report(output, "file_profile").size_mb.between(0.001, 5).all()


@covers_jobs(command("audit"))
def test_audit(result, output, defined):
    assert_same_rows(result, defined("cleaning_impact"))
    assert_reports_written(
        output,
        " ".join(json.loads((output / "audit_summary.json").read_text())["paths"]),
    )
    assert_same_rows(
        read_report(output, "time_offset_quality"), defined("time_offset_quality")
    )
    assert (
        len(read_report(output, "drift_report")) == 18 + 11
        and len(read_report(output, "most_missing_columns")) == 30
    )


@covers_jobs(command("review"))
def test_review(result, output, defined):
    assert_same_rows(result, defined("quality_key_numbers"))
    assert_reports_written(
        output, "key_numbers master_missing_by_source application_outlier_profile"
    )
    assert read_report(output, "key_integrity").is_unique.tolist() == [True] * 3


@covers_jobs(descriptive.build_and_describe_run)
def test_restart_master_metrics_match_full_run(result, output, defined):
    assert_same_rows(result, defined("master_run_figures"))
    assert list(read_report(output, "dataset_register").row_count) == [
        LABELLED + NEW,
        LABELLED,
        NEW,
    ]
    assert_reports_written(
        output,
        "merge_audit master_validation master_missing_values master_source_summary",
    )


def test_descriptive_report_reuses_stored_master_without_raw_tables(
    spark, built, defined, tmp_path
):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (built / "master.parquet").rglob("*")
    }
    assert (
        not command("build", "--skip-master")(spark, tmp_path, built)
        .first()
        .master_built
    )
    assert_same_rows(
        descriptive.master_descriptive_report(spark, tmp_path, built),
        defined("master_statistics"),
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in (built / "master.parquet").rglob("*")
    }
    assert_same_rows(
        read_report(built, "quantile_default_rates"), defined("quantile_default_rates")
    )
    assert len(read_report(built, "spearman_matrix")) == 11 * 11
    assert read_report(built, "portfolio_baseline").n_applications.tolist() == [
        LABELLED
    ]


def test_master_from_different_source_is_not_reused(
    spark, portfolio, sample_dir, built, tmp_path
):
    shutil.copytree(built / "master.parquet", tmp_path / "master.parquet")
    writer = Reports(spark, tmp_path)
    sample_count = RawTables(spark, sample_dir)["application_train"].count()
    assert (
        load_or_build_training_master(sample_dir, writer).count()
        == sample_count
        != LABELLED
    )
    assert load_or_build_training_master(f"{portfolio}/", writer).count() == LABELLED
    assert load_master(spark, tmp_path, "training_master").count() == sample_count


def test_master_failing_validation_is_treated_as_incomplete(
    spark, portfolio, built, tmp_path
):
    with pytest.raises(MissingInputError, match="no complete master"):
        command("build", "--skip-master")(spark, portfolio, tmp_path)

    shutil.copytree(built / "master.parquet", tmp_path / "master.parquet")
    tables = dict(RawTables(spark, portfolio))
    tables["application_test"] = tables["application_test"].union(
        tables["application_test"]
    )
    with pytest.raises(GrainError, match="distinct_applicants"):
        build_and_store_master(tables, Reports(spark, tmp_path))
    with pytest.raises(MissingInputError, match="no complete master"):
        command("build", "--skip-master")(spark, portfolio, tmp_path)


@covers_jobs(command("correlate"))
def test_correlation_study_builds_master_if_missing(result, output, defined):
    catalog = defined("feature_catalog")
    assert_same_rows(result, catalog)
    summary = json.loads((output / "correlation_summary.json").read_text())
    assert summary["rows"] == LABELLED
    assert (
        summary["columns_per_class"] == catalog.feature_class.value_counts().to_dict()
    )
    assert_reports_written(
        output,
        " ".join(
            name for name, path in summary["paths"].items() if path.endswith(".csv")
        ),
    )


def test_runs_raise_on_missing_target_column(spark, portfolio, tmp_path):
    pq.write_table(
        pq.read_table(f"{portfolio}/application_test.parquet"),
        tmp_path / "application_train.parquet",
    )
    for name in ("correlate", "diagnose", "score"):
        with pytest.raises(MissingColumnError, match="target"):
            command(name)(spark, tmp_path, tmp_path / "out")
    with pytest.raises(MissingColumnError, match="target"):
        run_study(spark.range(3).toDF("sk_id_curr"), Reports(spark, tmp_path / "out"))


def test_diagnostic_study(spark, portfolio, built, defined):
    assert_same_rows(
        command("diagnose")(spark, portfolio, built), defined("diagnostic_dataset")
    )
    manifest = json.loads((built / "diagnostic_manifest.json").read_text())
    assert (manifest["rows"], manifest["columns"]) == (LABELLED, 28)
    assert_reports_written(
        built,
        """segment_risk_index top_risk_segments segment_chi_square_tests numeric_rank_tests specification_comparison
        model_family_comparison roc_pr_curve_points calibration_deciles calibration_error_tests logit_fit_statistics
        logit_odds_ratios logit_wald_tests logit_marginal_effects segment_dummy_vif""",
    )
    assert len(read_report(built, "threshold_analysis")) == (8 + 9) * 12
    matrix = read_report(
        built, "interaction_customer_count_credit_income_group_by_late_payment_group"
    )
    assert matrix.drop(columns="row_level").sum().sum() == LABELLED


@covers_jobs(command("score"))
def test_scoring_benchmark(result, output, portfolio):
    test_df = pd.read_parquet(f"{portfolio}/application_test.parquet")
    assert (
        sorted(result.sk_id_curr) == sorted(test_df.sk_id_curr)
        and result.score.between(0, 1).all()
    )
    comparison = read_report(output, "model_comparison")
    assert (
        list(comparison.status) == ["ok"] * 12
        and comparison.roc_auc.is_monotonic_decreasing
    )
    assert set(result.model_name) == {comparison.model_id[0]}
    assert (
        np.allclose(result.validation_roc_auc, comparison.roc_auc[0])
        and comparison.roc_auc[0] > 0.7
    )
    assert read_report(output, "calibration_deciles").model_id.nunique() == 5
    assert list(read_report(output, "dataset_profile").repeated_ids) == [0, 0]
