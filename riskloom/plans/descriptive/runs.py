"""Jobs that build the master table and write its descriptive and correlation reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskloom.functions.expressions import literal, total
from riskloom.operators.correlation import spearman_matrix
from riskloom.operators.describe import describe, compute_quantile_event_rates
from riskloom.operators.frames import numeric_columns, union_with_source_name
from riskloom.operators.profiling import missing_profile
from riskloom.plans.descriptive import tables as describing
from riskloom.plans.master.audit import summarise_missing_by_source, audit_history_joins
from riskloom.plans.master.histories import HISTORIES
from riskloom.plans.master.store import (
    dataset_register,
    filter_labelled,
    load_master,
    build_and_store_master,
    load_or_build_training_master,
)
from riskloom.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    memoize_action,
)
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables, find_missing_tables

# Features included in the Spearman matrix of the standard descriptive report.
MATRIX_FEATURES = (
    *describing.QUINTILE_FEATURES,
    "inst_late_payment_rate",
    "inst_underpayment_rate",
    "cc_utilization_mean",
    "cc_utilization_max",
)

logger = logging.getLogger(__name__)


def portfolio_baseline(master_df: DataFrame) -> DataFrame:
    """Return the labelled application count, default count and default rate."""
    return master_df.selectExpr(
        f"count({TARGET}) AS n_applications",
        f"coalesce(sum({TARGET}), 0) AS n_default",
        f"avg({TARGET}) AS baseline_default_rate",
    )


def describe_master(master_df: DataFrame, writer: Reports) -> DataFrame:
    """Write the standard descriptive reports for a materialised master table and return per-column statistics."""
    master_df = filter_labelled(master_df)
    get_value_counts = memoize_action(lambda: describing.count_master_values(master_df))

    def compute_statistics() -> DataFrame:
        return describe(
            get_value_counts(), numeric_columns(master_df, [CUSTOMER_KEY])
        ).select(
            "feature",
            "value_count",
            "missing_count",
            "missing_pct",
            "mean",
            "std",
            "min_value",
            "p25",
            "p50",
            "p75",
            "p95",
            "max_value",
            "skewness",
            "kurtosis",
            "sum_value",
        )

    def compute_quintile_default_rates() -> DataFrame:
        selected_counts = get_value_counts().filter(
            col("feature").isin(*describing.QUINTILE_FEATURES)
        )
        return compute_quantile_event_rates(selected_counts, describing.QUINTILES)

    reports = writer.keep_all(
        {
            "descriptive_statistics": compute_statistics,
            "spearman_matrix": lambda: spearman_matrix(
                master_df, MATRIX_FEATURES, TARGET
            ),
            "quantile_default_rates": compute_quintile_default_rates,
            "portfolio_baseline": lambda: portfolio_baseline(master_df),
        }
    )
    return reports["descriptive_statistics"]


def run_correlation_study(master_df: DataFrame, writer: Reports) -> DataFrame:
    """Write profile and correlation reports for each feature class and return the feature catalog."""
    master_df = filter_labelled(master_df)
    value_counts = describing.count_master_values(master_df)
    get_ranking = memoize_action(
        lambda: checkpoint(describing.rank_by_target_correlation(value_counts))
    )
    reports = writer.keep_all(
        {
            "top_driver_spearman_matrix": lambda: describing.correlate_top_features(
                master_df, get_ranking()
            ),
            "target_correlation_ranking": lambda: describing.build_ranking_report(
                get_ranking()
            ),
            "continuous_feature_profile": lambda: describing.with_percentages_and_range(
                describing.profile_continuous_features(value_counts)
            ),
            "multicollinearity_pairs": lambda: describing.find_redundant_pairs(
                master_df, value_counts
            ),
            "binary_flag_prevalence": lambda: describing.profile_binary_features(
                value_counts
            ),
            "categorical_feature_profile": lambda: describing.profile_string_columns(
                master_df
            ),
            "categorical_default_screening": lambda: describing.screen_categories(
                master_df
            ).orderBy("feature", desc("default_rate")),
            "feature_catalog": lambda: describing.feature_catalog(
                master_df, value_counts
            ),
        }
    )
    baseline = portfolio_baseline(master_df).first()
    writer.summary(
        "correlation_summary",
        {
            "rows": baseline.n_applications,
            "columns_per_class": dict(
                sorted(
                    reports["feature_catalog"]
                    .groupBy("feature_class")
                    .count()
                    .collect()
                )
            ),
            "baseline_default_rate": baseline.baseline_default_rate,
        },
    )
    return reports["feature_catalog"]


def master_descriptive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe the numeric columns of the master table in ``output_dir``, building it first if missing."""
    writer = Reports(spark, output_dir)
    return describe_master(load_or_build_training_master(data_dir, writer), writer)


def feature_correlation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the correlation study on the master table in ``output_dir``, building it first if missing."""
    writer = Reports(spark, output_dir)
    return run_correlation_study(
        load_or_build_training_master(data_dir, writer), writer
    )


def _build_master(data_dir: str, writer: Reports) -> None:
    spark = writer.spark
    tables = RawTables(writer.spark, data_dir)

    def write_master_and_reports() -> None:
        build_and_store_master(tables, writer)
        writer.csv("dataset_register", dataset_register(spark, writer.folder))
        missing_stats = writer.keep(
            "master_missing_values", missing_profile(load_master(spark, writer.folder))
        )
        writer.csv("master_source_summary", summarise_missing_by_source(missing_stats))

    run_concurrently(
        spark,
        {
            "store": write_master_and_reports,
            "audit": lambda: writer.csv("merge_audit", audit_history_joins(tables)),
        },
    )


def build_and_describe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_master: bool = False,
) -> DataFrame:
    """Build, write and describe the master table, and return a one-row run summary.

    This is the main entry point. If ``skip_master`` is set or a raw table is missing, the existing master
    table in ``output_dir`` is used instead.
    """
    writer = Reports(spark, output_dir)
    missing_tables = [] if skip_master else find_missing_tables(spark, data_dir)
    if missing_tables:
        logger.warning(
            "%s lacks %s; using the stored master", data_dir, ", ".join(missing_tables)
        )
    should_build = not (skip_master or missing_tables)
    if should_build:
        _build_master(data_dir, writer)
    master_df = load_master(spark, writer.folder)
    describe_master(master_df.filter("is_train = 1"), writer)

    history_count_expr = total([history.flag for history in HISTORIES.values()])
    summary_df = master_df.selectExpr(
        f"{literal(should_build)} AS master_built",
        "count(*) AS master_rows",
        f"{len(master_df.columns)} AS master_columns",
        "count_if(is_train = 1) AS n_applications",
        f"count_if({TARGET} = 1) AS n_default",
        f"avg({TARGET}) AS baseline_default_rate",
        f"count_if(is_train = 1 AND {history_count_expr} = 0) AS n_without_history",
    )
    summary_df = checkpoint(summary_df)
    writer.summary("run_summary", summary_df.first().asDict())
    return summary_df


def build_and_describe_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise recovery with a full run followed by both restart modes, which reuse its stored master table.

    Returns one summary row per run. The statistics of all three must match.
    """
    run_dir = output_dir or new_scratch_path(spark, "master-drill")
    run_summaries = {
        "full": build_and_describe(spark, data_dir, run_dir),
        "skip_master": build_and_describe(spark, data_dir, run_dir, skip_master=True),
        "raw_missing": build_and_describe(
            spark, new_scratch_path(spark, "no-tables"), run_dir
        ),
    }
    return union_with_source_name(run_summaries, "run_mode")
