"""The two quality runs: the audit of a raw delivery, and the review that also covers the finished master."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import percent
from riskloom.operators.frames import (
    aggregate,
    report_per_table,
    union_with_source_name,
    union_all,
)
from riskloom.operators.profiling import (
    count_rule_matches,
    profile_keys,
    missing_profile,
)
from riskloom.plans.master.audit import summarise_missing_by_source
from riskloom.plans.master.build import training_master
from riskloom.plans.quality import profiles
from riskloom.plans.quality.rules import HISTORY_RULES
from riskloom.runtime import memoize_action
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import (
    CUSTOMER_KEY,
    MISSING_DATE_SENTINEL,
    RAW_TABLES,
    TARGET,
)
from riskloom.sources.tables import RawTables


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical drift from labelled to new applicants in one table."""
    kinds = {
        "numeric": profiles.numeric_drift_psi,
        "categorical": profiles.categorical_drift_psi,
    }
    return union_with_source_name(
        {kind: drift(spark, data_dir) for kind, drift in kinds.items()}, "feature_type"
    )


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every audit report of the raw tables, and return how many rows each cleaning rule touches."""
    reports = Reports(spark, output_dir)
    jobs = (
        drift_report,
        profiles.application_outlier_profile,
        profiles.key_quality_profile,
        profiles.missingness_vs_default,
        profiles.special_value_risk,
        profiles.time_offset_quality,
        profiles.history_plausibility_checks,
        profiles.cleaning_impact,
    )
    written = reports.keep_all(
        {
            "missing_value_profile": partial(
                profiles.missing_value_profile, spark, data_dir, reports.folder
            ),
            **{job.__name__: partial(job, spark, data_dir) for job in jobs},
        }
    )
    affected = {
        row.rule_name: row.affected_rows for row in written["cleaning_impact"].collect()
    }
    reports.summary(
        "audit_summary",
        {"data_dir": str(data_dir), "tables": RAW_TABLES, "affected_rows": affected},
    )
    return written["cleaning_impact"]


def _compute_summary_metrics(
    train: DataFrame, written: Mapping[str, DataFrame]
) -> DataFrame:
    def matches(check_name: str) -> str:
        return f"max(IF(check_name = '{check_name}', match_count, NULL))"

    sentinel = written["special_value_risk"].filter(
        f"special_value = 'days_employed_{MISSING_DATE_SENTINEL}'"
    )
    figures = [
        train.selectExpr(
            "count(*) AS customers",
            f"count_if({TARGET} = 1) AS defaults",
            f"{percent(f'count_if({TARGET} = 1)', 'count(*)')} AS default_pct",
        ),
        written["missingness_vs_default"].selectExpr(
            "count(*) AS columns_with_missing",
            "count_if(missing_pct > 30) AS columns_over_30pct_missing",
            "count_if(is_signal) AS signal_columns",
        ),
        sentinel.selectExpr(
            "match_count AS sentinel_rows",
            "default_pct_special AS sentinel_default_pct",
            "default_pct_other AS other_default_pct",
        ),
        written["application_plausibility_checks"].selectExpr(
            f"{matches('credit_over_10x')} AS credit_over_10x_rows",
            f"{matches('annuity_over_half')} AS annuity_over_half_rows",
        ),
        written["payment_plausibility_checks"].selectExpr(
            "max(total_rows) AS payment_rows",
            f"{matches('late')} AS late_payment_rows",
            f"{matches('underpaid')} AS underpayment_rows",
        ),
        written["drift_report"].selectExpr(
            "count_if(psi_level = 'high') AS high_drift_columns",
            "count_if(psi_level = 'medium') AS medium_drift_columns",
        ),
        written["master_missing_by_source"].selectExpr(
            "sum(avg_missing_pct * column_count) / sum(column_count) AS master_missing_pct"
        ),
    ]
    stacked = union_all(figures)
    return aggregate(stacked, [], {name: f"max({name})" for name in stacked.columns})


def deep_quality_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Review applications, payments and the training master together; return one row of key numbers."""
    reports = Reports(spark, output_dir)
    tables = RawTables(spark, data_dir)
    master = memoize_action(lambda: training_master(tables))

    def key_integrity() -> DataFrame:
        keyed = {
            name: tables[name] for name in ("application_train", "application_test")
        }
        return report_per_table(
            {**keyed, "training_master": master()},
            lambda table: profile_keys(table, [CUSTOMER_KEY]),
        )

    jobs = (
        drift_report,
        profiles.application_outlier_profile,
        profiles.missingness_vs_default,
        profiles.special_value_risk,
        profiles.application_plausibility_checks,
    )
    payments = "installments_payments"
    written = reports.keep_all(
        {
            "master_missing_by_source": lambda: summarise_missing_by_source(
                missing_profile(master())
            ),
            "key_integrity": key_integrity,
            "payment_plausibility_checks": lambda: count_rule_matches(
                tables[payments], HISTORY_RULES[payments]
            ),
            **{job.__name__: partial(job, spark, data_dir) for job in jobs},
        }
    )
    return reports.keep(
        "key_numbers", _compute_summary_metrics(tables["application_train"], written)
    )
