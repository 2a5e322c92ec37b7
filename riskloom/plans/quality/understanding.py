"""Exploratory profiling of raw data: table sizes, history coverage and join fan-out from unaggregated histories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import literal, percent
from riskloom.operators.distribution import (
    with_cumulative_sums,
    event_weight_exprs,
    percentile_expr,
    value_counts,
)
from riskloom.operators.frames import (
    aggregate_records,
    with_columns,
    explode_records,
    union_with_source_name,
)
from riskloom.operators.joins import count_rows_per_key
from riskloom.plans.quality.profiles import key_quality_profile
from riskloom.runtime import checkpoint, memoize_action
from riskloom.sources import files
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, CUSTOMER_HISTORY_TABLES, TARGET
from riskloom.sources.tables import RawTables, Tables, table_path


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and file size of every raw table, ordered by descending row count."""
    table_sizes = {
        name: df.selectExpr(
            "count(*) AS `rows`",
            f"{len(df.columns)} AS `columns`",
            f"{literal(files.size_in_bytes(spark, table_path(data_dir, name)) / 2**20)} AS size_mb",
        )
        for name, df in RawTables(spark, data_dir).items()
    }
    return union_with_source_name(table_sizes, "table_name").orderBy(
        "rows", ascending=False
    )


def count_rows_per_customer(tables: Tables) -> DataFrame:
    """Count each customer's rows in every table with a customer key, plus their number of ``defaults``."""
    sources = {
        name: tables[name]
        for name in ("application_train", "application_test", *CUSTOMER_HISTORY_TABLES)
    }
    return count_rows_per_key(
        {**sources, "defaults": tables["application_train"].filter(f"{TARGET} = 1")},
        CUSTOMER_KEY,
    )


def history_coverage(customer_counts_df: DataFrame) -> DataFrame:
    """Return the number and percentage of applicants present in each history table."""
    is_applicant = "application_train + application_test > 0"
    records = (
        {
            "table_name": literal(name),
            "customers": f"count_if({is_applicant} AND {name} > 0)",
            "coverage_pct": percent(
                f"count_if({is_applicant} AND {name} > 0)", f"count_if({is_applicant})"
            ),
        }
        for name in CUSTOMER_HISTORY_TABLES
    )
    return aggregate_records(customer_counts_df, [], records)


def join_explosion(customer_counts_df: DataFrame, history_table: str) -> DataFrame:
    """Compute the fan-out and default rate distortion from joining a raw history table to labelled applications."""
    joined_rows_expr = f"coalesce(sum(application_train * {history_table}), 0)"
    record = {
        "table_name": literal(history_table),
        "joined_rows": joined_rows_expr,
        "customers": f"count_if(application_train * {history_table} > 0)",
        "extra_rows": f"{joined_rows_expr} - coalesce(sum(application_train), 0)",
        "true_default_pct": percent("sum(defaults)", "sum(application_train)"),
        "joined_default_pct": percent(
            f"sum(defaults * {history_table})", joined_rows_expr
        ),
    }
    metrics_df = aggregate_records(customer_counts_df, [], [record])
    return with_columns(
        metrics_df, {"distortion_pp": "joined_default_pct - true_default_pct"}
    )


def loans_per_customer(customer_counts_df: DataFrame, history_table: str) -> DataFrame:
    """Summarise the distribution of rows per customer in a history table."""
    frequencies_df = value_counts(
        customer_counts_df.filter(f"{history_table} > 0"),
        [],
        history_table,
        event_weight_exprs(None),
    )
    record = {
        "table_name": literal(history_table),
        "customers": "coalesce(sum(n), 0)",
        "max": "max(value)",
        "mean": "sum(n * value) / sum(n)",
        "median": f"floor({percentile_expr(50)})",
        "p95": f"floor({percentile_expr(95)})",
    }
    return aggregate_records(with_cumulative_sums(frequencies_df, []), [], [record])


def _unpivot_metrics(sections: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot(report_df: DataFrame) -> DataFrame:
        records = (
            {"metric": literal(name), "value": f"double(`{name}`)"}
            for name in report_df.columns[1:]
        )
        return explode_records(report_df, ["table_name AS subject"], records)

    return union_with_source_name(
        {section: unpivot(report_df) for section, report_df in sections.items()},
        "section",
    )


def data_understanding_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overview reports for the raw tables and return their metrics in long format."""
    get_customer_counts = memoize_action(
        lambda: checkpoint(count_rows_per_customer(RawTables(spark, data_dir)))
    )
    reports = Reports(spark, output_dir).keep_all(
        {
            "file_profile": lambda: file_profile(spark, data_dir),
            "key_cardinality": lambda: key_quality_profile(spark, data_dir),
            "history_coverage": lambda: history_coverage(get_customer_counts()),
            "join_explosion": lambda: join_explosion(get_customer_counts(), "bureau"),
            "loans_per_customer": lambda: loans_per_customer(
                get_customer_counts(), "bureau"
            ),
        }
    )
    return _unpivot_metrics(
        {
            "profile": reports["file_profile"].drop("size_mb"),
            "coverage": reports["history_coverage"],
            "explosion": reports["join_explosion"],
            "loans": reports["loans_per_customer"],
        }
    )
