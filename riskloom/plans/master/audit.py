"""Data quality checks for the master table: join audits, grain, coverage and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.functions.expressions import literal, map_codes
from riskloom.operators.frames import (
    aggregate,
    aggregate_records,
    with_columns,
    union_with_source_name,
    union_all,
)
from riskloom.operators.joins import audit_left_joins, require_same_grain
from riskloom.operators.profiling import (
    Rule,
    missing_profile,
    count_duplicate_keys,
    compute_rule_risk,
)
from riskloom.plans.master.build import (
    build_full_master,
    select_training_columns,
    training_master,
)
from riskloom.plans.master.histories import HISTORIES
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import RawTables, Tables

# Maps a master column's name prefix to its source group.
SOURCE_GROUPS = {
    "cc": "CC",
    "bb": "Bureau_Balance",
    "bureau": "Bureau",
    "pos": "POS",
    "inst": "Inst",
    "prev": "Prev",
    "app": "App",
}


def source_group_expr(column_name: str) -> str:
    """Return a SQL expression that maps a master column name to its source group."""
    return map_codes(f"substring_index({column_name}, '_', 1)", SOURCE_GROUPS, "Other")


def audit_history_joins(tables: Tables) -> DataFrame:
    """Report each history table's row, customer and duplicate key counts, and applicant counts before and after its join."""
    applicants = union_all(
        tables[name].select(CUSTOMER_KEY)
        for name in ("application_train", "application_test")
    )
    join_stats = audit_left_joins(
        applicants,
        {name: h.summarise(tables) for name, h in HISTORIES.items()},
        CUSTOMER_KEY,
    )
    input_stats = {
        name: count_duplicate_keys(tables[name], history.record_key)
        for name, history in HISTORIES.items()
    }
    return join_stats.join(
        broadcast(union_with_source_name(input_stats, "source_table")), "source_table"
    ).selectExpr(
        "source_table",
        "input_rows",
        "source_keys AS aggregated_customers",
        "repeated_key_rows",
        "rows_before",
        "rows_after",
        "unique_after",
        "matched_keys AS customers_with_history",
        "coverage_pct",
    )


def validate_master(master: DataFrame, train_rows: int, test_rows: int) -> DataFrame:
    """Check the master table's row, applicant and label counts against the source application tables' row counts."""
    checks = {
        "rows": ("count(*)", train_rows + test_rows),
        "distinct_applicants": (
            f"count(DISTINCT {CUSTOMER_KEY})",
            train_rows + test_rows,
        ),
        "train_rows": ("count_if(is_train = 1)", train_rows),
        "test_rows": ("count_if(is_train = 0)", test_rows),
        "labelled_train_rows": (
            f"count_if(is_train = 1 AND {TARGET} IS NOT NULL)",
            train_rows,
        ),
        "labelled_test_rows": (f"count_if(is_train = 0 AND {TARGET} IS NOT NULL)", 0),
    }
    records = (
        {"check_name": literal(name), "value": count_expr, "expected": f"{expected}L"}
        for name, (count_expr, expected) in checks.items()
    )
    return with_columns(
        aggregate_records(master, [], records),
        {"status": "IF(value = expected, 'pass', 'fail')"},
    )


def summarise_missing_by_source(missing_stats: DataFrame) -> DataFrame:
    """Aggregate the master table's missing-value profile by source group."""
    aggregations = {
        "column_count": "count(*)",
        "columns_with_missing": "count_if(missing_count > 0)",
        "avg_missing_pct": "avg(missing_pct)",
        "max_missing_pct": "max(missing_pct)",
    }
    return aggregate(
        with_columns(missing_stats, {"source_group": source_group_expr("column_name")}),
        ["source_group"],
        aggregations,
    )


def master_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the six history joins. Raises if any join would not preserve one row per applicant."""
    audit = checkpoint(audit_history_joins(RawTables(spark, data_dir)))
    require_same_grain(audit)
    return audit


def master_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass/fail checks of the master table's row, applicant and label counts."""
    tables = RawTables(spark, data_dir)
    return validate_master(
        build_full_master(tables),
        tables["application_train"].count(),
        tables["application_test"].count(),
    )


def master_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training master table's column counts and missing values by source group."""
    return summarise_missing_by_source(
        missing_profile(training_master(RawTables(spark, data_dir)))
    )


def history_flag_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history's coverage of labelled applicants, and the default percentage with and without it."""
    flags = [history.flag for history in HISTORIES.values()]
    master = select_training_columns(RawTables(spark, data_dir), flags)
    return compute_rule_risk(
        master, [Rule(name, f"{name} = 1") for name in flags], TARGET
    ).toDF(
        "history_flag",
        "customers_with_history",
        "coverage_pct",
        "default_pct_with",
        "default_pct_without",
        "diff_pp",
    )
