"""Individual reports for the raw data quality audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from riskloom.functions.expressions import percent
from riskloom.operators.describe import PERCENTILES, describe
from riskloom.operators.distribution import (
    count_column_values,
    collect_column_percentiles,
    with_cumulative_sums_small,
    percentile_expr,
)
from riskloom.operators.drift import categorical_drift, numeric_drift
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    report_per_table,
    union_with_source_name,
)
from riskloom.operators.profiling import (
    Rule,
    count_rule_matches,
    profile_keys,
    missing_profile,
    compute_missingness_risk,
    profile_time_offsets,
    compute_rule_risk,
)
from riskloom.operators.ranking import top_n
from riskloom.operators.sketches import approximate_cardinality, approximate_percentiles
from riskloom.plans.master.applications import all_applicants, labelled_applicants
from riskloom.plans.quality.rules import (
    APPLICATION_RULES,
    CLEANING_RULES,
    HISTORY_RULES,
    build_special_value_rules,
)
from riskloom.runtime import checkpoint
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import (
    CUSTOMER_HISTORY_TABLES,
    EXTERNAL_SCORES,
    ID_COLUMNS,
    MISSING_DATE_SENTINEL,
    TARGET,
    columns_with_prefix,
)
from riskloom.sources.tables import RawTables, read_table

# Minimum default rate difference, in percentage points, for a column's missingness to count as a signal.
SIGNAL_THRESHOLD_PP = 1.5
TOP_N_MISSING = 30

NUMERIC_DRIFT_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "region_population_relative",
    "own_car_age",
    *columns_with_prefix("application_train", "cnt_", "days_", "def_", "ext_source_"),
)
CATEGORICAL_DRIFT_COLUMNS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "occupation_type",
    "organization_type",
    *columns_with_prefix("application_train", "name_"),
)
_TAIL_PERCENTILES = ("p1", "p5", "p25", "p50", "p75", "p95", "p99", "p999")


def key_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values and duplicates in every ID column of the raw tables."""
    return report_per_table(
        RawTables(spark, data_dir), lambda df: profile_keys(df, ID_COLUMNS)
    )


def missing_value_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile missing values per raw column and table, and write the 30 columns with the highest missing rate."""
    summary_exprs = {
        "table_columns": "count(*)",
        "table_columns_with_missing": "count_if(missing_count > 0)",
        "table_avg_missing_pct": "avg(missing_pct)",
        "table_max_missing_pct": "max(missing_pct)",
    }
    window_exprs = {
        name: f"{sql} OVER (PARTITION BY table_name)"
        for name, sql in summary_exprs.items()
    }
    profile_df = checkpoint(
        with_columns(
            report_per_table(RawTables(spark, data_dir), missing_profile), window_exprs
        )
    )
    most_missing_df = top_n(
        profile_df,
        [desc("missing_pct"), "table_name", "column_name"],
        TOP_N_MISSING,
        "missing_rank",
    )
    Reports(spark, output_dir).csv(
        "most_missing_columns", most_missing_df.drop(*summary_exprs)
    )
    return profile_df


def missingness_vs_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rates of null and non-null rows for each application column with missing values."""
    risk_df = compute_missingness_risk(
        read_table(spark, data_dir, "application_train"), TARGET
    ).toDF(
        "column_name",
        "missing_count",
        "missing_pct",
        "default_pct_missing",
        "default_pct_present",
        "diff_pp",
    )
    return with_columns(
        risk_df.filter("missing_count > 0"),
        {"is_signal": f"coalesce(abs(diff_pp) >= {SIGNAL_THRESHOLD_PP}D, FALSE)"},
    )


def special_value_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with sentinel values or extreme incomes, and compare their default rate with the other rows."""
    train_df = read_table(spark, data_dir, "application_train")
    income_thresholds = collect_column_percentiles(
        train_df, ["amt_income_total"], [99, 99.9]
    )["amt_income_total"]
    return compute_rule_risk(
        train_df, build_special_value_rules(*income_thresholds), TARGET
    ).toDF(
        "special_value",
        "match_count",
        "match_pct",
        "default_pct_special",
        "default_pct_other",
        "diff_pp",
    )


def time_offset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile day and month offsets for range, nulls and positive values (possible sentinels or leakage)."""

    def profile_offset_columns(df: DataFrame) -> DataFrame:
        return profile_time_offsets(
            df, [name for name in df.columns if "days" in name or "months" in name]
        )

    return report_per_table(RawTables(spark, data_dir), profile_offset_columns)


def _count_rule_violations(
    spark: SparkSession, data_dir: str, rules_by_table: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    counts_by_table = {
        name: count_rule_matches(read_table(spark, data_dir, name), rules)
        for name, rules in rules_by_table.items()
    }
    return union_with_source_name(counts_by_table, "table_name")


def history_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the history tables that violate each business plausibility rule."""
    return _count_rule_violations(spark, data_dir, HISTORY_RULES)


def application_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled applications with implausible age, employment, income or debt burden."""
    return count_rule_matches(
        read_table(spark, data_dir, "application_train"), APPLICATION_RULES
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows affected by each cleaning rule."""
    return _count_rule_violations(spark, data_dir, CLEANING_RULES).selectExpr(
        "check_name AS rule_name",
        "table_name",
        "match_count AS affected_rows",
        "total_rows",
        "match_pct AS affected_pct",
    )


def application_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distributions and low/high outliers of the main amounts, ages, ratios and external scores."""
    raw_columns = ["amt_income_total", "amt_credit", "amt_annuity", *EXTERNAL_SCORES]
    derived_columns = [
        "age_years",
        "employed_years",
        "credit_income_ratio",
        "annuity_income_ratio",
    ]
    applicants_df = labelled_applicants(RawTables(spark, data_dir))
    features_df = applicants_df.selectExpr(
        *raw_columns, *(f"app_{name} AS {name}" for name in derived_columns)
    )
    return (
        describe(count_column_values(features_df, features_df.columns))
        .filter("value_count > 0")
        .select(
            "feature",
            "value_count",
            "missing_count",
            "mean",
            "std",
            "skewness",
            "kurtosis",
            "min_value",
            *_TAIL_PERCENTILES,
            "max_value",
            "outliers_low",
            "outliers_high",
        )
    )


def _read_application_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("application_train", "application_test")
    ]


def numeric_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train-to-test population stability index (PSI) of numeric application columns."""
    return numeric_drift(
        *_read_application_tables(spark, data_dir),
        NUMERIC_DRIFT_COLUMNS,
        {"days_employed": MISSING_DATE_SENTINEL},
    )


def categorical_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train-to-test population stability index (PSI) of categorical application columns."""
    return categorical_drift(
        *_read_application_tables(spark, data_dir), CATEGORICAL_DRIFT_COLUMNS
    )


def property_missing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicant counts and default rates by population and number of missing property fields."""
    missing_df = all_applicants(RawTables(spark, data_dir)).selectExpr(
        "explode(array(IF(is_train = 1, 'train', 'test'), 'all')) AS population",
        "app_property_any_missing_flag AS any_missing_flag",
        "app_property_missing_count AS value",
        TARGET,
    )
    group_keys = ["population", "any_missing_flag"]
    events_expr = f"sum(IF(population = 'train', {TARGET}, NULL))"
    counts_df = with_cumulative_sums_small(
        aggregate(
            missing_df, [*group_keys, "value"], {"n": "count(*)", "events": events_expr}
        ),
        group_keys,
    )
    flag_stats_df = aggregate(
        counts_df,
        group_keys,
        {
            "flag_customers": "sum(n)",
            "flag_mean_missing": "sum(n * value) / sum(n)",
            "flag_median_missing": percentile_expr(50),
            "flag_default_pct": percent("sum(events)", "sum(n)"),
        },
    )
    return counts_df.join(broadcast(flag_stats_df), group_keys).selectExpr(
        "population",
        "value AS missing_count",
        "any_missing_flag",
        "n AS customers",
        f"{percent('n', 'sum(n) OVER (PARTITION BY population)')} AS pct_of_population",
        f"{percent('events', 'n')} AS default_pct",
        *flag_stats_df.columns[len(group_keys) :],
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and loans in each raw table and across all tables."""
    return approximate_cardinality(RawTables(spark, data_dir), ID_COLUMNS)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every amount column in the history tables."""
    percentiles = {name: PERCENTILES[name] for name in _TAIL_PERCENTILES}
    profiles = {
        name: approximate_percentiles(
            read_table(spark, data_dir, name), amount_columns, percentiles
        )
        for name in CUSTOMER_HISTORY_TABLES
        if (amount_columns := columns_with_prefix(name, "amt_"))
    }
    return union_with_source_name(profiles, "table_name")
