"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from riskloom.operators.association import compute_numeric_association
from riskloom.operators.distribution import count_column_values
from riskloom.plans.diagnostics.segments import credit_history_segments
from riskloom.plans.governance import tables as governance
from riskloom.plans.master.build import customer_master_build
from riskloom.plans.master.histories import bureau_balance_features
from riskloom.plans.quality.profiles import key_quality_profile
from tests.support import physical_plan


def scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(scans)))


def test_master_joins_add_no_shuffle_or_broadcast(spark, portfolio):
    plan = physical_plan(customer_master_build(spark, portfolio))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(sk_id_curr#\w+, \d+\)", plan))
        == 1 + 6
    )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_monthly_balances_are_aggregated_before_join(spark, portfolio):
    join_subplan = physical_plan(bureau_balance_features(spark, portfolio)).partition(
        "SortMergeJoin"
    )[2]
    assert "partial_count(months_balance" in join_subplan


def test_scans_prune_unused_columns(spark, portfolio):
    assert scanned_columns(
        physical_plan(credit_history_segments(spark, portfolio))
    ) == {
        "sk_id_curr",
        "credit_active",
        "credit_day_overdue",
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "amt_credit_sum_overdue",
        "name_contract_status",
    }


def test_score_windows_are_partitioned_by_value_range(spark, portfolio):
    plan = physical_plan(governance.roc_pr_curve_points(spark, portfolio))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    score_windows = [window for window in windows if re.search(r"\bvalue#", window)]
    assert score_windows and all("value_range" in window for window in score_windows)


def test_association_measures_share_one_sort(spark):
    df = spark.range(50).selectExpr("id / 7 AS x", "int(id % 2) AS target")
    plan = physical_plan(
        compute_numeric_association(count_column_values(df, ["x"], "target"))
    )
    assert len(re.findall(r"Sort \[feature#.*value_range#.*value#", plan)) == 1


def test_key_profile_scans_each_table_once(spark, portfolio):
    assert physical_plan(key_quality_profile(spark, portfolio)).count("FileScan") == 8
