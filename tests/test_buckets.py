"""Tests that bucketing by customer produces the same customer master without shuffling the bucketed data."""

import re

import pandas as pd
import pytest

from riskloom import cli
from riskloom.plans.master.build import customer_master_build
from riskloom.plans.master.layout import bucket_tables
from riskloom.sources.tables import RawTables
from tests.support import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def bucketed(spark, portfolio, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bucketed"))
    arguments = ["bucket", "--data", portfolio, "--output", folder, "--buckets", "8"]
    bucket_tables(spark, portfolio, folder, 2)
    return folder, cli.run_command(spark, cli.build_parser().parse_args(arguments))


def test_bucketing_preserves_customer_master_and_source_rows(
    spark, bucketed, portfolio, defined
):
    folder, master = bucketed
    assert_same_rows(master, defined("customer_master"), ["sk_id_curr"])
    for name in ("application_test", "bureau_balance", "installments_payments"):
        raw_df, bucketed_df = (
            RawTables(spark, data_dir)[name] for data_dir in (portfolio, folder)
        )
        assert bucketed_df.columns == raw_df.columns
        assert sorted(map(repr, bucketed_df.collect())) == sorted(
            map(repr, raw_df.collect())
        )


def test_only_unbucketed_history_rows_require_an_exchange(spark, bucketed):
    lines = physical_plan(
        customer_master_build(spark.newSession(), bucketed[0])
    ).splitlines()
    depths = [re.search(r"\w", line).start() for line in lines]
    scan_ancestors = {True: [], False: []}
    for i, line in enumerate(lines):
        if "FileScan" in line and "amt_income_total" not in line:
            ancestors = (
                lines[j] for j in range(i) if depths[j] < min(depths[j + 1 : i + 1])
            )
            scan_ancestors["Bucketed: true" in line].append(" ".join(ancestors))
    assert len(scan_ancestors[True]) == 6 and not any(
        "Exchange" in operators for operators in scan_ancestors[True]
    )
    assert len(scan_ancestors[False]) == 6 and all(
        "BroadcastExchange" in operators for operators in scan_ancestors[False]
    )


def test_skewed_customer_is_excluded_from_buckets(bucketed, portfolio):
    customer_ids = pd.read_parquet(
        f"{portfolio}/installments_payments.parquet"
    ).sk_id_curr
    bucketed_ids = pd.read_parquet(
        f"{bucketed[0]}/installments_payments.parquet/pooled=0"
    ).sk_id_curr
    assert (
        set(customer_ids.dropna()) - set(bucketed_ids) == {customer_ids.mode()[0]}
        and bucketed_ids.notna().all()
    )


def test_bucketing_refuses_to_overwrite_raw_tables(spark, portfolio):
    with pytest.raises(ValueError, match="folder of their own"):
        bucket_tables(spark, portfolio, f"{portfolio}/", 4)
