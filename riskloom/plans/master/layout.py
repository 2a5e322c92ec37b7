"""Bucket the raw tables by customer once, so later master table builds avoid shuffling the history tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.joins import join_lookup
from riskloom.plans.master.build import build_full_master
from riskloom.runtime import run_concurrently, get_shuffle_partitions, store
from riskloom.sources import files
from riskloom.sources.buckets import read_bucketed_parts, write_bucketed
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, BUREAU_LOAN_KEY
from riskloom.sources.tables import RawTables, table_path

BUCKETED_MASTER = "bucketed_master"


def bucket_tables(
    spark: SparkSession, data_dir: str, bucketed_dir: str, buckets: int
) -> None:
    """Copy the raw tables to ``bucketed_dir``, bucketed by customer. Any job can use it as its ``data_dir``.

    The customer key is added to ``bureau_balance`` before writing, so later builds also skip its join to ``bureau``.
    """
    if files.qualify_path(spark, bucketed_dir) == files.qualify_path(spark, data_dir):
        raise ValueError("the bucketed tables need a folder of their own")
    tables = RawTables(spark, data_dir)

    def write_table(name: str) -> None:
        df = tables[name]
        if CUSTOMER_KEY not in df.columns:
            df = store(
                join_lookup(
                    df,
                    tables["bureau"].select(BUREAU_LOAN_KEY, CUSTOMER_KEY),
                    [BUREAU_LOAN_KEY],
                )
            )
        write_bucketed(
            df,
            table_path(bucketed_dir, name),
            CUSTOMER_KEY,
            buckets,
            unique=name.startswith("application_"),
        )

    run_concurrently(spark, {name: partial(write_table, name) for name in tables})


def bucketed_master_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the raw tables by customer, then build the master table from them and write it with the same bucketing.

    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    bucketed_dir = Reports(spark, output_dir).folder
    buckets = buckets or get_shuffle_partitions(spark)
    bucket_tables(spark, data_dir, bucketed_dir, buckets)
    master_path = table_path(bucketed_dir, BUCKETED_MASTER)
    write_bucketed(
        build_full_master(RawTables(spark, bucketed_dir)),
        master_path,
        CUSTOMER_KEY,
        buckets,
        unique=True,
    )
    return read_bucketed_parts(spark, master_path).bucketed
