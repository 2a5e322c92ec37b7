"""Persist the master table so that downstream jobs and restarts do not need to read the raw tables.

A stored master is complete only if its directory contains a validation marker. The marker is written after the
rows have been read back and validated, and is deleted when they are overwritten. It records the master's
schema and the source data directory.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.expressions import literal
from riskloom.operators.frames import aggregate_records, with_columns, require_columns
from riskloom.operators.joins import GrainError
from riskloom.plans.master.audit import validate_master
from riskloom.plans.master.build import build_full_master, training_master
from riskloom.sources import files
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, TARGET
from riskloom.sources.tables import (
    MissingInputError,
    RawTables,
    Tables,
    require_stored_columns,
    table_path,
)

MASTER = "master"
TRAINING_MASTER = "training_master"
VALIDATION_MARKER = "_VALIDATED"


def master_exists(spark: SparkSession, base_dir: str, name: str = MASTER) -> bool:
    """Return whether ``base_dir`` contains a validated master table with the given name."""
    return files.exists(spark, f"{table_path(base_dir, name)}/{VALIDATION_MARKER}")


def _read_marker(spark: SparkSession, base_dir: str, name: str) -> dict:
    return json.loads(
        files.read_text(spark, f"{table_path(base_dir, name)}/{VALIDATION_MARKER}")
    )


def load_master(spark: SparkSession, base_dir: str, name: str = MASTER) -> DataFrame:
    """Load a stored master table, raising ``MissingInputError`` if it is missing or incomplete."""
    path = table_path(base_dir, name)
    if not master_exists(spark, base_dir, name):
        raise MissingInputError(
            f"there is no complete master at {path}; build it from the raw tables first"
        )
    schema = StructType.fromJson(_read_marker(spark, base_dir, name))
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def _write_and_validate(
    master_df: DataFrame,
    tables: Tables,
    writer: Reports,
    name: str,
    train_rows: int,
    test_rows: int,
) -> None:
    stored_df = writer.parquet(name, master_df, partition_by=["is_train"])
    checks_df = writer.keep(
        f"{name}_validation", validate_master(stored_df, train_rows, test_rows)
    )
    if failed_checks := [
        row.check_name for row in checks_df.filter("status = 'fail'").collect()
    ]:
        raise GrainError(f"the master fails its checks: {', '.join(failed_checks)}")
    source_dir = (
        files.qualify_path(writer.spark, tables.data_dir)
        if isinstance(tables, RawTables)
        else None
    )
    marker = json.dumps({**master_df.schema.jsonValue(), "source": source_dir})
    files.write_text(
        writer.spark, f"{table_path(writer.folder, name)}/{VALIDATION_MARKER}", marker
    )


def build_and_store_master(tables: Tables, writer: Reports) -> None:
    """Build, write and validate the master table of all applicants, partitioned by ``is_train``."""
    row_counts = (
        tables[name].count() for name in ("application_train", "application_test")
    )
    _write_and_validate(build_full_master(tables), tables, writer, MASTER, *row_counts)


def dataset_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the name, path, row count and column count of the stored master and its train and test partitions."""
    master_df = load_master(spark, base_dir)
    path = table_path(base_dir, MASTER)
    partitions = {
        MASTER: "",
        "labelled_applicants": "is_train=1",
        "new_applicants": "is_train=0",
    }
    records = (
        {
            "name": literal(name),
            "path": literal(f"{path}/{partition}"),
            "row_count": f"count_if({partition or 'TRUE'})",
            "column_count": literal(len(master_df.columns)),
        }
        for name, partition in partitions.items()
    )
    return aggregate_records(master_df, [], records)


def filter_labelled(master_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null target, raising if the key or target column is missing."""
    require_columns(master_df, [CUSTOMER_KEY, TARGET], "the master")
    return with_columns(
        master_df.filter(f"{TARGET} IS NOT NULL"), {TARGET: f"int({TARGET})"}
    )


def load_or_build_training_master(data_dir: str, writer: Reports) -> DataFrame:
    """Load the labelled rows of the master in the output directory, building and storing it first if needed.

    A master built from another source is reused only if ``data_dir`` has no ``application_train``, e.g. on a restart.
    """
    spark, output_dir = writer.spark, writer.folder
    reusable_masters = [
        name
        for name in (MASTER, TRAINING_MASTER)
        if master_exists(spark, output_dir, name)
    ]
    if files.exists(spark, table_path(data_dir, "application_train")):
        source_dir = files.qualify_path(spark, data_dir)
        reusable_masters = [
            name
            for name in reusable_masters
            if _read_marker(spark, output_dir, name).get("source") == source_dir
        ]
    if not reusable_masters:
        require_stored_columns(
            spark, data_dir, "application_train", [CUSTOMER_KEY, TARGET]
        )
        tables = RawTables(spark, data_dir)
        _write_and_validate(
            training_master(tables),
            tables,
            writer,
            TRAINING_MASTER,
            tables["application_train"].count(),
            0,
        )
    return filter_labelled(
        load_master(
            spark, output_dir, next(iter(reusable_masters), TRAINING_MASTER)
        ).filter("is_train = 1")
    )
