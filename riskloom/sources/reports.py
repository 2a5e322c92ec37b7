"""Write job outputs: CSV reports, Parquet datasets and JSON summaries."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import (
    checkpoint,
    compiled_methods,
    run_concurrently,
    new_scratch_path,
)
from riskloom.sources import files

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim surrounding whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spreadsheet applications need a byte order mark (BOM) to detect UTF-8.
BYTE_ORDER_MARK_KEY = "spark.riskloom.csvByteOrderMark"

logger = logging.getLogger(__name__)


class Reports:
    """Writes named outputs under one directory. Reusing a name overwrites only that output.

    ``byte_order_mark`` controls whether CSV files start with a BOM, and defaults to the session config.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        byte_order_mark: bool | None = None,
    ):
        self.spark = spark
        self.byte_order_mark = byte_order_mark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, "reports")
        )
        self.written: dict[str, str] = {}

    def _register(self, name: str, extension: str) -> str:
        path = self.written[name] = f"{self.folder}/{name}.{extension}"
        logger.info("writing %s", path)
        return path

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV with a header line, even if it has no rows."""
        session_bom = (
            self.spark.conf.get(BYTE_ORDER_MARK_KEY, "false").lower() == "true"
        )
        if session_bom if self.byte_order_mark is None else self.byte_order_mark:
            df = df.toDF("\N{BYTE ORDER MARK}" + df.columns[0], *df.columns[1:])
        df.write.mode("overwrite").options(**CSV_DIALECT).csv(
            self._register(name, "csv")
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint a report, write it as CSV and return it for reuse without recomputation."""
        checkpointed_df = checkpoint(df)
        self.csv(name, checkpointed_df)
        return checkpointed_df

    def keep_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build, checkpoint and write independent reports concurrently, and return them by name."""

        def build_report(name: str) -> DataFrame:
            return self.keep(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_report, name) for name in builders}
        )

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet dataset and return a DataFrame that reads it back."""
        path = self._register(name, "parquet")
        with compiled_methods(self.spark):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def summary(self, name: str, metadata: Mapping[str, object]) -> None:
        """Write the run metadata and the paths of all outputs so far to a single JSON file."""
        content = json.dumps(
            {**metadata, "paths": dict(sorted(self.written.items()))}, indent=2
        )
        files.write_text(self.spark, self._register(name, "json"), content + "\n")
