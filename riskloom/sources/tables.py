"""Read typed Parquet tables from a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import non_finite_to_null, require_columns
from riskloom.sources import files
from riskloom.sources.buckets import UNBUCKETED, BucketedTableParts, read_bucketed_parts
from riskloom.sources.schemas import RAW_TABLES, SCHEMAS, to_ddl

Tables = Mapping[str, DataFrame]


class MissingInputError(FileNotFoundError):
    """Raised when a required table or source file is missing."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def find_missing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES
) -> list[str]:
    """Return the names of the given tables that are missing from the data directory."""
    return [
        name for name in names if not files.exists(spark, table_path(data_dir, name))
    ]


def require_stored_columns(
    spark: SparkSession, data_dir: str, name: str, columns: Iterable[str]
) -> None:
    """Raise if the table's files lack any of the columns, which a declared schema would silently read as null."""
    require_columns(spark.read.parquet(table_path(data_dir, name)), columns, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, converting NaN and infinities to null."""
    df = spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))
    return non_finite_to_null(df.drop(UNBUCKETED))


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the named table's schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return non_finite_to_null(reader.parquet(input_dir))


class RawTables(Mapping[str, DataFrame]):
    """The eight raw tables in a data directory. Tables are loaded lazily, so unused ones need not exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def parts(self, name: str) -> BucketedTableParts | None:
        """Return the parts of a table bucketed by customer, or None if the table is not bucketed."""
        parts = read_bucketed_parts(self._spark, table_path(self.data_dir, name))
        return parts and BucketedTableParts(
            *(part and non_finite_to_null(part) for part in parts)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if (parts := self.parts(name)) and parts.pooled is None:
                self._opened[name] = parts.bucketed.select(*SCHEMAS[name])
            else:
                self._opened[name] = read_table(self._spark, self.data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)
