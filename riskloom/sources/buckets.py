"""Parquet tables bucketed by a key, so that downstream aggregations and joins on that key avoid a shuffle.

Each bucket is read by a single task, so hot keys would cause skew. Rows with hot or null keys are stored in a separate
unbucketed (*pooled*) partition. Both partitions are under the table directory, so any Parquet reader sees all rows.
A marker file, written last, records the bucket layout, so no persistent metastore is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from riskloom.functions.expressions import literal, quote_identifier
from riskloom.operators.frames import aggregate
from riskloom.runtime import checkpoint
from riskloom.sources import files

BUCKET_MARKER = "_BUCKETS"
UNBUCKETED = "pooled"


class BucketedTableParts(NamedTuple):
    """A table's bucketed rows and its unbucketed (``pooled``) rows, if any, which have under ``2 * buckets`` keys."""

    bucketed: DataFrame
    pooled: DataFrame | None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark only supports bucketing through the catalog. Dropping an external table leaves its files in place.
    """
    name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _find_hot_keys(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Return the keys that would each fill more than half an average bucket, plus the null key if present."""
    threshold = max(df.count() / (2 * num_buckets), 1)
    key_counts = aggregate(
        df.select(col(key).alias("hot_key")), ["hot_key"], {"n": "count(*)"}
    )
    return checkpoint(
        key_counts.filter(f"hot_key IS NULL OR n > {threshold}").select("hot_key")
    )


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int, unique: bool = False
) -> None:
    """Overwrite ``path`` with a table bucketed by ``key``. Declaring the key ``unique`` skips hot key detection."""
    spark = df.sparkSession
    bucketed_df = df
    unbucketed_df = df.limit(0)
    has_hot_keys = False
    if not unique:
        hot_keys = _find_hot_keys(df, key, num_buckets)
        is_hot = df[key].eqNullSafe(hot_keys.hot_key)
        has_hot_keys = not hot_keys.isEmpty()
        bucketed_df, unbucketed_df = (
            df.join(broadcast(hot_keys), is_hot, how)
            for how in ("left_anti", "left_semi")
        )

    writer = (
        unbucketed_df.withColumn(UNBUCKETED, lit(1))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(UNBUCKETED).parquet(path)
    location = files.qualify_path(spark, f"{path}/{UNBUCKETED}=0")
    with _temp_table_name(spark) as table_name:
        writer = (
            bucketed_df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, format="parquet", path=location)
    layout = {
        "schema": df.schema.jsonValue(),
        "key": key,
        "buckets": num_buckets,
        "has_pooled": has_hot_keys,
    }
    files.write_text(spark, f"{path}/{BUCKET_MARKER}", json.dumps(layout))


def read_bucketed_parts(spark: SparkSession, path: str) -> BucketedTableParts | None:
    """Read a table's bucketed and unbucketed parts, or return None if the table is not bucketed."""
    if not files.exists(spark, f"{path}/{BUCKET_MARKER}"):
        return None
    layout = json.loads(files.read_text(spark, f"{path}/{BUCKET_MARKER}"))
    schema = StructType.fromJson(layout["schema"])
    key = quote_identifier(layout["key"])
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['buckets']} BUCKETS "
            f"LOCATION {literal(files.qualify_path(spark, f'{path}/{UNBUCKETED}=0'))}"
        )
        bucketed_df = spark.table(table_name)
    return BucketedTableParts(
        bucketed_df,
        (
            spark.read.schema(schema).parquet(f"{path}/{UNBUCKETED}=1")
            if layout["has_pooled"]
            else None
        ),
    )
