"""Spark runtime utilities for checkpointing, scratch storage, bounded collects and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT_BYTES = 8000

_SCRATCH_NAME = f"riskloom-{uuid.uuid4().hex}"
# Paths this process created outside its scratch directory: checkpoints and a local session's temporary directory.
_own_folders: list[str] = []
# Storage path of each DataFrame returned by checkpoint() or store() in this process.
_storage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Per-session count of active compiled_methods() contexts that rely on the method limit override.
_method_limit_ref_counts: Counter[SparkSession] = Counter()
_method_limit_lock = threading.Lock()

Name = TypeVar("Name")
Result = TypeVar("Result")


class TooManyRowsError(RuntimeError):
    """Raised when a table that must fit in one process, such as a model's terms, exceeds its row limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = configured_dir or tempfile.mkdtemp(prefix="riskloom-")
        sc.setCheckpointDir(checkpoint_dir)
        if not configured_dir:
            _own_folders.append(checkpoint_dir)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory, under the shared directory."""
    return f"{get_shared_dir(spark)}/{_SCRATCH_NAME}/{label}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory and checkpoints. DataFrames backed by them become unreadable."""
    files.delete_recursive(spark, f"{get_shared_dir(spark)}/{_SCRATCH_NAME}")
    while _own_folders:
        files.delete_recursive(spark, _own_folders.pop())


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    This does not affect results. A limit already configured on the session is left unchanged.
    """
    with _method_limit_lock:
        manages_limit = (
            spark in _method_limit_ref_counts
            or spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
        )
        if manages_limit:
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, str(JIT_METHOD_LIMIT_BYTES))
            _method_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _method_limit_lock:
                _method_limit_ref_counts[spark] -= 1
                if not _method_limit_ref_counts[spark]:
                    del _method_limit_ref_counts[spark]
                    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    with compiled_methods(df.sparkSession):
        checkpointed_df = df.checkpoint()
    _storage_paths[checkpointed_df] = (
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    _own_folders.append(_storage_paths[checkpointed_df])
    return checkpointed_df


def repartition_and_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for CPU-heavy work, repartitioning if Spark's size-based partitions leave too many cores idle."""
    checkpointed_df = checkpoint(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df
        if 2 * checkpointed_df.rdd.getNumPartitions() > parallelism
        else checkpoint(checkpointed_df.repartition(parallelism))
    )


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet, which is smaller and faster to scan than :func:`checkpoint` for long tables."""
    path = new_scratch_path(df.sparkSession, "table")
    with compiled_methods(df.sparkSession):
        df.write.parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _storage_paths[stored_df] = path
    return stored_df


def release(df: DataFrame) -> None:
    """Delete the files of a :func:`checkpoint` or :func:`store` result, making it unreadable; ignore other DataFrames."""
    if path := _storage_paths.pop(df, None):
        files.delete_recursive(df.sparkSession, path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for shuffles and for splitting skewed groups."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        2,
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"more than {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or fitted parameters, using Arrow to avoid launching Spark tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_as_completed(
    spark: SparkSession,
    actions: Mapping[Name, Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> Iterator[tuple[Name, Result]]:
    """Run independent Spark actions concurrently and yield ``(name, result)`` pairs as they complete."""
    pool = ThreadPoolExecutor(at_once)
    try:
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(action)): name
            for name, action in actions.items()
        }
        for future in as_completed(future_to_name):
            yield future_to_name[future], future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Name, Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently and return the results in input order. The first failure is raised."""
    with compiled_methods(spark):
        results = dict(run_as_completed(spark, actions, at_once))
    return {name: results[name] for name in actions}


def memoize_action(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action across threads: the first caller runs it, and the others block until its result is cached."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
