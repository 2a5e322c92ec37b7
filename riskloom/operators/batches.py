"""Dense linear algebra on Arrow batches, for sums that would otherwise need thousands of SQL aggregates."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

import riskloom

# Pickle task functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(riskloom)

BLOCK_ROWS = 2048
# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64
# Partial sums whose combined size exceeds this limit are merged on the executors before being collected.
MAX_COLLECT_BYTES = 2 * 1024 * 1024


def as_matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """Convert a fixed-length array column or an :func:`as_bytes` column to a matrix. Null elements become NaN."""
    values = batch.column(column)
    if not (pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type)):
        return (
            values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, width)
        )
    if not batch.num_rows * width:
        return np.empty((batch.num_rows, width))
    rows = values.cast(pa.binary(8 * width))
    return np.frombuffer(
        rows.buffers()[1], float, len(rows) * width, 8 * width * rows.offset
    ).reshape(-1, width)


def as_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to bytes, which Spark transfers in one copy rather than element by element."""
    offsets = pa.array(np.arange(len(matrix) + 1) * 8 * matrix.shape[1], pa.int32())
    data_buffer = pa.py_buffer(np.asarray(matrix, float).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, offsets.buffers()[1], data_buffer]
    )


def get_parent_row_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of a flattened array column."""
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into chunks of at least ``chunk_rows`` rows. The last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= chunk_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _sum_per_partition(
    df: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for block in _slice_batches(batches):
            sums = vector_fn(block) if sums is None else sums + vector_fn(block)
        if sums is not None:
            yield pa.record_batch({"sums": [sums.tobytes()]})

    return df.mapInArrow(sum_partition, "sums binary")


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    num_partitions: int | None = None,
) -> list[np.ndarray]:
    """Apply ``batch_fn`` to every batch of a DataFrame and sum the fixed-shape arrays it returns.

    Each partition produces one partial sum, and these are merged by tree aggregation. Unless the DataFrame is
    checkpointed, pass an estimate as ``num_partitions``: getting the count from Spark would trigger its shuffles.
    """
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(df.schema))
    shapes = [np.shape(part) for part in batch_fn(empty_batch)]
    end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])

    def compute_flat_vector(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.ravel(part) for part in batch_fn(batch)], dtype=float)

    def merge_partials(partials: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(partial) for partial in partials), np.zeros(end_offsets[-1])
        )

    partials_df, num_partials = (
        _sum_per_partition(df, compute_flat_vector),
        num_partitions or df.rdd.getNumPartitions(),
    )
    while num_partials > FAN_IN or (
        num_partials > 1 and 8 * num_partials * end_offsets[-1] > MAX_COLLECT_BYTES
    ):
        num_partials = math.ceil(num_partials / FAN_IN)
        # Merge in partition order to keep floating-point rounding deterministic across runs.
        indexed_df = partials_df.withColumn("part", spark_partition_id())
        sorted_df = indexed_df.repartitionById(
            num_partials, col("part") % num_partials
        ).sortWithinPartitions("part")
        partials_df = _sum_per_partition(
            sorted_df, lambda batch: merge_partials(batch[0].to_pylist())
        )
    sums = merge_partials(row.sums for row in partials_df.collect())
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(sums, end_offsets[:-1]), shapes, strict=True)
    ]


def map_batches(
    df: DataFrame,
    keep: Sequence[str],
    name: str,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    packed: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns plus a column ``name`` holding each row of the matrix returned by ``batch_fn``.

    The new column is an array or, if ``packed`` is set, binary data that :func:`as_matrix` can read.
    """
    keep = list(keep)
    data_type, to_arrow = (
        (BinaryType(), as_bytes)
        if packed
        else (ArrayType(DoubleType()), _to_list_array)
    )
    schema = StructType(
        [*(df.schema[column] for column in keep), StructField(name, data_type)]
    )

    def append_result_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _slice_batches(batches):
            columns = [block.column(column) for column in keep]
            yield pa.record_batch(
                [*columns, to_arrow(batch_fn(block))], names=[*keep, name]
            )

    return df.mapInArrow(append_result_column, schema)
