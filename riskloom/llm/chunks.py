"""Vectorized text processing on executors, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import riskloom

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(riskloom)

DOC_KEY_FIELD = "doc_key struct<doc_id: bigint, digest: bigint>"
CHUNK_BYTES = 256 * 1024
# Per-row overhead added to the text size, which caps the number of short texts in a chunk.
_ROW_BYTES = 256


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``CHUNK_BYTES`` of ``text``, not counting each chunk's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column. It must return columns in ``ddl`` order."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(list(func(chunk)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def encoded(batch: pa.RecordBatch | pa.Table, column: str = "text") -> list[bytes]:
    """Return a text column as UTF-8 bytes. On bytes, ``split`` and ``lower`` only handle ASCII whitespace and A-Z."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def iter_field_lists(list_array: pa.ListArray, field: str) -> Iterator[list]:
    """Extract a field from an array-of-structs column, yielding one list per row."""
    values = list_array.flatten().field(field).to_numpy()
    sizes = list_array.value_lengths().fill_null(0).to_numpy()
    return (
        values[stop - size : stop].tolist()
        for stop, size in zip(np.cumsum(sizes), sizes, strict=True)
    )


def to_padded_matrix(
    arrays: pa.ChunkedArray, width: int, fill_value: int
) -> np.ndarray:
    """Convert a column of integer arrays to a matrix, right-padding short rows with ``fill_value``."""
    matrix = np.full((len(arrays), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(arrays).to_numpy()[:, None]] = (
        pc.list_flatten(arrays).to_numpy()
    )
    return matrix


def to_code_point_matrix(texts: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length strings to a matrix of Unicode code points."""
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4").reshape(
        len(texts), -1
    )


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in input order, and the word count of each text."""
    padding = b" " * 7
    data = b" ".join([padding, *texts, padding])
    byte_values = np.frombuffer(data, np.uint8)
    is_space = (byte_values == 32) | (byte_values - 9 < 5)
    starts, stops = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    word_counts = np.diff(
        np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in (padding, *texts)])
        )
    )

    # Length plus the first and last 8 bytes identify words of up to 16 bytes. Hash the rare longer ones individually.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = (stops - starts).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = combined(
        combined(lengths, blocks[starts] << excess_bits),
        blocks[stops - 8] >> excess_bits,
    )
    long_idx = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_idx].tolist(), stops[long_idx].tolist(), strict=True)
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:stop]) for start, stop in spans), np.uint64
    )
    return hashes, word_counts


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes, using the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by merging pairs of smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values
