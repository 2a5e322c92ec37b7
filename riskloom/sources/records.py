"""Parse CSV files with headers into records and fields, in parallel across file splits even with multiline values.

Spark's built-in reader needs one task per file for multiline values, since a split cannot tell whether it starts
inside quotes. This module determines that in a first scan. Each line, and therefore each split, either preserves the
quote state, toggles it or resets it to a fixed value. A running count over a file's splits then gives the state at
every split boundary. In the second scan each task assembles its own lines into records, and only the fragments of
records that cross a boundary are shuffled.

Most sources have one record per line. Once a scan confirms that, their lines are used directly as records.
"""

from __future__ import annotations

import csv
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

import riskloom
from riskloom.functions.expressions import literal
from riskloom.operators.frames import MissingColumnError, aggregate, with_columns
from riskloom.runtime import collect_bounded

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(riskloom)

# Quote state changes are serialized with every task. There is at most one per split.
MAX_STATE_CHANGES = 4_000_000

# Matches a field and its comma right after the previous match. Possessive quantifiers keep matching linear-time.
NEXT_FIELD_PATTERN = literal(r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),')
UNQUOTE_FIELD_EXPR = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
# Only a quote at the start of a field opens a quoted value, so a stray quote (5" nail) does not affect the state.
_OPEN_QUOTE_PATTERN = literal(
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
# The comparison short-circuits the regex for nearly all lines.
_NOT_BLANK = r"line >= '!' OR line RLIKE '[^\\t\\n\\f\\r ]'"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FRAGMENT_SCHEMA = "file long, split long, is_header boolean, is_continued boolean, is_closed boolean, text string"

QuoteStateChanges = Mapping[int, Sequence[int]]


class CsvRecords(NamedTuple):
    """A CSV source's header names, and each record's ``text`` with the array of its unquoted ``fields``."""

    header: list[str]
    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The ``fields`` of every record."""
        return self.parsed.select("fields")


def _read_lines(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Read and decode each ``line``, along with a hash of its ``file`` path and the offset of its ``split``."""
    reader = spark.read.option("lineSep", "\n")
    charset = charset.upper()
    if charset in ("UTF-16", "UTF-32"):
        bom = reader.text(path).selectExpr("hex(substr(binary(value), 1, 2))").first()
        charset += "LE" if bom == ("FFFE",) else "BE"
    line_expr = (
        "validate_utf8(value)"
        if charset == "UTF-8"
        else f"decode(binary(value), {literal(charset)})"
    )
    split_key_exprs = (
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
    )
    return (
        reader.option("encoding", charset)
        .text(path)
        .selectExpr(*split_key_exprs, f"{line_expr} AS line")
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside them (``opens``) or inside them (``stays``)."""
    return lines.selectExpr(
        "*",
        f"""contains(line, '"') AND line RLIKE {_OPEN_QUOTE_PATTERN} AS opens""",
        f"""NOT contains(line, '"') OR concat('"', line) RLIKE {_OPEN_QUOTE_PATTERN} AS stays""",
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Iterator[pa.RecordBatch]]]:
    """Yield the file hash, offset and line batches of each split that a task reads."""

    def slice_batches() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            split_keys = np.array(
                [batch.column(name).to_numpy() for name in ("file", "split")]
            )
            starts = np.flatnonzero(np.diff(split_keys, prepend=-1).any(axis=0))
            for start, stop in pairwise([*starts, len(batch)]):
                yield tuple(split_keys[:, start].tolist()), batch.slice(
                    start, stop - start
                )

    for (file, split), group in groupby(slice_batches(), itemgetter(0)):
        yield file, split, map(itemgetter(1), group)


def _compute_quote_states(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line in a batch ends inside quotes, given the initial quote state."""
    opens, stays = (
        batch.column(name).to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    flips = np.cumsum(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(batch)), -1)
    )
    return (
        np.where(
            last_reset < 0,
            starts_in_quotes + flips,
            opens[last_reset] + flips - flips[last_reset],
        )
        % 2
        == 1
    )


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file, split, split_batches in _group_by_split(batches):
        opens, stays = False, True
        for batch in split_batches:
            opens, stays = (
                bool(_compute_quote_states(batch, in_quotes)[-1])
                for in_quotes in (opens, stays)
            )
        yield pa.record_batch(
            {"file": [file], "split": [split], "opens": [opens], "stays": [stays]}
        )


def _find_quote_state_changes(lines: DataFrame) -> QuoteStateChanges:
    """Return, per file, the sorted offsets of the splits whose start and end quote states differ."""
    quoted_lines = lines.filter("""contains(line, '"')""").drop("line")
    window = "OVER (PARTITION BY file ORDER BY split)"
    splits = quoted_lines.mapInArrow(
        _compute_split_transitions,
        "file long, split long, opens boolean, stays boolean",
    )
    splits = with_columns(splits, {"flips": f"count_if(opens AND NOT stays) {window}"})
    parity_offset = (
        f"coalesce(last(IF(opens = stays, int(opens) + flips, NULL), true) {window}, 0)"
    )
    splits = with_columns(splits, {"inside": f"({parity_offset} + flips) % 2"})
    changed_splits = with_columns(
        splits, {"before": f"lag(inside, 1, 0) {window}"}
    ).filter("inside <> before")
    state_changes = defaultdict(list)
    for file, split in sorted(
        collect_bounded(
            changed_splits.select("file", "split"), MAX_STATE_CHANGES, "cut records"
        )
    ):
        state_changes[file].append(split)
    return dict(state_changes)


def _extract_fragments(lines: DataFrame, state_changes: QuoteStateChanges) -> DataFrame:
    """Return the non-blank records of each split. The first and last may be fragments that cross a split boundary."""

    def assemble_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_fragment_batch(texts: pa.Array, is_closed: bool) -> pa.RecordBatch:
            is_first = np.arange(len(texts)) + num_emitted == 0
            flags = {
                "is_header": is_first & (split == 0),
                "is_continued": is_first & starts_in_quotes,
            }
            split_keys = {
                "file": np.full(len(texts), file),
                "split": np.full(len(texts), split),
            }
            return pa.record_batch(
                {
                    **split_keys,
                    **flags,
                    "is_closed": np.full(len(texts), is_closed),
                    "text": texts,
                }
            )

        def join_buffered_lines(offsets: Sequence[int]) -> pa.Array:
            return pc.binary_join(
                pa.ListArray.from_arrays(np.array(offsets, np.int32), buffer), "\n"
            )

        for file, split, split_batches in _group_by_split(batches):
            starts_in_quotes = in_quotes = (
                bisect_left(state_changes.get(file, ()), split) % 2 == 1
            )
            buffer, num_emitted = pa.array([], pa.string()), 0
            for batch in split_batches:
                states = _compute_quote_states(batch, in_quotes)
                offsets = np.append(0, len(buffer) + 1 + np.flatnonzero(~states))
                buffer = pa.concat_arrays(
                    [buffer, batch.column("line").cast(pa.string())]
                )
                texts = join_buffered_lines(offsets)
                texts = texts.filter(pc.match_substring_regex(texts, r"\S"))
                yield build_fragment_batch(texts, True)
                buffer, in_quotes, num_emitted = (
                    buffer[offsets[-1] :],
                    states[-1],
                    num_emitted + len(texts),
                )
            if len(buffer):
                yield build_fragment_batch(join_buffered_lines([0, len(buffer)]), False)

    return lines.mapInArrow(assemble_fragments, _FRAGMENT_SCHEMA)


def _merge_boundary_fragments(
    lines: DataFrame, state_changes: QuoteStateChanges
) -> DataFrame:
    """Reassemble the records that cross split boundaries. Each split contributes at most two fragments."""
    fragments = _extract_fragments(
        lines.filter(col("file").isin(list(state_changes))), state_changes
    ).filter("is_continued OR NOT is_closed")
    record_id_expr = "count_if(NOT is_continued) OVER (PARTITION BY file ORDER BY split, is_continued DESC)"
    text_expr = r"array_join(sort_array(collect_list(struct(split, text))).text, '\n')"
    aggs = {"is_header": "max(is_header)", "text": text_expr}
    return aggregate(
        with_columns(fragments, {"record": record_id_expr}), ["file", "record"], aggs
    ).select(*aggs)


def _read_header_line(lines: DataFrame) -> str | None:
    """Return the first non-blank line of one file if it is a complete header, otherwise None.

    Headers nearly always fit on one line, and reading a line is much cheaper than assembling a record.
    """
    first_row = lines.filter(r"split = 0 AND line RLIKE '\\S'").first()
    return first_row.line if first_row and not first_row.opens else None


def _is_single_line_csv(lines: DataFrame, header: str) -> bool:
    """Return whether no record spans lines and every file has this exact header at its start and nowhere else."""
    line_order = expr("IF(split = 0, monotonically_increasing_id(), NULL) AS place")
    flagged_df = lines.filter(_NOT_BLANK).select(
        "file", "opens", (col("line") == header).alias("is_header"), line_order
    )
    is_single_line = "NOT max(opens) AND count_if(is_header) = 1 AND coalesce(min_by(is_header, place), false)"
    return (
        aggregate(flagged_df, ["file"], {"is_plain": is_single_line})
        .filter("NOT is_plain")
        .isEmpty()
    )


def _assemble_multiline_records(
    lines: DataFrame, state_changes: QuoteStateChanges
) -> DataFrame:
    records = (
        _extract_fragments(lines, state_changes)
        .filter("is_closed AND NOT is_continued")
        .select("is_header", "text")
    )
    return (
        records.union(_merge_boundary_fragments(lines, state_changes))
        if state_changes
        else records
    )


def _fields(records: DataFrame, path: str, header: str, num_fields: int) -> DataFrame:
    def build_error_expr(reason: str) -> str:
        return f"raise_error(concat({literal(f'{path} has {reason}: ')}, left(text, 1000)))"

    def normalize_header(header_expr: str) -> str:
        return f"""lower(translate({header_expr}, {literal(f'"{chr(13)}{_BYTE_ORDER_MARK}')}, ''))"""

    header_check = f"IF({normalize_header('text')} = {normalize_header(literal(header))}, false, {build_error_expr('files with different headers')})"
    has_quotes = """contains(text, '"')"""
    raw_expr = f"IF({has_quotes}, regexp_extract_all(concat(text, ','), {NEXT_FIELD_PATTERN}, 1), split(text, ','))"
    fields_expr = f"""CASE
        WHEN size(raw) <> {num_fields} THEN {build_error_expr("a malformed record")}
        WHEN NOT {has_quotes} THEN raw
        WHEN array_join(raw, ',') <> text THEN {build_error_expr("a malformed record")}
        ELSE transform(raw, field -> {UNQUOTE_FIELD_EXPR})
    END"""
    return (
        records.filter(f"CASE WHEN is_header THEN {header_check} ELSE true END")
        .selectExpr(
            r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
        )
        .selectExpr("text", f"{raw_expr} AS raw")
        .selectExpr("text", f"{fields_expr} AS fields")
    )


def read_records(
    spark: SparkSession, path: str, charset: str = "UTF-8", single_line: bool = False
) -> CsvRecords:
    """Read the header and records of a CSV file or a directory of CSV files, plain or gzip-compressed.

    A record ends at a line feed outside quotes. A carriage return directly before it is part of the line ending; any
    other is data. Blank lines are skipped. The read fails on an unclosed quote, a wrong field count, undecodable bytes
    or headers that differ between files. These rules apply regardless of how the files are split.

    Set ``single_line`` to skip the first scan when no record spans lines. Gzip files are not splittable.
    """
    lines = _read_lines(spark, str(path), charset)
    lines = (
        with_columns(lines, {"opens": "false", "stays": "false"})
        if single_line
        else _with_quote_transitions(lines)
    )
    header = _read_header_line(lines)
    if header is not None and not single_line and _is_single_line_csv(lines, header):
        records = lines.filter(_NOT_BLANK).filter(col("line") != header)
        records = records.selectExpr("false AS is_header", "line AS text")
    else:
        records = _assemble_multiline_records(
            lines, {} if single_line else _find_quote_state_changes(lines)
        )

    if (
        header := header
        or records.filter("is_header").selectExpr("min(text)").first()[0]
    ) is None:
        raise MissingColumnError(f"{path} has no header")
    [column_names] = csv.reader([header.removeprefix(_BYTE_ORDER_MARK)])
    return CsvRecords(column_names, _fields(records, path, header, len(column_names)))
