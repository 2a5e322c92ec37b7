"""Ingest CSV sources that have no declared schema.

Types follow a promotion order in which each type can hold all values of the narrower ones. A column's type is the
widest that any of its values requires, so results merge with ``max``: each task infers types for its own rows,
regardless of row order or file boundaries. Spark's built-in inference would also misread plain text as dates, booleans
or numbers (such as '1d').
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.expressions import literal, quote_identifier
from riskloom.functions.numbers import parse_double
from riskloom.operators.frames import aggregate, posexplode_array, report_per_table
from riskloom.operators.profiling import content_profile
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.records import CsvRecords, read_records
from riskloom.sources.reports import Reports
from riskloom.sources.tables import MissingInputError

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
TYPE_PROMOTION_ORDER = ("bigint", "double", "string")
# Type assigned to columns with no non-null values.
FALLBACK_TYPE = "double"

_INTEGER_PATTERN = literal(r"\A *+[+-]?[0-9]++ *+\z")
# One regex per type, matching common formats guaranteed to fit it. Columns with no type yet match only empty fields.
_FAST_PATH_PATTERNS = (
    r"(?:-?[0-9]{1,18}+)?+",
    r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?+(?:[eE]-?[0-9]{1,2}+)?+)?+",
    r'(?>"(?:[^"]++|"")*+"|[^",]*+)',
)
# Number of records sampled for the initial type estimate. The sample does not affect the final result.
_SAMPLE_RECORDS = 1000
# A record regex with more fields than this could overflow the stack.
_MAX_PATTERN_FIELDS = 500
_CSV_NAME_PATTERN = re.compile(r"([^/._][^/]*)\.csv(?:\.gz)?")


def _has_value(field: str) -> str:
    return f"{field} NOT IN ({', '.join(map(literal, NULL_TOKENS))})"


def _infer_type_ranks(df: DataFrame) -> dict[int, int]:
    rank_expr = f"""CASE
        WHEN value RLIKE {_INTEGER_PATTERN} AND try_cast(value AS bigint) IS NOT NULL THEN 0
        WHEN {parse_double("value")} IS NOT NULL THEN 1
        ELSE 2
    END"""
    values_df = posexplode_array(df, "fields").filter(_has_value("value"))
    return dict(
        aggregate(values_df, ["position"], {"rung": f"max({rank_expr})"}).collect()
    )


def find_nonconforming_records(
    records: CsvRecords, ranks: Mapping[int, int]
) -> DataFrame:
    """Return ``fields`` for records the fast-path regex cannot confirm as well formed and fitting the given types."""
    if len(records.header) > _MAX_PATTERN_FIELDS:
        return records.rows
    record_pattern = ",".join(
        _FAST_PATH_PATTERNS[ranks[i]] if i in ranks else ""
        for i in range(len(records.header))
    )
    return records.parsed.filter(~col("text").rlike(rf"\A{record_pattern}\z")).select(
        "fields"
    )


def infer_types(records: CsvRecords) -> list[str]:
    """Infer the narrowest type that fits all values of each column.

    Every record is checked, but after the initial sample only records that may require type promotion are split into
    fields.
    """
    ranks = _infer_type_ranks(records.rows.limit(_SAMPLE_RECORDS))
    for i, rank in _infer_type_ranks(
        find_nonconforming_records(records, ranks)
    ).items():
        ranks[i] = max(rank, ranks.get(i, 0))
    return [
        TYPE_PROMOTION_ORDER[ranks[i]] if i in ranks else FALLBACK_TYPE
        for i in range(len(records.header))
    ]


def column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, suffixing empty names and case-insensitive duplicates with their position."""
    names: dict[str, str] = {}
    for position, name in enumerate(header, 1):
        while not name or name.lower() in names:
            name = f"{name or 'column'}_{position}"
        names[name.lower()] = name
    return list(names.values())


def read_csv_inferred(
    spark: SparkSession, path: str, charset: str = "UTF-8"
) -> DataFrame:
    """Read a CSV source with a header and cast each column to its inferred type. Non-null strings are unchanged."""
    records = read_records(spark, path, charset)
    columns = enumerate(
        zip(column_names(records.header), infer_types(records), strict=True)
    )
    return records.rows.selectExpr(
        *(
            f"CAST(IF({_has_value(f'fields[{i}]')}, fields[{i}], NULL) AS {dtype}) AS {quote_identifier(name)}"
            for i, (name, dtype) in columns
        )
    )


def list_csv_sources(spark: SparkSession, csv_dir: str) -> dict[str, str]:
    """Map table names to paths for every ``<table>.csv`` or ``<table>.csv.gz`` file or directory in ``csv_dir``."""
    paths_by_table = {}
    for path in files.glob_paths(spark, f"{csv_dir}/*"):
        if name_match := _CSV_NAME_PATTERN.fullmatch(path.rpartition("/")[2]):
            if paths_by_table.setdefault(name_match[1], path) != path:
                raise ValueError(f"{csv_dir} has two deliveries of {name_match[1]}")
    if not paths_by_table:
        raise MissingInputError(f"{csv_dir} has no CSV delivery")
    return paths_by_table


def _profile_with_types(table: DataFrame) -> DataFrame:
    profile_df = content_profile(table)
    types = [dtype for _, dtype in table.dtypes]
    return profile_df.selectExpr(
        "column_name",
        f"int(array_position({literal(table.columns)}, column_name)) AS column_position",
        f"element_at({literal(types)}, column_position) AS inferred_type",
        *profile_df.columns[1:],
    )


def land_undeclared(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    charsets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest every CSV source in a directory as ``<table>.parquet``, using inferred column types.

    Returns the position, type and profile of each stored column. ``charsets`` specifies the encoding of tables that
    are not UTF-8. A rerun overwrites the tables, but only after all sources have been read successfully.
    """
    paths_by_table = list_csv_sources(spark, csv_dir)
    writer = Reports(spark, output_dir)

    def read_table(table: str) -> DataFrame:
        return read_csv_inferred(
            spark, paths_by_table[table], (charsets or {}).get(table, "UTF-8")
        )

    typed_dfs = run_concurrently(
        spark, {table: partial(read_table, table) for table in paths_by_table}
    )
    landed_dfs = run_concurrently(
        spark,
        {table: partial(writer.parquet, table, df) for table, df in typed_dfs.items()},
    )
    return report_per_table(landed_dfs, _profile_with_types)
