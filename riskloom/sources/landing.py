"""Land raw CSV sources as the typed Parquet tables that all downstream jobs read."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import finite_or_null, literal, quote_identifier
from riskloom.operators.frames import MissingColumnError, report_per_table
from riskloom.operators.profiling import content_profile
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.records import read_records
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.tables import MissingInputError

# Source file names that differ from the landed table name.
SOURCE_FILE_NAMES = {"pos_cash_balance": "POS_CASH_balance"}

_ZERO_FRACTION_PATTERN = literal(r"\.0*\z")
_BLANK_OR_NON_FINITE_PATTERN = literal(r"(?i)\A *([+-]?(nan|inf|infinity))? *\z")


def find_csv_sources(
    spark: SparkSession, csv_dir: str, tables: list[str]
) -> dict[str, str]:
    """Return the CSV file or directory for each table. Raises an error listing all tables that have no source."""
    source_paths = {}
    for table in tables:
        stems = dict.fromkeys([table, SOURCE_FILE_NAMES.get(table, table)])
        candidates = (
            f"{csv_dir}/{stem}{suffix}"
            for stem in stems
            for suffix in (".csv", ".csv.gz")
        )
        source_paths[table] = next(
            (path for path in candidates if files.exists(spark, path)), None
        )
    missing_tables = [table for table, path in source_paths.items() if path is None]
    if missing_tables:
        raise MissingInputError(
            f"{csv_dir} has no CSV delivery for: {', '.join(missing_tables)}"
        )
    return source_paths


def _cast_field(field: str, name: str, data_type: str) -> str:
    """Build SQL that casts a field to its declared type. Accepts integers like '-31.0', which some exporters write."""
    if data_type == "string":
        return f"nullif({field}, '') AS {quote_identifier(name)}"
    # Convert empty fields to null first, since every failed cast incurs the cost of an exception.
    field = f"IF({field} = '', NULL, {field})"
    error_expr = f"raise_error(concat({literal(f'{name} must be {data_type} but holds: ')}, {field}))"
    if data_type == "double":
        cast_expr = finite_or_null(
            f"coalesce(try_cast({field} AS double), IF(trim({field}) <> '', {error_expr}, NULL))"
        )
    else:
        integer_expr = f"try_cast(regexp_replace({field}, {_ZERO_FRACTION_PATTERN}, '') AS {data_type})"
        fallback_expr = (
            f"IF(NOT {field} RLIKE {_BLANK_OR_NON_FINITE_PATTERN}, {error_expr}, NULL)"
        )
        cast_expr = f"coalesce(try_cast({field} AS {data_type}), {integer_expr}, {fallback_expr})"
    return f"{cast_expr} AS {quote_identifier(name)}"


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    charset: str = "UTF-8",
    single_line: bool = False,
) -> DataFrame:
    """Read the declared columns from a plain or gzip-compressed CSV source with a header.

    Header names are matched case-insensitively and in any order; extra columns are ignored. Empty fields, NaN and
    infinities become null. A malformed record or number fails the read to prevent silent data loss.
    See :func:`~riskloom.sources.records.read_records` for the record parsing rules.
    """
    records = read_records(spark, path, charset, single_line)
    fields = {
        name.strip().lower(): f"fields[{i}]" for i, name in enumerate(records.header)
    }
    missing_columns = [name for name in schema if name not in fields]
    if missing_columns:
        raise MissingColumnError(
            f"the header of {path} lacks: {', '.join(missing_columns)}"
        )
    return records.rows.selectExpr(
        *(
            _cast_field(fields[name], name, data_type)
            for name, data_type in schema.items()
        )
    )


def land_deliveries(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    charsets: Mapping[str, str] | None = None,
    schemas: Mapping[str, Mapping[str, str]] = RAW_SCHEMAS,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Land every CSV source as ``<table>.parquet`` and return a per-column profile of the written data.

    ``charsets`` maps non-UTF-8 tables to their encoding. Encodings other than ISO-8859-1 and the UTF family
    require the session config ``spark.sql.legacy.javaCharsets``. ``single_line`` lists the tables with no
    multiline records, which saves a scan. A rerun overwrites the tables.
    """
    source_paths = find_csv_sources(spark, csv_dir, list(schemas))
    writer = Reports(spark, output_dir)

    def read_source(table: str) -> DataFrame:
        charset = (charsets or {}).get(table, "UTF-8")
        return read_csv_with_schema(
            spark, source_paths[table], schemas[table], charset, table in single_line
        )

    # Validate all headers before overwriting any table.
    typed_dfs = run_concurrently(
        spark, {table: partial(read_source, table) for table in schemas}
    )
    landed_dfs = run_concurrently(
        spark,
        {table: partial(writer.parquet, table, typed_dfs[table]) for table in schemas},
    )
    return report_per_table(landed_dfs, content_profile)
