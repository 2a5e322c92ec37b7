"""Parse raw CSV lines of credit bureau loans and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import literal, quote_identifier
from riskloom.functions.numbers import parse_as
from riskloom.operators.frames import with_columns
from riskloom.runtime import run_concurrently, store
from riskloom.sources.records import NEXT_FIELD_PATTERN, UNQUOTE_FIELD_EXPR
from riskloom.sources.reports import Reports
from riskloom.sources.schemas import CUSTOMER_KEY, BUREAU_LOAN_KEY
from riskloom.sources.tables import read_table

LOAN_FIELDS = {
    CUSTOMER_KEY: "bigint",
    BUREAU_LOAN_KEY: "bigint",
    "credit_active": "string",
    "credit_type": "string",
    "days_credit": "int",
    "credit_day_overdue": "int",
    "amt_credit_sum": "double",
    "amt_credit_sum_debt": "double",
}


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], required_field: str
) -> DataFrame:
    """Parse each data line into typed columns and set a rejection ``reason`` on invalid lines.

    Header lines and blank lines are skipped. An invalid number becomes null, and causes the line to be rejected
    only if it is in ``required_field``.
    """
    data_lines = lines.filter("line_no <> 1 AND trim(line_text) <> ''")
    tokenized_df = with_columns(
        data_lines,
        {"raw": f"regexp_extract_all(concat(line_text, ','), {NEXT_FIELD_PATTERN}, 1)"},
    )
    unquote_expr = f"transform(raw, field -> {UNQUOTE_FIELD_EXPR})"
    typed_df = with_columns(
        with_columns(tokenized_df, {"texts": unquote_expr}),
        {
            name: parse_as(f"get(texts, {i})", data_type)
            for i, (name, data_type) in enumerate(schema.items())
        },
    )
    reason_expr = f"""CASE
        WHEN array_join(raw, ',') <> line_text THEN 'unclosed_quote'
        WHEN size(raw) <> {len(schema)} THEN 'wrong_field_count'
        WHEN {quote_identifier(required_field)} IS NULL THEN {literal(f"missing_{required_field}")}
    END"""
    return with_columns(typed_df, {"reason": reason_expr}).drop("raw", "texts")


def bureau_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the bureau CSV lines, write and return the valid loans, and quarantine the rejected lines."""
    writer = Reports(spark, output_dir)
    lines = parse_lines(
        read_table(spark, data_dir, "bureau_csv_lines"), LOAN_FIELDS, BUREAU_LOAN_KEY
    )
    parsed_df = store(
        with_columns(lines, {"line_text": "IF(reason IS NULL, NULL, line_text)"})
    )
    outputs = {
        "accepted_loans": parsed_df.filter("reason IS NULL").select(
            "line_id", *LOAN_FIELDS
        ),
        "quarantine": parsed_df.filter("reason IS NOT NULL").drop(*LOAN_FIELDS),
    }
    written_dfs = run_concurrently(
        spark, {name: partial(writer.parquet, name, df) for name, df in outputs.items()}
    )
    return written_dfs["accepted_loans"]
