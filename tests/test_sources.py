"""Tests for CSV ingestion and malformed line parsing. All malformed input here is synthetic."""

import gzip
import math
from collections import Counter

import pandas as pd
import pytest

from riskloom.operators.frames import MissingColumnError
from riskloom.runtime import create_local_df
from riskloom.sources.bureau_lines import bureau_csv_ingest
from riskloom.sources.landing import land_deliveries, read_csv_with_schema
from riskloom.sources.reports import CSV_DIALECT, Reports
from riskloom.sources.schemas import SCHEMAS, to_ddl
from riskloom.sources.tables import MissingInputError
from tests.support import read_report

COLUMNS = {"id": "bigint", "note": "string", "amount": "double", "days": "int"}
NOTES = [
    "a,b",
    'say "hi"',
    '"',
    " padded ",
    " ",
    "l\nf",
    "c\rr",
    "b\r\n",
    "a\\b\\",
    "Zoë \U0001f600",
    "x" * 9000,
]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_values(spark, tmp_path, compression):
    valid_rows = [
        (2**60 + i, note, i / 3 - 1e-7, -i) for i, note in enumerate(NOTES)
    ] * 2
    null_like_rows = [
        (1, "", math.nan, None),
        (2, None, math.inf, None),
        (3, "", -math.inf, None),
    ]
    source_df = create_local_df(spark, valid_rows + null_like_rows, to_ddl(COLUMNS))
    source_df.write.options(**CSV_DIALECT, compression=compression).csv(
        f"{tmp_path}/loans.csv"
    )

    for _ in range(2):
        profile = land_deliveries(
            spark, tmp_path, tmp_path / "landed", schemas={"loans": COLUMNS}
        )
    landed_rows = (
        spark.read.parquet(f"{tmp_path}/landed/loans.parquet").orderBy("id").collect()
    )
    assert landed_rows == [
        (row[0], None, None, None) for row in null_like_rows
    ] + sorted(valid_rows)
    assert {
        row.column_name: row[2:]
        for row in profile.where("column_name IN ('note', 'days')").collect()
    } == {
        "note": (25, 3, None, None, len(NOTES), 2 * sum(map(len, NOTES))),
        "days": (25, 3, -10, 0, None, None),
    }


def test_headers_match_regardless_of_case_order_and_charset(spark, tmp_path):
    text = "DAYS,Extra,NOTE,AMOUNT,ID\r\n-31.0,x,café €,inf,7\r\nnan,,,,8\r\n"
    (tmp_path / "legacy.csv.gz").write_bytes(gzip.compress(text.encode("cp1252")))
    (tmp_path / "marked.csv").write_bytes(text.encode("utf-8-sig"))
    for name, charset in {
        "legacy.csv.gz": "windows-1252",
        "marked.csv": "UTF-8",
    }.items():
        rows = read_csv_with_schema(
            spark, f"{tmp_path}/{name}", COLUMNS, charset
        ).collect()
        assert rows == [(7, "café €", None, -31), (8, None, None, None)]


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize("charset", ["UTF-8", "UTF-16", "UTF-16LE", "UTF-16BE"])
def test_csv_parsing_is_independent_of_file_size(
    spark, tmp_path, setting, charset, single_line
):
    setting("spark.sql.files.maxPartitionBytes", 4096)
    lines = '1,a\r\n2,b\n   \n\r\n\n3,c\rd\n4,"Ċ, ""e"""\r\n5,\r\n,\n'
    expected = [(1, "a"), (2, "b"), (3, "c\rd"), (4, 'Ċ, "e"'), (5, None), (None, None)]
    for copies in (1, 400):
        (tmp_path / f"{copies}.csv").write_bytes(
            f"id,name\n{lines * copies}".encode(charset)
        )
        df = read_csv_with_schema(
            spark,
            f"{tmp_path}/{copies}.csv",
            {"id": "int", "name": "string"},
            charset,
            single_line,
        )
        assert Counter(df.collect()) == Counter(expected * copies)
    assert df.rdd.getNumPartitions() > 1


def test_multiline_records_parse_unless_single_line_is_set(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 4096)
    (tmp_path / "big.csv").write_text(
        "id,note,amount,days\n" + '1,"two\nlines",1.5,2\n' * 1000
    )
    assert (
        read_csv_with_schema(spark, f"{tmp_path}/big.csv", COLUMNS).collect()
        == [(1, "two\nlines", 1.5, 2)] * 1000
    )
    with pytest.raises(Exception, match="malformed record"):
        read_csv_with_schema(
            spark, f"{tmp_path}/big.csv", COLUMNS, single_line=True
        ).collect()


@pytest.mark.parametrize("record", ["1,a", "1,a,2,3,surplus"])
def test_raises_on_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "ragged.csv").write_text(f"id,note,amount,days\n{record}\n")
    with pytest.raises(Exception, match="malformed record"):
        read_csv_with_schema(spark, f"{tmp_path}/ragged.csv", {"id": "int"}).collect()


def test_raises_on_missing_files_missing_columns_and_invalid_types(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="application_train.*credit_card_balance"
    ):
        land_deliveries(spark, tmp_path)
    (tmp_path / "short.csv").write_text("id,note\n1,a\n")
    with pytest.raises(MissingColumnError, match="amount, days"):
        read_csv_with_schema(spark, f"{tmp_path}/short.csv", COLUMNS)
    (tmp_path / "broken.csv").write_text("id,note,amount,days\n1,a,2.0,1.5\n")
    with pytest.raises(Exception, match="days must be int but holds: 1.5"):
        read_csv_with_schema(spark, f"{tmp_path}/broken.csv", COLUMNS).collect()


def test_lines_are_skipped_accepted_or_quarantined(spark, tmp_path):
    skipped = ["\N{BYTE ORDER MARK}SK_ID_CURR,SK_ID_BUREAU", "", "   "]
    accepted = {
        '1,2, Active ,"Car, ""used""",-31.0,0,1.35e+05, 9.5 ': (
            1,
            2,
            " Active ",
            'Car, "used"',
            -31,
            0,
            135e3,
            9.5,
        ),
        ',"3","",5" nail,1.5,99999999999,n/a,inf': (
            None,
            3,
            None,
            '5" nail',
            None,
            None,
            None,
            None,
        ),
        '1,2,a,"'
        + 'long "" ' * 5000
        + '",,,,': (1, 2, "a", 'long " ' * 5000, None, None, None, None),
    }
    rejected = {
        '1,2,Active,"Vehicle,0,0,1,1': "unclosed_quote",
        '1,2,a,b,0,0,1,"1""': "unclosed_quote",
        "1,2,Active": "wrong_field_count",
        "1,2,a,b,0,0,1,1,": "wrong_field_count",
        "1,2.5,a,b,0,0,1,1": "missing_sk_id_bureau",
    }
    lines = [
        (i, "first.csv", i, text)
        for i, text in enumerate([*skipped, *accepted, *accepted, *rejected], 1)
    ]
    create_local_df(spark, lines, to_ddl(SCHEMAS["bureau_csv_lines"])).write.parquet(
        f"{tmp_path}/bureau_csv_lines.parquet"
    )

    loans = (
        bureau_csv_ingest(spark, tmp_path, tmp_path / "out")
        .orderBy("line_id")
        .drop("line_id")
        .collect()
    )
    assert loans == 2 * list(accepted.values())
    quarantine = pd.read_parquet(tmp_path / "out" / "quarantine.parquet")
    assert dict(zip(quarantine.line_text, quarantine.reason, strict=True)) == rejected
    assert set(quarantine.file_name) == {"first.csv"} and quarantine.line_no.is_unique


def test_empty_report_includes_header(spark, tmp_path):
    Reports(spark, tmp_path).keep(
        "nothing", spark.range(3).selectExpr("id", "'a' AS name").where("id < 0")
    )
    assert list(read_report(tmp_path, "nothing")) == ["id", "name"]


def test_report_starts_with_bom_when_enabled(spark, tmp_path, setting):
    setting("spark.riskloom.csvByteOrderMark", True)
    report_df = Reports(spark, tmp_path).keep(
        "marked", spark.range(1, 2, 1, 1).selectExpr("id", "'é' AS name")
    )
    (part_file,) = (tmp_path / "marked.csv").glob("part-*")
    assert part_file.read_bytes() == "id,name\n1,é\n".encode(
        "utf-8-sig"
    ) and report_df.columns == ["id", "name"]
