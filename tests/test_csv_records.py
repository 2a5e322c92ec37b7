"""Tests for CSV parsing across file splits and for schema inference. All malformed input is synthetic."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest

from riskloom import cli
from riskloom.operators.frames import MissingColumnError
from riskloom.sources.inference import (
    column_names,
    infer_types,
    land_undeclared,
    read_csv_inferred,
    find_nonconforming_records,
)
from riskloom.sources.records import read_records
from riskloom.sources.tables import MissingInputError


def generate_edge_case_csv(seed, num_records):
    """Generate CSV text with record-like quoted values, stray quotes in unquoted values and mixed line endings."""
    rng = random.Random(seed)

    def make_field():
        if rng.random() < 0.5:
            return rng.choice(["", "7", "é", '5" nail', 'a""', " x"])
        tokens = rng.choices(
            ["\n", "\n\n", "\r\n", "\r", ",", '""', "1,2,3\n", ',""\n', "x"],
            k=rng.randint(0, 5),
        )
        return '"' + "".join(tokens) * (150 if rng.random() < 0.01 else 1) + '"'

    lines = (
        f"{make_field()},{make_field()},{make_field()}" + rng.choice(["\n", "\r\n"])
        for _ in range(num_records)
    )
    return (
        'a,"b\nb",c\r\n'
        + "".join(lines)
        + '1,"'
        + "no quotes\n" * 300
        + '","ends in\r"'
    )


@pytest.mark.parametrize(
    ("split_bytes", "charset"), [(701, "UTF-8"), (10**8, "UTF-8"), (2003, "UTF-16")]
)
def test_parsed_records_are_independent_of_split_size(
    spark, tmp_path, setting, split_bytes, charset
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    text = generate_edge_case_csv(split_bytes, 500)
    (tmp_path / "one.csv").write_bytes(text.encode(charset))
    header, *expected = csv.reader(io.StringIO(text, newline=""))

    records = read_records(spark, tmp_path / "one.csv", charset)
    rows = records.rows.selectExpr("fields", "spark_partition_id() AS task").collect()
    assert records.header == header == ["a", "b\nb", "c"]
    assert Counter(tuple(row.fields) for row in rows) == Counter(map(tuple, expected))
    assert (
        split_bytes > len(text)
        or max(Counter(row.task for row in rows).values()) < len(rows) / 5
    )


def test_header_can_span_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 6)
    (tmp_path / "tiny.csv").write_bytes(b'"long\nlong\nname",b\n1,2\n')
    records = read_records(spark, tmp_path / "tiny.csv")
    assert records.header == ["long\nlong\nname", "b"] and records.rows.collect() == [
        (["1", "2"],)
    ]


@pytest.mark.parametrize(
    ("contents", "problem"),
    [
        ([b'a,b\n1,"never closed\n2,3\n'], "malformed record"),
        ([b'a,b\n1,"closed" early\n'], "malformed record"),
        ([b"a,b\n1,2\n", b"b,a\n2,1\n"], "different headers"),
        ([b"a,b\n1,caf\xe9\n"], "UTF8"),
    ],
)
def test_invalid_input_raises(spark, tmp_path, contents, problem):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    with pytest.raises(Exception, match=problem):
        read_records(spark, tmp_path).rows.collect()


def test_inference_widens_types_for_values_in_last_row(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 8192)
    integer_rows = "".join(f"{n},{n},00{n}\n" for n in range(3000))
    (tmp_path / "late.csv").write_text(f"id,amount,code\n{integer_rows}3000,0.5,x")
    df = read_csv_inferred(spark, f"{tmp_path}/late.csv")
    assert df.dtypes == [("id", "bigint"), ("amount", "double"), ("code", "string")]
    assert df.rdd.getNumPartitions() > 4
    assert sorted(df.collect()) == [
        *((n, float(n), f"00{n}") for n in range(3000)),
        (3000, 0.5, "x"),
    ]


def test_land_undeclared_writes_inferred_types(spark, tmp_path):
    # Each column maps to its two raw fields, the inferred type and the two parsed values.
    columns = {
        "signed": (" +7 ", "-9223372036854775808", "bigint", 7, -(2**63)),
        "too large": ("1", "9223372036854775808", "double", 1.0, 2.0**63),
        "a.b": ("1e3", " .5", "double", 1000.0, 0.5),
        "gaps": ('"N/A"', "3", "bigint", None, 3),
        "empty": ("None", '""', "double", None, None),
        "infinite": ("1", "inf", "string", "1", "inf"),
        "overflow": ("1", "1e999", "string", "1", "1e999"),
        "suffix": ("1d", "2", "string", "1d", "2"),
        "spaces": (" ", " NA", "string", " ", " NA"),
        "text": ("null", '"a ""b""\n\r"', "string", None, 'a "b"\n\r'),
    }
    first_row, second_row, types, *values = zip(*columns.values(), strict=True)
    (tmp_path / "in" / "wide.csv").mkdir(parents=True)
    first_csv, second_csv = (
        f"{','.join(columns)}\n{','.join(fields)}".encode()
        for fields in (first_row, second_row)
    )
    (tmp_path / "in" / "wide.csv" / "1.csv").write_bytes(first_csv)
    (tmp_path / "in" / "wide.csv" / "2.gz").write_bytes(gzip.compress(second_csv))
    (tmp_path / "in" / "names.csv.gz").write_bytes(gzip.compress(b"name\nname\nname\n"))
    (tmp_path / "in" / "nothing.csv").write_text("only,header\n")

    argv = [
        "land-undeclared",
        "--data",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
    ]
    for _ in range(2):
        profile = {
            row[:2]: row[2:6]
            for row in cli.run_command(
                spark, cli.build_parser().parse_args(argv)
            ).collect()
        }
    landed_df = spark.read.parquet(f"{tmp_path}/out/wide.parquet")
    assert landed_df.dtypes == list(zip(columns, types, strict=True)) and Counter(
        landed_df.collect()
    ) == Counter(values)
    assert profile["wide", "gaps"] == (4, "bigint", 2, 1) and profile[
        "names", "name"
    ] == (1, "string", 2, 0)
    assert (
        profile["nothing", "header"] == (2, "double", 0, 0)
        and len(profile) == len(columns) + 3
    )


def test_missing_input_or_header_raises_and_duplicate_columns_are_renamed(
    spark, tmp_path
):
    with pytest.raises(MissingInputError, match="no CSV delivery"):
        land_undeclared(spark, tmp_path)
    (tmp_path / "blank.csv").write_text("\n\n")
    with pytest.raises(MissingColumnError, match="no header"):
        land_undeclared(spark, tmp_path)
    assert column_names(["a", "A", "", "a_4", "a_2"]) == [
        "a",
        "A_2",
        "column_3",
        "a_4",
        "a_2_5",
    ]


def test_only_records_that_may_widen_a_type_are_checked_per_field(spark, tmp_path):
    conforming_csv = "a,b,c,d\n" + '-1,2.5E7,"x,""y",\n' * 1200
    (tmp_path / "late.csv").write_text(
        conforming_csv + "9223372036854775808,1,x,\n1,1e999,x,\n1,1,x,7\n"
    )
    records = read_records(spark, tmp_path / "late.csv")
    assert find_nonconforming_records(records, {0: 0, 1: 1, 2: 2}).count() == 3
    assert infer_types(records) == ["double", "string", "string", "bigint"]
    (tmp_path / "torn.csv").write_text(conforming_csv + '1,1,"x"y,\n')
    with pytest.raises(Exception, match="malformed record"):
        infer_types(read_records(spark, tmp_path / "torn.csv"))
