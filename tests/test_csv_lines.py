"""Tests for CSV inputs with one record per line. All test data is synthetic."""

import pytest

from riskloom.sources.records import read_records
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("second", "fields", "is_plain"),
    [
        ('a,b\n \n 3,"4,5"', [" 3", "4,5"], True),
        ("a,b\na,b\n", ["a", "b"], False),
        ("A,B\r\n3,4\r\n", ["3", "4"], False),
    ],
)
def test_lines_are_parsed_in_jvm_unless_headers_are_ambiguous(
    spark, tmp_path, second, fields, is_plain
):
    (tmp_path / "1.csv").write_bytes(b"\na,b\n1,2\n")
    (tmp_path / "2.csv").write_bytes(second.encode())
    records_df = read_records(spark, tmp_path).rows
    assert sorted(row.fields for row in records_df.collect()) == sorted(
        [["1", "2"], fields]
    )
    assert ("MapInArrow" not in physical_plan(records_df)) == is_plain
