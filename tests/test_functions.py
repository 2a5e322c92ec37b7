"""Tests for scalar expressions, covering nulls, boundaries and special values."""

import math

import pytest

from riskloom.functions import binning, expressions, numbers, tails
from riskloom.runtime import create_local_df
from tests.support import (
    reference_chi_square_p_value,
    correlation_p,
    kolmogorov_p,
    normal_p,
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(sql, rows, ddl="x double"):
        df = create_local_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
        )
        return [row[0] for row in df.selectExpr(sql).collect()]

    return evaluate_expr


def test_safe_divide_returns_null_for_zero_divisor_null_input_and_overflow(evaluate):
    rows = [(1, 0), (1, 2), (None, 2), (1e308, 1e-308)]
    assert evaluate(expressions.safe_divide("x", "y"), rows, "x double, y double") == [
        None,
        0.5,
        None,
        None,
    ]


def test_flag_is_zero_for_null_condition(evaluate):
    assert evaluate(expressions.flag("x < 5"), [None, 4, 5]) == [0, 1, 0]


def test_clip_preserves_null(evaluate):
    assert evaluate(expressions.clip("x", 0, 5), [-3, 4, 9, None]) == [0, 4, 5, None]


def test_finite_or_null_replaces_nan_and_infinities(evaluate):
    assert evaluate(
        expressions.finite_or_null("x"), [math.nan, math.inf, -math.inf, 1]
    ) == [None, None, None, 1]


def test_round_for_comparison_removes_only_floating_point_noise(evaluate):
    rounded = evaluate(
        expressions.round_for_comparison("x"),
        [0.1 + 0.2, -1e-12, 0.123456789, 1e300, None],
    )
    assert rounded == [0.3, 0.0, 0.123456789, 1e300, None]


@pytest.mark.parametrize(
    "value", ["it's \\ ${env:HOME} \n\U0001f600", -1e-300, -(2**63), [1.5, None], True]
)
def test_literal_round_trips(evaluate, value):
    assert evaluate(expressions.literal(value), [0]) == [value]


def test_row_summary_skips_nulls(evaluate):
    summary = expressions.array(expressions.row_summary_exprs(["a", "b", "c"]).values())
    rows = [(1, None, 3), (None, 2, None), (None, None, None)]
    assert evaluate(summary, rows, "a double, b double, c double") == [
        [2, 1, 3, math.sqrt(2), 1],
        [2, 2, 2, None, 2],
        [None, None, None, None, 3],
    ]


def test_right_closed_bins_include_upper_bound_and_left_closed_bins_exclude_it(
    evaluate,
):
    values = [0.8, 0.80001, 2, None]
    labels = ["a", "b", "c"]
    assert evaluate(binning.bin_right_closed("x", [0.8, 1.0], labels, "?"), values) == [
        "a",
        "b",
        "c",
        "?",
    ]
    assert evaluate(binning.bin_left_closed("x", [0.8, 1.0], labels, "?"), values) == [
        "b",
        "b",
        "c",
        "?",
    ]


def test_rank_bin_assigns_quantile_bins(evaluate):
    rows = [(rank, 13) for rank in range(1, 14)] + [(1, 1)]
    bins = evaluate(binning.rank_bin("r", "n", 10), rows, "r bigint, n bigint")
    assert bins == [1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10, 1]


def test_chi_square_p_value(evaluate):
    rows = [
        (statistic, dof)
        for statistic in (0.0, 0.3, 7.0, 90.0, 1200.0, 1500.0, 1e13)
        for dof in (1, 2, 9, 60)
    ]
    sql = tails.chi_square_p_value("x", "k")
    expected = [reference_chi_square_p_value(*row) for row in rows]
    assert evaluate(sql, rows, "x double, k int") == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert (
        evaluate(sql, [(None, 1), (3.0, 0), (math.inf, 2)], "x double, k int")
        == [None] * 3
    )


def test_normal_and_correlation_p_values(evaluate):
    z_scores = [0.0, -1.959964, 12.0]
    assert evaluate(tails.normal_two_sided_p_value("x"), z_scores) == pytest.approx(
        list(map(normal_p, z_scores)), rel=1e-9, abs=0
    )
    rows = [(0.0, 30), (-0.4, 30), (0.2, 2000), (0.001, 500)]
    actual = evaluate(
        tails.correlation_p_value("r", "n"), [*rows, (1.0, 30)], "r double, n int"
    )
    assert actual == pytest.approx(
        [*(correlation_p(*row) for row in rows), 0], rel=1e-8, abs=0
    )


def test_kolmogorov_p_value(evaluate):
    statistics = [0.05, 0.5, 0.999, 1.0, 1.36, 9.0]
    actual = evaluate(tails.kolmogorov_p_value("x"), [*statistics, 0.0, 19.0, None])
    assert actual.pop() is None
    assert actual == pytest.approx(
        [*map(kolmogorov_p, statistics), 1, 0], rel=1e-9, abs=0
    )


def test_significance_stars(evaluate):
    stars = evaluate(
        tails.significance_stars("x"), [0.0009, 0.001, 0.04, 0.05, 0.1, None]
    )
    assert stars == ["***", "**", "*", ".", "", ""]


def test_parse_double_accepts_only_finite_decimals(evaluate):
    cases = {" 900.0 ": 900, "1.3500e+05": 135000, "-.5": -0.5, "+7.": 7}
    cases |= dict.fromkeys(
        ["n/a", "inf", "NaN", "12 500", "1d", "0x1p3", "1e999", ".", "", "5\n", "٣"]
    )
    assert evaluate(numbers.parse_double("x"), list(cases), "x string") == list(
        cases.values()
    )


def test_parse_integer_accepts_only_integral_values_in_range(evaluate):
    cases = {
        "-31.0": -31,
        " +7 ": 7,
        "1.35e5": 135000,
        "1200e-2": 12,
        "0.0e99": 0,
        "-2147483648.0": -(2**31),
    }
    cases |= dict.fromkeys(
        [
            "2147483648",
            "1.5",
            "1e-30",
            "1.0000000000000000000001",
            "1e999999999999",
            "x",
        ]
    )
    assert evaluate(numbers.parse_integer("x", "int"), list(cases), "x string") == list(
        cases.values()
    )
    assert evaluate(
        numbers.parse_integer("x", "bigint"), ["9007199254740993.0"], "x string"
    ) == [2**53 + 1]
