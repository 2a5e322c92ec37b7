"""Null-aware scalar expressions.

All functions take and return Spark SQL strings. A projection of several hundred expressions is sent to the
JVM in one ``selectExpr`` call, whereas building the equivalent ``Column`` objects would take seconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral, Real

DAYS_PER_YEAR = 365.25


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal: floats to doubles, mappings to structs, other collections to arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return str(int(value))
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Mapping):
        return struct({name: literal(field) for name, field in value.items()})
    return array(literal(item) for item in value)


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null on a null operand, division by zero or overflow."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip(expr: str, low: float | None = None, high: float | None = None) -> str:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = expr if low is None else f"greatest({expr}, {literal(low)})"
    clipped = clipped if high is None else f"least({clipped}, {literal(high)})"
    return f"IF(({expr}) IS NULL, NULL, {clipped})"


def round_for_comparison(expr: str) -> str:
    """Round to 9 decimal places so that distributed summation order cannot break ties.

    Doubles of magnitude 9e6 or more already have coarser precision. ``round`` is avoided because it
    allocates a decimal object for every value.
    """
    value = f"double({expr})"
    return f"IF(abs({value}) < 9e6D, rint({value} * 1e9D) / 1e9D + 0D, {value})"


def years_ago(days: str) -> str:
    """Convert a day offset (negative for past dates) to years elapsed."""
    return f"(0D - {days}) / {literal(DAYS_PER_YEAR)}"


def map_codes(
    code: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Look up a code in ``mapping``, falling back to ``default``."""
    if not mapping:
        return literal(default)
    map_expr = (
        f"map_from_arrays({literal(list(mapping))}, {literal(list(mapping.values()))})"
    )
    return f"coalesce(try_element_at({map_expr}, {code}), {literal(default)})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree, keeping the expression shallow even with hundreds of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def null_count(columns: Iterable[str]) -> str:
    """Count nulls per row across the given columns."""
    return total([f"int({quote_identifier(name)} IS NULL)" for name in columns])


def row_summary_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return the row-wise mean, min, max and sample standard deviation of non-null values, plus the null count."""
    quoted_cols = [quote_identifier(name) for name in columns]
    non_null_count = f"({len(quoted_cols)} - {null_count(columns)})"
    mean = f"try_divide({total([f'coalesce({name}, 0D)' for name in quoted_cols])}, {non_null_count})"
    sum_of_squares = total(
        [f"coalesce(pow({name} - {mean}, 2), 0D)" for name in quoted_cols]
    )
    return {
        "mean": mean,
        "min": f"array_min({array(quoted_cols)})",
        "max": f"array_max({array(quoted_cols)})",
        "std": f"IF({non_null_count} > 1, sqrt(try_divide({sum_of_squares}, {non_null_count} - 1)), NULL)",
        "missing_count": null_count(columns),
    }


def logistic(logit: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({logit}))))"


def log_odds(probability: str) -> str:
    """Convert a probability to log-odds, returning null at 0 and 1."""
    return f"ln(try_divide({probability}, 1D - ({probability})))"
