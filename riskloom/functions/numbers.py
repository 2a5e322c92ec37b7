"""Strict numeric parsing of raw input strings.

Spark's built-in casts are both too lenient ('1d', '0x1p3') and too strict ('-31.0' as an integer).
"""

from __future__ import annotations

from riskloom.functions.expressions import finite_or_null, literal

_PLAIN_INTEGER = literal(r"\A-?[0-9]++\z")
# Capture groups: integer part, fractional part, exponent.
_DECIMAL = literal(
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)


def parse_double(text: str) -> str:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces; null if invalid."""
    return f"IF({text} RLIKE {_DECIMAL}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str, data_type: str) -> str:
    """Parse a decimal string exactly as an integer; null if invalid, fractional or out of range for ``data_type``."""
    int_part, frac_part, exponent = (
        f"regexp_extract({text}, {_DECIMAL}, {group})" for group in (1, 2, 3)
    )
    digits = f"trim(TRAILING '0' FROM concat({int_part}, {frac_part}))"
    trailing_zeros = f"length({int_part}) + coalesce(try_cast({exponent} AS double), 0D) - length({digits})"
    sign = f"IF(startswith(ltrim({text}), '-'), '-', '')"
    normalized = f"""CASE
        WHEN {text} RLIKE {_PLAIN_INTEGER} THEN {text}
        WHEN NOT {text} RLIKE {_DECIMAL} THEN NULL
        WHEN {digits} = '' THEN '0'
        WHEN {trailing_zeros} BETWEEN 0 AND 18 THEN concat({sign}, {digits}, repeat('0', int({trailing_zeros})))
    END"""
    return f"try_cast({normalized} AS {data_type})"


def parse_as(text: str, data_type: str) -> str:
    """Parse a raw string as ``data_type``. Empty strings become null."""
    if data_type == "string":
        return f"nullif({text}, '')"
    return (
        parse_double(text) if data_type == "double" else parse_integer(text, data_type)
    )
