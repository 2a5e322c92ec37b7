"""Spark SQL expressions for the p-values of test statistics.

The special functions come from Apache Commons Math, which ships with Spark, so no Python worker is needed.
Undefined inputs return null.
"""

from __future__ import annotations

from riskloom.functions.binning import bin_left_closed
from riskloom.functions.expressions import finite_or_null, literal, total

MIN_P_VALUE = 1e-300


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    args_sql = ", ".join(
        f"coalesce({finite_or_null(f'double({arg})')}, double('nan'))" for arg in args
    )
    call = f"java_method('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql})"
    return f"nanvl(double({call}), NULL)"


def _flush_to_zero(probability: str) -> str:
    return f"IF({probability} < {literal(MIN_P_VALUE)}, 0D, {probability})"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _flush_to_zero(
        _call_special_function(
            "Gamma", "regularizedGammaQ", f"({dof}) / 2D", f"({statistic}) / 2D"
        )
    )


def normal_two_sided_p_value(z: str) -> str:
    """Return the two-sided p-value of a z-score."""
    return chi_square_p_value(f"pow({z}, 2)", "1")


def correlation_p_value(correlation: str, n: str) -> str:
    """Return the two-sided t-test p-value for a correlation over ``n`` pairs."""
    unexplained_var = f"1D - pow({correlation}, 2)"
    return _flush_to_zero(
        _call_special_function(
            "Beta", "regularizedBeta", unexplained_var, f"({n} - 2) / 2D", "0.5D"
        )
    )


def kolmogorov_p_value(scaled_statistic: str) -> str:
    """Evaluate the asymptotic Kolmogorov survival function, using whichever series converges faster."""
    squared = f"pow({scaled_statistic}, 2)"
    small_x_series = total(
        [
            f"exp(-try_divide(pow({2 * k - 1} * pi(), 2), 8 * {squared}))"
            for k in range(1, 5)
        ]
    )
    large_x_series = total(
        [f"{2 if k % 2 else -2} * exp({-2 * k * k} * {squared})" for k in range(1, 7)]
    )
    small_x_p_value = (
        f"1D - coalesce(sqrt(try_divide(2 * pi(), {squared})) * {small_x_series}, 0D)"
    )
    return f"IF({squared} < 1, {small_x_p_value}, {_flush_to_zero(large_x_series)})"


def significance_stars(p_value: str) -> str:
    """Map a p-value to its conventional significance code, or an empty string if p >= 0.10."""
    return bin_left_closed(
        p_value, [0.001, 0.01, 0.05, 0.10], ["***", "**", "*", ".", ""], missing=""
    )
