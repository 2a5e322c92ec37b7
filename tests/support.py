"""Comparison helpers and brute-force reference statistics implemented independently of the library."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from riskloom.definitions import get_sql_definition

# Marker that selects the job used by a test's `result` and `output` fixtures.
covers_jobs = pytest.mark.job.with_args


def run_reference_sql(name, data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def to_pandas(table):
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pandas() if isinstance(table, pa.Table) else pd.DataFrame(table)


def assert_same_rows(actual, expected, key=None, rtol=1e-9, atol=1e-11):
    """Assert that rows match on the expected columns, ignoring row order. Rows are aligned by sorting on ``key``."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    key = key or [name for name in expected if expected[name].dtype.kind != "f"][:4]
    actual, expected = (
        df[list(expected)]
        .sort_values(key, ignore_index=True)
        .map(lambda cell: np.nan if cell is None else cell)
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_exact=False, rtol=rtol, atol=atol
    )


def read_report(folder, name):
    """Read a CSV report's part files into a single pandas DataFrame."""
    part_files = sorted(Path(folder, f"{name}.csv").glob("part-*"))
    return pd.concat([pd.read_csv(path) for path in part_files], ignore_index=True)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_roc_auc(target, score):
    target = np.asarray(target)
    score = np.asarray(score)
    return (np.sign(score[target == 1][:, None] - score[target == 0]).mean() + 1) / 2


def reference_ks_statistic(target, score):
    target = np.asarray(target)
    score = np.asarray(score)
    at_or_below = score[:, None] <= np.unique(score)
    return np.abs(
        at_or_below[target == 1].mean(axis=0) - at_or_below[target == 0].mean(axis=0)
    ).max()


def normal_p(z):
    return math.erfc(abs(z) / math.sqrt(2))


def reference_chi_square_p_value(statistic, dof):
    """Compute the chi-square p-value using the finite series for integer degrees of freedom."""
    half_stat = max(statistic, 1e-300) / 2
    orders = np.arange(dof % 2 / 2, dof / 2 - 0.5)
    series_sum = sum(
        math.exp(order * math.log(half_stat) - half_stat - math.lgamma(order + 1))
        for order in orders
    )
    p_value = series_sum + dof % 2 * math.erfc(math.sqrt(half_stat))
    return p_value if p_value >= 1e-300 else 0.0


def correlation_p(correlation, size):
    """Compute the two-sided p-value of a correlation by numerically integrating its null density."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_tail(start):
        points = start + (1 - start) * (nodes + 1) / 2
        return (1 - start) * weights @ (1 - points**2) ** ((size - 4) / 2)

    return integrate_tail(abs(correlation)) / integrate_tail(0)


def kolmogorov_p(scaled_gap):
    return sum(
        2 * (-1) ** (k - 1) * math.exp(-2 * (k * scaled_gap) ** 2)
        for k in range(1, 5000)
    )


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def log_loss(target, probs, weights=None):
    return np.average(
        -np.log(np.where(np.asarray(target) == 1, probs, 1 - probs)), weights=weights
    )


def balanced_weights(target):
    return np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean()))


def fit_logit(design, target, ridge=0.0, weights=1.0):
    """Fit a logistic regression with Newton's method, damping the initial steps.

    ``design`` must be a dense matrix whose first column is the intercept.
    """
    beta = np.zeros(design.shape[1])
    penalty = np.diag([0.0] + [ridge] * (len(beta) - 1))
    for iteration in range(30):
        probs = sigmoid(design @ beta)
        information = (
            design.T @ (design * (weights * probs * (1 - probs))[:, None]) + penalty
        )
        gradient = design.T @ (weights * (target - probs)) - penalty @ beta
        beta += np.linalg.solve(information + 1e-9 * np.eye(len(beta)), gradient) * (
            0.5 if iteration < 6 else 1
        )
    return beta


def pooled(labels, min_rows):
    return labels.where(labels.map(labels.value_counts()) >= min_rows, "Other rare")


def indicators(labels, is_fit, min_rows=50):
    """One-hot encode labels using categories from the fit split. Unseen categories encode as all zeros."""
    category_map = dict(
        zip(labels[is_fit], pooled(labels[is_fit], min_rows), strict=True)
    )
    return pd.get_dummies(labels.map(category_map), dtype=float)


def with_intercept(*blocks):
    return np.column_stack([np.ones(len(blocks[0])), *blocks])
