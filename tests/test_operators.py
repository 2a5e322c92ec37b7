"""Tests for the distributed operators against NumPy and pandas, on data with skewed keys, ties and nulls."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from riskloom.operators import batches, joins
from riskloom.operators.categories import (
    count_categories,
    profile_categories,
    chi_square_tests,
)
from riskloom.operators.correlation import pearson_matrix, spearman_matrix, compute_vif
from riskloom.operators.describe import describe
from riskloom.operators.distribution import (
    count_column_values,
    with_cumulative_sums,
    event_weight_exprs,
    compute_percentiles,
    value_counts,
)
from riskloom.operators.profiling import (
    Rule,
    count_rule_matches,
    profile_keys,
    missing_profile,
)
from riskloom.operators.ranking import with_row_number
from riskloom.runtime import checkpoint, create_local_df
from tests.support import assert_same_rows, to_pandas, physical_plan


@pytest.fixture(scope="module")
def rows():
    rng, size = np.random.default_rng(1), 3001
    x = np.where(rng.random(size) < 1 / 3, 0.5, rng.normal(size=size).round(2))
    return pd.DataFrame(
        {
            "id": rng.permutation(size),
            "team": np.where(
                rng.random(size) < 0.5, "hot", rng.integers(0, 12, size).astype(str)
            ),
            "x": x,
            "y": np.where(
                rng.random(size) < 0.3, np.nan, 1e6 + x + rng.normal(size=size).round(1)
            ),
            "z": np.where(x == 0.5, rng.integers(0, 3, size), np.nan),
            "empty": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return checkpoint(spark.createDataFrame(pa.Table.from_pandas(rows)).repartition(5))


def test_cumulative_sums_match_pandas(table, rows):
    expected = (
        rows.groupby(["team", "x"])
        .size()
        .rename("n")
        .reset_index()
        .rename(columns={"x": "value"})
    )
    expected["n_below"] = expected.groupby("team").n.cumsum() - expected.n
    expected["n_total"] = expected.groupby("team").n.transform("sum")
    counts = value_counts(table, ["team"], "x", event_weight_exprs(None))
    assert_same_rows(
        with_cumulative_sums(counts, ["team"]), expected, ["team", "value"]
    )


@pytest.mark.parametrize("partitions", [8, 300])
def test_percentiles_are_exact_for_any_partition_count(
    table, rows, setting, partitions
):
    counts = value_counts(table, ["team"], "y", event_weight_exprs(None))
    setting("spark.sql.shuffle.partitions", partitions)
    pcts = {"least": 0, "low": 12.5, "middle": 50, "high": 99.9, "most": 100}
    expected = pd.DataFrame(
        {name: rows.groupby("team").y.quantile(pct / 100) for name, pct in pcts.items()}
    )
    assert_same_rows(
        compute_percentiles(counts, ["team"], pcts), expected.reset_index(), rtol=1e-14
    )


def test_row_numbers_across_partitions(table, rows, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = rows.sort_values(["x", "id"], ascending=[False, True])[["id", "team"]]
    expected["row_rank"] = expected.groupby("team").cumcount() + 1
    expected["group_size"] = expected.groupby("team").id.transform("size")
    assert_same_rows(with_row_number(table, ["team"], [desc("x"), "id"]), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_salts_hot_keys(spark, table, rows, setting, how):
    setting(joins.BROADCAST_BYTES_CONF, 10)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    prices = [("hot", 1), ("3", 2), ("absent", 3)]
    joined = joins.join_lookup(
        table, create_local_df(spark, prices, "team string, price int"), ["team"], how
    )
    assert "SortMergeJoin" in physical_plan(joined)
    actual = to_pandas(joined.withColumn("task", spark_partition_id()))
    assert actual[actual.team == "hot"].task.nunique() > 2
    assert_same_rows(
        actual, rows.merge(pd.DataFrame(prices, columns=["team", "price"]), how), ["id"]
    )


def test_join_audit_detects_fan_out(spark):
    base = spark.range(4)
    audit = joins.audit_left_joins(
        base, {"fine": spark.range(2, 9), "twice": base.union(spark.range(1))}, "id"
    )
    assert [tuple(row) for row in audit.collect()] == [
        ("fine", 7, 4, 4, 4, 2, 50.0),
        ("twice", 4, 4, 5, 4, 4, 100.0),
    ]
    with pytest.raises(joins.GrainError, match="twice"):
        joins.require_same_grain(audit)


def test_sum_batches_tree_aggregates_partial_sums(table, rows, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    count, sums = batches.sum_batches(
        table, lambda batch: [len(batch), np.eye(2) * batch["id"].to_numpy().sum()]
    )
    assert count == len(rows) and (sums == np.eye(2) * rows.id.sum()).all()


@pytest.mark.parametrize(
    ("method", "matrix"), [("pearson", pearson_matrix), ("spearman", spearman_matrix)]
)
def test_correlations_use_pairwise_complete_rows(table, rows, method, matrix):
    columns = ["x", "y", "z", "empty"]
    correlations = (rows.round(9) if method == "spearman" else rows)[columns].corr(
        method
    )
    pairs = [
        (a, b, len(rows[[a, b]].dropna()), correlations.at[a, b])
        for a in columns
        for b in columns
    ]
    assert_same_rows(
        matrix(table, columns),
        pd.DataFrame(pairs, columns=["feature_1", "feature_2", "n_used", method]),
    )


def test_spearman_target_argument_matches_regular_column(table):
    labelled = table.selectExpr("*", "int(x + id % 3 > 1) AS target")
    columns = ["x", "y", "z", "empty"]
    assert_same_rows(
        spearman_matrix(labelled, columns, "target"),
        spearman_matrix(labelled, [*columns, "target"]),
    )


def test_vif_is_null_only_for_constant_and_collinear_columns(table):
    df = table.selectExpr(
        "x", "id", "2 * x - id / 7 AS combined", "1D AS constant", "empty", "z"
    )
    vif = to_pandas(compute_vif(df, df.columns)).set_index("feature").vif
    assert list(vif.dropna().index) == ["z"] and vif["z"] == pytest.approx(1, abs=0.01)


def test_describe_handles_sparse_constant_and_all_null_columns(spark):
    values = [(1, 0.1, 1, 5, None), (2, 0.1, 2, None, None)] + [
        (x, 0.1, None, None, None) for x in (3, 4, 10)
    ]
    df = create_local_df(
        spark, values, "skewed int, constant double, two int, one int, none int"
    )
    columns = [
        "feature",
        "value_count",
        "sum_value",
        "std",
        "skewness",
        "kurtosis",
        "p90",
        "outliers_high",
    ]
    expected = [
        ("skewed", 5, 20, 12.5**0.5, 1.697056275, 3.152, 7.6, 1),
        ("constant", 5, 0.5, 0, 0, 0, 0.1, 0),
        ("two", 2, 3, 0.5**0.5, None, None, 1.9, 0),
        ("one", 1, 5, None, None, None, 5, 0),
        ("none", 0, 0, None, None, None, None, None),
    ]
    assert_same_rows(
        describe(count_column_values(df, df.columns)),
        pd.DataFrame(expected, columns=columns),
    )


def test_category_ties_follow_code_point_order(spark):
    df = create_local_df(
        spark,
        [(text,) for text in ["b", "b", "B", "B", "～", "\U0001f600", None]],
        "t string",
    )
    profile = profile_categories(count_categories(df, ["t"])).first()
    assert (profile.mode_value, profile.top3, profile.missing_count) == (
        "B",
        "B (2) | b (2) | ～ (1)",
        1,
    )


def test_continuity_correction_is_optional(spark):
    contingency_rows = [("f", "a", 30, 20), ("f", "b", 30, 10)]
    counts = create_local_df(
        spark, contingency_rows, "feature string, category string, n int, events int"
    )
    assert chi_square_tests(counts, yates=False).first().chi2 == pytest.approx(
        4 * 5**2 / 15
    )
    assert chi_square_tests(counts, yates=True).first().chi2 == pytest.approx(
        4 * 4.5**2 / 15
    )


def test_profiles_return_zero_count_rows_for_empty_table(table):
    empty_df = table.where("id < 0")
    assert missing_profile(empty_df).collect() == [
        (name, 0, 0, None) for name in table.columns
    ]
    assert profile_keys(empty_df, ["id", "absent"]).collect() == [
        ("id", 0, 0, None, 0, 0, None, True)
    ]
    assert count_rule_matches(empty_df, [Rule("large", "x > 1")]).collect() == [
        ("large", "review", 0, 0, None)
    ]
    stats = describe(count_column_values(empty_df, ["x"]), ["x"])
    assert stats.select("feature", "value_count", "mean").collect() == [("x", 0, None)]


def test_large_partial_sums_are_merged_before_collect(spark, monkeypatch):
    table, collected = spark.range(0, 12, 1, 6), []
    original_collect = type(table).collect
    monkeypatch.setattr(
        type(table),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    [sums] = batches.sum_batches(table, lambda batch: [np.full((400, 400), len(batch))])
    assert (sums == 12).all() and list(map(len, collected)) == [1]
