"""Check statistical test, correlation and sketch jobs against brute-force results on the portfolio's master table."""

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.descriptive import tables as descriptive
from riskloom.plans.diagnostics import explanatory, risk
from riskloom.plans.master.audit import master_validation
from riskloom.plans.quality import profiles
from riskloom.sources.schemas import RAW_TABLES
from tests.portfolio import LABELLED, NEW
from tests.support import (
    assert_same_rows,
    reference_chi_square_p_value,
    correlation_p,
    to_pandas,
    kolmogorov_p,
    reference_ks_statistic,
    normal_p,
    reference_roc_auc,
    covers_jobs,
    with_intercept,
)


@pytest.fixture(scope="module")
def master(defined):
    return defined("customer_master").query("is_train == 1").set_index("sk_id_curr")


@pytest.fixture(scope="module")
def numbers(master):
    return master.select_dtypes("number")


@pytest.fixture(scope="module")
def well_filled_continuous(numbers):
    return [
        name
        for name, x in numbers.items()
        if not x.dropna().isin([0, 1]).all() and x.isna().mean() <= 0.6
    ]


@pytest.fixture(scope="module")
def ranking(numbers):
    rows = []
    for name, values in numbers.drop(columns="target").items():
        values = values.dropna()
        if len(values) >= 30 and values.round(9).nunique() > 1:
            pearson = values.corr(numbers.target)
            spearman = values.round(9).rank().corr(numbers.target)
            rows.append(
                (name, len(values), 100 * len(values) / LABELLED, pearson, spearman)
            )
    rows.sort(key=lambda row: (-round(abs(row[-1]), 5), row[0]))
    ranking_df = pd.DataFrame(
        rows, columns=["feature", "n_used", "coverage_pct", "pearson", "spearman"]
    )
    return ranking_df.assign(driver_rank=ranking_df.index + 1)


def reference_chi_square(labels, target, correction=0.0):
    observed = pd.crosstab(labels, target).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return (
        np.maximum(np.abs(observed - expected) - correction, 0) ** 2 / expected
    ).sum(), len(observed) - 1


@covers_jobs(descriptive.target_correlation_ranking)
def test_target_correlation_ranking(result, ranking):
    labels = ["negligible", "very_weak", "weak", "moderate", "strong"]
    strength = pd.cut(
        ranking.spearman.abs(), [0, 0.05, 0.1, 0.2, 0.3, 2], right=False, labels=labels
    ).astype(str)
    p_values = list(map(correlation_p, ranking.pearson, ranking.n_used))
    assert_same_rows(
        result,
        ranking.assign(strength=strength, pearson_p_value=p_values),
        rtol=1e-7,
        atol=1e-14,
    )


@covers_jobs(descriptive.top_driver_spearman_matrix)
def test_top_driver_spearman_matrix(result, numbers, ranking, well_filled_continuous):
    selected_cols = [
        *ranking.feature[ranking.feature.isin(well_filled_continuous)][:25],
        "target",
    ]
    expected = (
        numbers[selected_cols]
        .round(9)
        .corr("spearman")
        .rename_axis("feature_1")
        .reset_index()
    )
    expected = expected.melt("feature_1", var_name="feature_2", value_name="spearman")
    assert_same_rows(result, expected)


@covers_jobs(descriptive.multicollinearity_pairs)
def test_multicollinearity_pairs(result, numbers, well_filled_continuous):
    pairs = numbers[well_filled_continuous].corr().stack()
    expected = [
        (a, b, len(numbers[[a, b]].dropna()), r)
        for (a, b), r in pairs.items()
        if a < b and abs(r) >= 0.8
    ]
    assert len(expected) > 20
    expected = pd.DataFrame(
        expected, columns=["feature_1", "feature_2", "n_used", "pearson"]
    )
    assert_same_rows(result, expected)


@covers_jobs(descriptive.categorical_default_screening)
def test_categorical_default_screening(result, master):
    expected, n = [], LABELLED
    for feature, labels in master.select_dtypes("object").fillna("Missing").items():
        chi2, dof = reference_chi_square(labels, master.target)
        v = np.sqrt(
            max(0, chi2 / n - dof / (n - 1))
            / min(1 - 1 / (n - 1), dof - dof**2 / (n - 1))
        )
        target_by_category = master.target.groupby(labels.rename("category"))
        rates = target_by_category.agg(
            customers="size", defaults="sum", default_rate="mean"
        )
        test_stats = {
            "chi2": chi2,
            "dof": dof,
            "p_value": reference_chi_square_p_value(chi2, dof),
            "cramers_v": v,
        }
        expected.append(
            rates.assign(
                feature=feature, reliable=rates.customers >= 100, **test_stats
            ).reset_index()
        )
    assert_same_rows(result, pd.concat(expected), ["feature", "category"])


@covers_jobs(risk.segment_chi_square_tests)
def test_segment_chi_square_tests(result, defined):
    dataset = defined("diagnostic_dataset")
    expected = []
    for variable, labels in dataset.filter(regex="_(group|type)$").items():
        chi2, dof = reference_chi_square(
            labels, dataset.target, 0.5 * (labels.nunique() == 2)
        )
        v = np.sqrt(chi2 / LABELLED)
        strength = ["Very weak", "Weak", "Moderate", "Strong"][
            np.searchsorted([0.05, 0.1, 0.2], v, "right")
        ]
        expected.append(
            (
                variable,
                LABELLED,
                dof + 1,
                chi2,
                dof,
                reference_chi_square_p_value(chi2, dof),
                v,
                strength,
            )
        )
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns), atol=0)


@covers_jobs(risk.numeric_rank_tests)
def test_numeric_rank_tests(result, master, defined):
    scored_df = master.join(defined("risk_signal_scores").set_index("sk_id_curr"))
    expected = []
    for variable in result.variable:
        values, target = scored_df[[variable, "target"]].dropna().to_numpy().T
        bad = values[target == 1]
        good = values[target == 0]
        n = len(values)
        n_pairs = len(bad) * len(good)
        ties = np.unique(values.round(9), return_counts=True)[1].astype(float)
        auc = reference_roc_auc(target, values.round(9))
        ks = reference_ks_statistic(target, values.round(9))
        z = (abs(auc - 0.5) * n_pairs - 0.5) / np.sqrt(
            n_pairs / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
        )
        label = ["Very small", "Small", "Medium", "Large"][
            np.searchsorted([0.147, 0.33, 0.474], abs(2 * auc - 1))
        ]
        class_stats = (
            len(bad),
            len(good),
            bad.mean(),
            good.mean(),
            np.median(bad),
            np.median(good),
        )
        test_stats = (
            auc,
            2 * auc - 1,
            normal_p(max(z, 0)),
            ks,
            kolmogorov_p(ks * np.sqrt(n_pairs / n)),
        )
        expected.append((variable, *class_stats, *test_stats, label))
    assert len(result) == 16
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), rtol=1e-8, atol=1e-15
    )


@covers_jobs(descriptive.numeric_default_association)
def test_point_biserial_association(result, master):
    assert set(result.feature) == set(descriptive.MAIN_VARIABLES)
    for row in result.itertuples():
        values, target = master[[row.feature, "target"]].dropna().to_numpy().T
        r = np.corrcoef(values, target)[0, 1]
        mean_diff = values[target == 1].mean() - values[target == 0].mean()
        assert (
            row.point_biserial,
            row.point_biserial_p_value,
            row.mean_difference,
            row.ks_statistic,
        ) == pytest.approx(
            (
                r,
                correlation_p(r, len(values)),
                mean_diff,
                reference_ks_statistic(target, values.round(9)),
            )
        )


@covers_jobs(explanatory.continuous_feature_vif)
def test_continuous_feature_vif(result, master):
    features = master[list(explanatory.VIF_FEATURES)]
    imputed_df = features.fillna(features.median())
    expected = []
    for name, values in imputed_df.items():
        design_matrix = with_intercept(
            (imputed_df / imputed_df.std()).drop(columns=name)
        )
        vif = (
            values.var()
            / (values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]).var()
        )
        expected.append(
            (
                name,
                features[name].isna().mean(),
                vif,
                "ok" if vif < 5 else "review/drop_or_group",
            )
        )
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


@covers_jobs(risk.diagnostic_feature_catalog)
def test_diagnostic_feature_catalog(result, master, defined):
    features = (
        defined("diagnostic_dataset").set_index("sk_id_curr").drop(columns="target")
    )
    features = features.join(master[list(risk.COMPARED_COLUMNS)]).round(9)
    expected = pd.DataFrame(
        {"missing_count": features.isna().sum(), "unique_count": features.nunique()}
    )
    assert_same_rows(result, expected.rename_axis("feature").reset_index())
    assert (result.missing_treatment == "median fill").equals(result.missing_count > 0)


def test_master_table_passes_validation(spark, portfolio):
    checks = to_pandas(master_validation(spark, portfolio))
    assert set(checks.status) == {"pass"}
    assert list(checks.value) == [
        LABELLED + NEW,
        LABELLED + NEW,
        LABELLED,
        NEW,
        LABELLED,
        0,
    ]


def test_approx_key_cardinality_is_within_five_percent(spark, portfolio):
    tables = {
        name: pd.read_parquet(f"{portfolio}/{name}.parquet") for name in RAW_TABLES
    }
    estimates = profiles.approx_key_cardinality(spark, portfolio).collect()
    assert len(estimates) == 16
    for row in estimates:
        source_tables = [
            table for name, table in tables.items() if row.table_name in (name, "all")
        ]
        keys = pd.concat(
            table[row.key_column] for table in source_tables if row.key_column in table
        ).dropna()
        assert row.key_rows == len(keys) and row.approx_unique == pytest.approx(
            keys.nunique(), rel=0.05
        )


def test_approx_percentiles_are_within_rank_error(spark, portfolio):
    profile = profiles.approx_amount_percentiles(spark, portfolio).collect()
    assert len(profile) == 13
    for row in profile:
        values = pd.read_parquet(f"{portfolio}/{row.table_name}.parquet")[
            row.column_name
        ]
        values = values[np.isfinite(values)]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in {
            "p1": 0.01,
            "p25": 0.25,
            "p50": 0.5,
            "p95": 0.95,
            "p999": 0.999,
        }.items():
            assert (values < row[name]).sum() <= (quantile + 0.0005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.0005) * len(values) - 1
