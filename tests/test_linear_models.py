"""Tests that linear models converge to the optimum and that preprocessing is fitted on the fit split only."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from riskloom.models import encoding, newton
from riskloom.models.design import FeatureTable
from riskloom.plans.diagnostics import comparison
from riskloom.plans.scoring import preparation
from riskloom.runtime import create_local_df
from tests.portfolio import LABELLED, NEW
from tests.support import (
    balanced_weights,
    fit_logit,
    to_pandas,
    indicators,
    log_loss,
    pooled,
    read_report,
    covers_jobs,
    sigmoid,
    with_intercept,
)


@pytest.fixture(scope="module")
def inputs(defined):
    return (
        defined("customer_master")
        .merge(defined("model_input_features"))
        .set_index("sk_id_curr")
        .sort_index()
    )


@pytest.fixture(scope="module")
def segments(defined):
    return defined("diagnostic_dataset").set_index("sk_id_curr").sort_index()


def index_by_applicant(scores):
    return to_pandas(scores).set_index("sk_id_curr").sort_index()


def standardise_inputs(inputs, is_fit):
    """Return one-hot encoded categoricals and imputed, standardised numerics, keyed by input feature."""
    blocks = {}
    for name, values in inputs.drop(columns="target").items():
        if values.dtype == object:
            blocks[name] = indicators(values.fillna("Missing"), is_fit)
        elif values[is_fit].nunique() > 1:
            imputed = values.fillna(values[is_fit].median())
            blocks[name] = (
                (imputed - imputed[is_fit].mean()) / imputed[is_fit].std(ddof=0)
            ).to_frame()
    return pd.concat(blocks, axis=1)


def prepare_segment_data(scores, segments):
    """Validate the scores and return the fit split's scores by model, its targets and a design matrix builder."""
    scores = to_pandas(scores)
    assert (
        scores.groupby("sk_id_curr").split_name.nunique() == 1
    ).all() and scores.score.between(1e-6, 1 - 1e-6).all()
    is_fit = scores.groupby("sk_id_curr").split_name.first() == "fit"
    for _, class_is_fit in is_fit.groupby(segments.target):
        assert (~class_is_fit).sum() == int(len(class_is_fit) / 4 + 0.5)

    def build_design_matrix(variables):
        return with_intercept(
            *(indicators(segments[name], is_fit)[is_fit] for name in variables)
        )

    scores_by_model = scores.pivot(
        index="sk_id_curr", columns="model_name", values="score"
    )
    return (
        scores_by_model[is_fit],
        segments.target[is_fit].to_numpy(),
        build_design_matrix,
    )


@covers_jobs(comparison.specification_comparison)
def test_each_specification_minimises_log_loss(result, output, segments):
    fitted, target, build_design = prepare_segment_data(result, segments)
    main = comparison.MAIN_EFFECTS
    full_specs = {
        "full": main,
        "full_balanced": main,
        "full_interactions": [*main, *segments.filter(like="_int_")],
    }
    for name, variables in (comparison.FEATURE_BLOCKS | full_specs).items():
        matrix = build_design(variables)
        weights = (
            balanced_weights(target) if "balanced" in name else np.ones(len(target))
        )
        min_loss = log_loss(
            target,
            sigmoid(matrix @ fit_logit(matrix, target, weights=weights)),
            weights,
        )
        assert log_loss(target, fitted[name], weights) == pytest.approx(
            min_loss, abs=1e-4
        )
    assert np.allclose(fitted.null_baseline, target.mean())
    by_segment = fitted.affordability.groupby(
        [segments.diag_credit_income_group, segments.diag_annuity_income_group]
    )
    assert by_segment.nunique().max() == 1

    report = read_report(output, "specification_comparison")
    assert len(report) == 8 and report.roc_auc.is_monotonic_decreasing
    assert np.allclose(
        report.aic, 2 * report.parameter_count + 2 * report.n * report.log_loss
    )


@covers_jobs(comparison.model_family_comparison)
def test_each_model_family_satisfies_optimality_conditions(result, segments):
    fitted, target, build_design = prepare_segment_data(result, segments)
    matrix = build_design([*comparison.MAIN_EFFECTS, *segments.filter(like="_int_")])

    least_squares = np.clip(matrix @ np.linalg.lstsq(matrix, target)[0], 1e-6, 1 - 1e-6)
    assert np.allclose(fitted.linear_probability, least_squares, atol=1e-6)
    for name, ridge, weights in [
        ("logit", 0, 1.0),
        ("ridge", 1, 1.0),
        ("weighted_ridge", 1, balanced_weights(target)),
    ]:
        assert np.allclose(
            fitted[name],
            sigmoid(matrix @ fit_logit(matrix, target, ridge, weights)),
            atol=0.005,
        )

    normal = NormalDist()
    inverse_link_derivatives = {
        "probit": fitted.probit.map(lambda p: normal.pdf(normal.inv_cdf(p))),
        "cloglog": -(1 - fitted.cloglog) * np.log(1 - fitted.cloglog),
    }
    for name, derivative in inverse_link_derivatives.items():
        std = np.sqrt(fitted[name] * (1 - fitted[name]))
        scaled = matrix * (derivative / std).to_numpy()[:, None]
        residual = (target - fitted[name]) / std
        assert (
            np.sum((scaled @ np.linalg.lstsq(scaled, residual)[0]) ** 2) / len(target)
            < 1e-4
        )

    for name, l1, l2 in [("lasso", 1, 0), ("elastic_net", 0.5, 0.5)]:
        beta = lookahead = np.zeros(matrix.shape[1])
        lr = 4 / np.linalg.norm(matrix, 2) ** 2
        is_slope = np.arange(len(beta)) > 0
        for step in range(6000):
            updated = lookahead - lr * (
                matrix.T @ (sigmoid(matrix @ lookahead) - target)
                + l2 * is_slope * lookahead
            )
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - lr * l1 * is_slope, 0
            )
            beta, lookahead = thresholded, thresholded + step / (step + 3) * (
                thresholded - beta
            )
        assert np.allclose(fitted[name], sigmoid(matrix @ beta), atol=0.005)


def compute_woe_values(values, target, is_fit):
    if values.dtype == object:
        labels = values.fillna("Missing")
        bins = labels.where(labels.isin(pooled(labels[is_fit], 100)), "Other rare")
    else:
        values = values.round(9)
        ordered = np.sort(values[is_fit].dropna())
        edges = np.unique(
            np.interp(
                np.arange(11) * (len(ordered) - 1) / 10,
                np.arange(len(ordered)),
                ordered,
            )
        )
        bins = (
            values
            if len(edges) < 3
            else pd.Series(np.maximum(np.searchsorted(edges, values), 1), values.index)
        )
        bins = bins.where(values.between(edges[0], edges[-1]), 1e18)
    counts = pd.crosstab(bins[is_fit], target[is_fit])
    shares = (counts + 0.5) / (counts.sum() + 1)
    return bins.map(
        np.log(shares[1] / shares[0]).where(counts.sum(axis=1) > 1, 0)
    ).fillna(0)


@covers_jobs(preparation.compact_svd_features)
def test_svd_features_match_dense_svd(result, output, inputs, defined):
    train, columns = inputs[inputs.is_train == 1], []
    for row in defined("f_test_feature_selection").query("selected").itertuples():
        values = train[row.feature]
        if values.dtype == object:
            columns.append(pooled(values.fillna("Missing"), 100) == row.level)
        else:
            columns.append(values.fillna(values.median()))
    matrix = np.column_stack(columns).astype(float)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)

    assert list(result.component) == list(range(1, 81))
    assert np.allclose(result.singular_value, singular_values[:80], rtol=1e-6)
    assert np.allclose(
        result.energy_share, singular_values[:80] ** 2 / (matrix**2).sum()
    )
    actual = (
        pd.read_parquet(output / "compact_features.parquet")
        .set_index("sk_id_curr")
        .filter(like="component_")
    )
    expected = (left_vectors - left_vectors.mean(axis=0)) / left_vectors.std(axis=0)
    assert len(actual) == LABELLED + NEW
    assert np.allclose(actual.loc[train.index].abs(), abs(expected[:, :80]), atol=1e-4)


@pytest.mark.parametrize("most_listed", [100, 1])
def test_encoder_pools_rare_categories_and_ignores_unseen(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(encoding, "LISTED_UNSEEN", most_listed)
    fit_rows = [
        (0, "common", 1.0),
        (1, "common", 3.0),
        (0, "rare", None),
        (1, None, 8.0),
    ]
    test_rows = [
        (None, "common", None),
        (None, "rare", -16.0),
        (None, "new", 0.0),
        (None, "newer", 0.0),
    ]
    values = [(i, *row, 5) for i, row in enumerate(fit_rows + test_rows)]
    df = create_local_df(
        spark, values, "id int, y int, t string, x double, constant int"
    )
    design = encoding.FeatureEncoder(FeatureTable.pack(df, "id", "y")).design(
        encoding.Scaling.MAX_ABS, min_rows=2
    )
    assert design.layout.terms == [("x", ""), ("t", "Other rare"), ("t", "common")]
    encoded = to_pandas(design.rows.where("split_name = 'test'").orderBy("id"))
    assert list(map(list, encoded.indicators)) == [[1], [0], [-1], [-1]]
    assert list(map(list, encoded.numbers)) == [[3 / 8], [-2], [0], [0]]


def test_minimise_isolates_failures_per_problem():
    def evaluate(points):
        return {
            name: (
                np.nan if name == "broken" else ((point - 50) ** 2).sum(),
                2 * (point - 50),
                2 * np.eye(1),
            )
            for name, point in points.items()
        }

    optima, errors = newton.minimise(
        dict.fromkeys(["broken", "far"], newton.OptimisationProblem(np.zeros(1))),
        evaluate,
        1e-12,
    )
    assert (
        list(errors) == ["broken"]
        and optima["far"].converged
        and optima["far"].point == pytest.approx([50])
    )
