"""Tests for the explanatory logistic models against dense, row-level reference fits."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from riskloom.models.inference import SegmentDesign
from riskloom.plans.diagnostics import explanatory
from riskloom.plans.diagnostics.explanatory import (
    CORE_VARIABLES,
    MODEL_SPECS,
    REFERENCE_LEVELS,
)
from riskloom.runtime import create_local_df
from tests.portfolio import LABELLED
from tests.support import (
    assert_same_rows,
    reference_chi_square_p_value,
    fit_logit,
    to_pandas,
    log_loss,
    normal_p,
    pooled,
    read_report,
    reference_roc_auc,
    covers_jobs,
    sigmoid,
    with_intercept,
)


def fit_reference_model(segments, target, variables, preferred_levels=REFERENCE_LEVELS):
    design = np.ones((len(target), 1))
    terms = []
    roles = {}
    references = {}
    for variable in variables:
        labels = segments[variable]
        levels = sorted(set(labels))
        preferred_level = preferred_levels.get(variable)
        references[variable] = (
            preferred_level
            if preferred_level in levels
            else max(levels, key=list(labels).count)
        )
        for level in levels:
            augmented = np.column_stack([design, labels == level])
            if level == references[variable]:
                roles[variable, level] = "reference"
            elif len(set(target[labels == level])) == 1:
                roles[variable, level] = "separated"
            elif np.linalg.matrix_rank(augmented.T @ augmented) == design.shape[1]:
                roles[variable, level] = "dependent"
            else:
                roles[variable, level], design = "kept", augmented
                terms.append((variable, level))
    beta = fit_logit(design, target)
    prob = sigmoid(design @ beta)
    covariance = np.linalg.inv(design.T @ (design * (prob * (1 - prob))[:, None]))
    leverage = prob * (1 - prob) * np.einsum("ij,jk,ik->i", design, covariance, design)
    influence = design * ((target - prob) / (1 - leverage))[:, None] @ covariance
    return SimpleNamespace(
        design=design,
        terms=terms,
        roles=roles,
        references=references,
        beta=beta,
        ordinary=covariance,
        robust=influence.T @ influence,
        likelihood=-len(target) * log_loss(target, prob),
    )


@pytest.fixture(scope="module")
def dataset(defined):
    return defined("diagnostic_dataset").merge(defined("customer_master"))


@pytest.fixture(scope="module")
def segments(dataset):
    return (
        dataset.filter(like="diag_").select_dtypes("object").apply(pooled, min_rows=50)
    )


@pytest.fixture(scope="module")
def target(dataset):
    return dataset.target.to_numpy()


@pytest.fixture(scope="module")
def models(segments, target):
    return {
        name: fit_reference_model(segments, target, variables)
        for name, variables in MODEL_SPECS.items()
    }


def assert_rows_close(actual, expected, key):
    assert_same_rows(
        actual,
        pd.DataFrame(expected, columns=actual.columns),
        list(actual)[:key],
        rtol=1e-6,
        atol=1e-8,
    )


@covers_jobs(explanatory.logit_design_audit)
def test_design_audit(result, output, segments, target, models):
    rows = []
    for (variable, level), role in models["core_underpayment"].roles.items():
        outcomes = target[segments[variable] == level]
        rows.append(
            (
                variable,
                list(REFERENCE_LEVELS).index(variable) + 1,
                level,
                len(outcomes),
                outcomes.sum(),
                role,
            )
        )
    assert "dependent" in [row[-1] for row in rows]
    assert_rows_close(result, rows, key=3)
    ranks = read_report(output, "design_rank").set_index("design")
    assert ranks.is_full_rank.to_dict() == {"all_indicators": False, "kept": True}


@covers_jobs(explanatory.logit_fit_statistics)
def test_fit_statistics(result, output, target, models):
    n, rows = LABELLED, []
    null_loglik = -n * log_loss(target, np.full(n, target.mean()))
    for name, model in models.items():
        k, loglik = len(model.beta), model.likelihood
        lr_chi2 = 2 * (loglik - null_loglik)
        cox_snell = 1 - np.exp(-2 * (loglik - null_loglik) / n)
        criteria = (
            2 * k - 2 * loglik,
            k * np.log(n) - 2 * loglik,
            lr_chi2,
            reference_chi_square_p_value(lr_chi2, k - 1),
        )
        pseudo_r2 = (
            1 - loglik / null_loglik,
            cox_snell,
            cox_snell / (1 - np.exp(2 * null_loglik / n)),
        )
        rows.append((name, n, k, loglik, null_loglik, *criteria, *pseudo_r2))
    assert_rows_close(result, rows, key=1)
    assert read_report(output, "logit_fit_status").converged.all()


@covers_jobs(explanatory.logit_odds_ratios)
def test_odds_ratios_with_robust_intervals(result, models):
    rows = []
    for name, model in models.items():
        std_errors = np.sqrt(np.diag(model.robust))
        for term, beta, std_error in zip(
            [("Intercept",) * 2, *model.terms], model.beta, std_errors, strict=True
        ):
            odds_ratios = np.exp(
                [beta, beta - 1.959964 * std_error, beta + 1.959964 * std_error]
            )
            z_test = beta / std_error, normal_p(beta / std_error)
            rows.append(
                (
                    name,
                    *term,
                    model.references.get(term[0]),
                    beta,
                    std_error,
                    *z_test,
                    *odds_ratios,
                )
            )
    assert_rows_close(result.drop(columns="significance"), rows, key=3)


@covers_jobs(explanatory.logit_wald_tests)
def test_wald_tests(result, models):
    rows = []
    for name, model in models.items():
        for variable, reference in model.references.items():
            indices = [
                i for i, term in enumerate(model.terms, 1) if term[0] == variable
            ]
            chi2 = model.beta[indices] @ np.linalg.solve(
                model.robust[np.ix_(indices, indices)], model.beta[indices]
            )
            rows.append(
                (
                    name,
                    variable,
                    reference,
                    len(indices),
                    chi2,
                    reference_chi_square_p_value(chi2, len(indices)),
                )
            )
    assert_rows_close(result, rows, key=2)


@covers_jobs(explanatory.logit_marginal_effects)
def test_marginal_effects(result, models):
    rows = []
    for name, model in models.items():
        for i, (variable, level) in enumerate(model.terms, 1):
            reference_logits = model.design @ (
                model.beta * [True, *(term[0] != variable for term in model.terms)]
            )
            effect = sigmoid(reference_logits + model.beta[i]) - sigmoid(
                reference_logits
            )
            summary = effect.mean(), np.median(effect), effect.min(), effect.max()
            rows.append(
                (name, variable, level, model.references[variable], LABELLED, *summary)
            )
    assert_rows_close(result, rows, key=3)


@covers_jobs(explanatory.segment_dummy_vif)
def test_variance_inflation_of_indicators(result, output, segments):
    dummies = pd.concat(
        {
            v: pd.get_dummies(segments[v], drop_first=True, dtype=float)
            for v in CORE_VARIABLES
        },
        axis=1,
    )
    rows = []
    for term, values in dummies.items():
        predictors = with_intercept(dummies.drop(columns=[term]))
        tolerance = (
            values - predictors @ np.linalg.lstsq(predictors, values)[0]
        ).var() / values.var()
        rows.append(
            (
                *term,
                1 / tolerance,
                tolerance,
                "Low" if tolerance > 0.2 else "Moderate" if tolerance > 0.1 else "High",
            )
        )
    assert_rows_close(result, rows, key=2)
    assert len(read_report(output, "high_vif_indicators")) == sum(
        row[-1] != "Low" for row in rows
    )


@covers_jobs(explanatory.nested_logit_comparison)
def test_nested_models(result, output, dataset, segments, target):
    segments = segments.assign(
        burdened_and_late=(dataset.app_annuity_income_ratio > 0.2)
        & (dataset.inst_late_payment_rate > 0.1),
        bureau_balance_known=dataset.has_bureau_balance_history == 1,
        bureau_balance_overdue=dataset.bb_overdue_month_count > 0,
    )
    variables = {"M0": []}
    fits = {"M0": fit_reference_model(segments, target, [])}
    null_loglik = fits["M0"].likelihood
    rows = [("M0", 1, null_loglik, 2 - 2 * null_loglik, 0, None, None, None)]
    for name, (parent, block) in explanatory.NESTED_BLOCKS.items():
        variables[name] = [*variables[parent], *block]
        fit = fits[name] = fit_reference_model(segments, target, variables[name])
        k = len(fit.beta)
        chi2 = 2 * (fit.likelihood - fits[parent].likelihood)
        lr_test = (
            chi2,
            k - len(fits[parent].beta),
            reference_chi_square_p_value(chi2, k - len(fits[parent].beta)),
        )
        rows.append(
            (
                name,
                k,
                fit.likelihood,
                2 * k - 2 * fit.likelihood,
                1 - fit.likelihood / null_loglik,
                *lr_test,
            )
        )
    assert_rows_close(result, rows, key=1)
    aucs = read_report(output, "nested_model_metrics").set_index("model_id").roc_auc
    assert (aucs["M0"], aucs["M4"]) == pytest.approx(
        (0.5, reference_roc_auc(target, fits["M4"].design @ fits["M4"].beta))
    )


@covers_jobs(explanatory.external_score_robustness)
def test_odds_ratios_with_external_scores(result, dataset, segments, target, models):
    quintiles = {}
    for name, scores in dataset.filter(regex="^ext_source").items():
        quintile = 1 + np.searchsorted(scores.quantile([0.2, 0.4, 0.6, 0.8]), scores)
        quintiles[name] = pooled(
            ("Q" + pd.Series(quintile).astype(str)).where(scores.notna(), "Missing"), 50
        )
    preferred_levels = REFERENCE_LEVELS | dict.fromkeys(quintiles, "Q5")
    model = fit_reference_model(
        segments.assign(**quintiles),
        target,
        [*CORE_VARIABLES, *quintiles],
        preferred_levels,
    )
    core_odds_ratios = dict(
        zip(models["core"].terms, np.exp(models["core"].beta[1:]), strict=True)
    )
    rows = []
    for term, beta, std_error in zip(
        model.terms, model.beta[1:], np.sqrt(np.diag(model.ordinary))[1:], strict=True
    ):
        odds_ratios = np.exp(
            [beta, beta - 1.959964 * std_error, beta + 1.959964 * std_error]
        )
        rows.append(
            (
                *term,
                *odds_ratios,
                normal_p(beta / std_error),
                core_odds_ratios.get(term),
            )
        )
    assert_rows_close(result, rows, key=2)


def test_model_with_separation_reports_limiting_log_likelihood(spark):
    outcomes = {"safe": [0] * 60, "mixed": [0, 1] * 30, "lost": [1] * 50}
    df = create_local_df(
        spark,
        [(label, y) for label, ys in outcomes.items() for y in ys],
        "band string, y int",
    )
    design = SegmentDesign(df, "y", {"band": "absent"})
    assert dict(design.audit().select("level", "dummy_role").collect()) == {
        "lost": "separated",
        "mixed": "reference",
        "safe": "separated",
    }
    fitted = SegmentDesign(df.where("band <> 'lost'"), "y", {"band": "safe"}).fit(
        {"only": ["band"]}
    )
    statistics = fitted.fit_statistics().first()
    assert not statistics.converged and statistics.log_likelihood == pytest.approx(
        60 * np.log(0.5), abs=1e-7
    )
    assert list(to_pandas(fitted.odds_ratios(fitted.robust_covariances())).level) == [
        "Intercept",
        "mixed",
    ]
