"""Explanatory logistic regressions on segment variables, with hypothesis tests and effect sizes.

Applicants with the same segments are first aggregated into one weighted covariate pattern. The patterns
stay distributed; fits, robust covariances and marginal effects are all computed as sums over them.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.evaluation.scores import CURVE_EPSILON, clip_probability
from riskloom.functions.expressions import (
    array,
    finite_or_null,
    literal,
    logistic,
    quote_identifier,
    total,
)
from riskloom.functions.tails import (
    chi_square_p_value,
    normal_two_sided_p_value,
    significance_stars,
)
from riskloom.models.design import (
    FIT,
    DesignMatrix,
    DesignLayout,
    Level,
    collect_levels,
    level_index_array_expr,
)
from riskloom.models.linear import (
    LinearFits,
    LinearSpec,
    fit_linear,
    score_linear_models,
    compute_weighted_gram,
)
from riskloom.models.losses import LOGIT
from riskloom.models.newton import INFERENCE_TOLERANCE, pseudo_inverse
from riskloom.operators.batches import sum_batches
from riskloom.operators.categories import count_categories, pool_rare_categories
from riskloom.operators.correlation import compute_unexplained_variance
from riskloom.operators.distribution import compute_percentiles, value_counts
from riskloom.operators.frames import aggregate, posexplode_array, with_columns
from riskloom.runtime import repartition_and_checkpoint, create_local_df

MIN_LEVEL_ROWS = 50
INTERCEPT = "Intercept"
# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964


class SegmentDesign:
    """Treatment-coded design matrix for the segment variables of a materialised table.

    ``references`` maps each variable, in order, to its preferred reference level. If that level is None or
    not in the data, the most frequent level is used. Rare levels are pooled, except in ``unpooled`` variables.
    """

    def __init__(
        self,
        df: DataFrame,
        target: str,
        references: Mapping[str, str | None],
        unpooled: Collection[str] = (),
    ):
        self.spark = df.sparkSession
        self.variables = list(references)
        counts_df = pool_rare_categories(
            count_categories(df, self.variables, target), MIN_LEVEL_ROWS, unpooled
        )
        self.layout = layout = DesignLayout(
            levels=collect_levels(counts_df, self.variables)
        )
        self.references = {
            variable: max(
                self._levels_of(variable),
                key=lambda level: (level.label == preferred, level.n),
            ).label
            for variable, preferred in references.items()
            if self._levels_of(variable)
        }
        first_variable_levels = self._levels_of(self.variables[0])
        self.n = sum(level.n for level in first_variable_levels)
        self.events = sum(level.events for level in first_variable_levels)

        label_exprs = [
            f"string({quote_identifier(variable)})" for variable in self.variables
        ]
        indicators_expr = level_index_array_expr(
            label_exprs, self.variables, layout.levels
        )
        self._rows = with_columns(
            df, {"target": quote_identifier(target), "indicators": indicators_expr}
        )
        patterns_df = aggregate(
            self._rows, ["indicators"], {"n": "count(*)", "events": "sum(target)"}
        )
        self.patterns = repartition_and_checkpoint(patterns_df)
        [gram] = sum_batches(
            self.patterns,
            lambda batch: [
                compute_weighted_gram(layout.matrix(batch), batch["n"].to_numpy())
            ],
        )
        # Entries are applicant counts per pair of levels; round off the floating-point error from the sqrt weights.
        self.gram = np.rint(gram)

    def _levels_of(self, variable: str) -> list[Level]:
        return [level for level in self.layout.levels if level.feature == variable]

    def level(self, column: int) -> Level:
        """Return the level encoded by a design matrix column."""
        return self.layout.levels[column - 1]

    def roles(self, variables: Collection[str]) -> dict[int, str]:
        """Return each level's role in a model of the given variables, keyed by column index.

        The role is 'reference', 'separated' (all its applicants have the same outcome), 'dependent' (linearly
        dependent on the intercept and previously kept indicators) or 'kept'.
        """
        roles = {}
        residual_gram = self.gram - np.outer(self.gram[0], self.gram[0]) / max(
            self.n, 1
        )
        for column in self.layout.columns(variables)[1:]:
            level = self.level(column)
            residual_ss = residual_gram[column, column]
            if level.label == self.references[level.feature]:
                roles[column] = "reference"
            elif level.events in (0, level.n):
                roles[column] = "separated"
            elif residual_ss < 1e-9 + 1e-12 * self.n:
                roles[column] = "dependent"
            else:
                roles[column] = "kept"
                residual_gram = (
                    residual_gram
                    - np.outer(residual_gram[column], residual_gram[column])
                    / residual_ss
                )
        return roles

    def audit(self) -> DataFrame:
        """Return each level's applicant count, default count and role in the full model."""
        rows = []
        for column, role in self.roles(self.variables).items():
            level = self.level(column)
            rows.append(
                (
                    level.feature,
                    self.variables.index(level.feature) + 1,
                    *level[1:],
                    role,
                )
            )
        schema = "variable string, variable_no int, level string, customers bigint, defaults bigint, dummy_role string"
        return create_local_df(self.spark, rows, schema)

    def rank_report(self) -> DataFrame:
        """Return the shape and rank of the design matrix, with all indicators and with only the kept ones."""
        roles, rows = self.roles(self.variables), []
        for design_name, included_roles in {
            "all_indicators": ("kept", "separated", "dependent"),
            "kept": ("kept",),
        }.items():
            columns = [
                0,
                *(column for column, role in roles.items() if role in included_roles),
            ]
            rank = int(
                np.linalg.matrix_rank(
                    self.gram[np.ix_(columns, columns)], hermitian=True
                )
            )
            rows.append((design_name, self.n, len(columns), rank, rank == len(columns)))
        schema = "design string, row_count bigint, column_count int, matrix_rank int, is_full_rank boolean"
        return create_local_df(self.spark, rows, schema)

    def dummy_inflation(self, variables: Sequence[str]) -> DataFrame:
        """Compute each indicator's variance inflation factor (VIF) after dropping each variable's first level."""
        columns = [
            column
            for variable in variables
            for column in self.layout.columns([variable])[2:]
        ]
        unexplained_shares = compute_unexplained_variance(
            self.gram[np.ix_([0, *columns], [0, *columns])]
        )
        rows = (
            (*self.level(column)[:2], 1 / share if share > 0 else None, share)
            for column, share in zip(columns, unexplained_shares, strict=True)
        )
        return create_local_df(
            self.spark,
            rows,
            "variable string, level string, vif double, unexplained_share double",
        )

    def fit(self, models: Mapping[str, Collection[str]]) -> LogitStudy:
        """Fit one model per named variable set by unpenalised maximum likelihood on its kept indicators."""
        specs = {
            name: LinearSpec(
                (
                    0,
                    *(
                        column
                        for column, role in self.roles(variables).items()
                        if role == "kept"
                    ),
                )
            )
            for name, variables in models.items()
        }
        return LogitStudy(
            self, fit_linear(self.patterns, self.layout, specs, INFERENCE_TOLERANCE)
        )

    def applicants(self, key: str) -> DesignMatrix:
        """Return the unaggregated, applicant-level design matrix for scoring."""
        applicants_df = self._rows.selectExpr(
            key, f"{literal(FIT)} AS split_name", "target", "indicators"
        )
        return DesignMatrix(applicants_df, key, self.layout)


@dataclass(frozen=True)
class LogitStudy:
    """Fitted explanatory models and their summary tables."""

    design: SegmentDesign
    fits: LinearFits

    def _indicators(self, name: str) -> Iterator[tuple[int, Level]]:
        """Yield (coefficient index, level) for each indicator in a model."""
        for idx, column in enumerate(self.fits.specs[name].columns[1:], 1):
            yield idx, self.design.level(column)

    def fit_statistics(self) -> DataFrame:
        """Return each model's log-likelihood, information criteria, pseudo-R^2, convergence status and any error."""
        n, events = self.design.n, self.design.events
        null_log_likelihood = float(
            sum(count * math.log(count / n) for count in (events, n - events) if count)
        )
        rows = []
        for name, spec in self.fits.specs.items():
            result = self.fits.optima.get(name)
            log_likelihood = result and (
                -result.loss if len(spec.columns) > 1 else null_log_likelihood
            )
            status = bool(result and result.converged), self.fits.errors.get(name)
            rows.append(
                (
                    name,
                    n,
                    len(spec.columns),
                    log_likelihood,
                    null_log_likelihood,
                    *status,
                )
            )
        schema = """model_spec string, n bigint, parameter_count int, log_likelihood double,
            null_log_likelihood double, converged boolean, error string"""
        return with_columns(
            create_local_df(self.design.spark, rows, schema),
            {
                "aic": "2 * parameter_count - 2 * log_likelihood",
                "bic": "parameter_count * ln(n) - 2 * log_likelihood",
                "lr_chi2": "2 * (log_likelihood - null_log_likelihood)",
                "lr_p_value": chi_square_p_value("abs(lr_chi2)", "parameter_count - 1"),
                "mcfadden_r2": "1 - try_divide(log_likelihood, null_log_likelihood)",
                "cox_snell_r2": "0D - expm1(-try_divide(lr_chi2, n))",
                "nagelkerke_r2": "try_divide(cox_snell_r2, -expm1(try_divide(2 * null_log_likelihood, n)))",
            },
        )

    def covariances(self) -> dict[str, np.ndarray]:
        """Return each model's non-robust coefficient covariance matrix (the inverse information matrix)."""
        return {
            name: pseudo_inverse(result.hessian)
            for name, result in self.fits.optima.items()
        }

    def robust_covariances(self) -> dict[str, np.ndarray]:
        """Compute the HC3 sandwich covariance matrices of all models in one additional pass over the data."""
        layout = self.design.layout
        covariances = self.covariances()
        models = [
            (
                self.fits.specs[name].columns,
                self.fits.optima[name].point,
                covariances[name],
            )
            for name in covariances
        ]

        def compute_meat_matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            full_matrix = layout.matrix(batch)
            n = batch.column("n").to_numpy()
            events = batch.column("events").to_numpy()
            for columns, coefficients, bread in models:
                design = full_matrix[:, columns]
                p = LOGIT.predict(design @ coefficients)
                leverage = p * (1 - p) * ((design @ bread) * design).sum(axis=1)
                squared_residuals = events * (1 - p) ** 2 + (n - events) * p**2
                yield compute_weighted_gram(
                    design, squared_residuals / np.maximum(1 - leverage, 1e-12) ** 2
                )

        meat_matrices = (
            sum_batches(
                self.design.patterns, lambda batch: list(compute_meat_matrices(batch))
            )
            if models
            else []
        )
        return {
            name: bread @ meat @ bread
            for (name, bread), meat in zip(
                covariances.items(), meat_matrices, strict=True
            )
        }

    def odds_ratios(self, covariances: Mapping[str, np.ndarray]) -> DataFrame:
        """Return each coefficient with its standard error, z-test, odds ratio and 95% confidence interval."""
        rows = []
        for name, covariance in covariances.items():
            coefficients, std_errors = self.fits.optima[name].point, np.sqrt(
                np.abs(np.diag(covariance))
            )
            rows.append(
                (name, INTERCEPT, INTERCEPT, None, coefficients[0], std_errors[0])
            )
            rows += [
                (
                    name,
                    level.feature,
                    level.label,
                    self.design.references[level.feature],
                    coefficients[idx],
                    std_errors[idx],
                )
                for idx, level in self._indicators(name)
            ]
        schema = "model_spec string, variable string, level string, reference_group string, beta double, std_error double"
        odds_ratios_df = with_columns(
            create_local_df(self.design.spark, rows, schema),
            {
                "z_value": "try_divide(beta, std_error)",
                "p_value": normal_two_sided_p_value("z_value"),
                "odds_ratio": finite_or_null("exp(beta)"),
                "ci_lower": finite_or_null(f"exp(beta - {literal(Z_95)} * std_error)"),
                "ci_upper": finite_or_null(f"exp(beta + {literal(Z_95)} * std_error)"),
            },
        )
        return with_columns(
            odds_ratios_df, {"significance": significance_stars("p_value")}
        )

    def wald_tests(self, covariances: Mapping[str, np.ndarray]) -> DataFrame:
        """Run a joint Wald test that all of a variable's coefficients are zero, for each model and variable."""
        rows = []
        for name, covariance in covariances.items():
            for variable, reference in self.design.references.items():
                if indices := [
                    idx
                    for idx, level in self._indicators(name)
                    if level.feature == variable
                ]:
                    coefficients = self.fits.optima[name].point[indices]
                    statistic = (
                        coefficients
                        @ pseudo_inverse(covariance[np.ix_(indices, indices)])
                        @ coefficients
                    )
                    rows.append((name, variable, reference, len(indices), statistic))
        schema = "model_spec string, variable string, reference_group string, wald_df int, wald_chi2 double"
        tests_df = create_local_df(self.design.spark, rows, schema)
        return with_columns(
            tests_df, {"wald_p_value": chi_square_p_value("wald_chi2", "wald_df")}
        )

    def _log_odds_at_reference(self) -> dict[tuple[str, str], str]:
        """Build a SQL log-odds expression per (model, variable), with that variable held at its reference level."""
        log_odds_exprs = {}
        for name, result in self.fits.optima.items():
            coefficients_expr = literal(self.fits.coefficients(name)[1:])
            variable_indices = {
                level.feature: self.design.variables.index(level.feature)
                for _, level in self._indicators(name)
            }
            for variable in variable_indices:
                other_terms = [
                    f"{coefficients_expr}[indicators[{idx}]]"
                    for other, idx in variable_indices.items()
                    if other != variable
                ]
                log_odds_exprs[name, variable] = total(
                    [literal(result.point[0]), *other_terms]
                )
        return log_odds_exprs

    def marginal_effects(self) -> DataFrame:
        """Summarise each level's effect on default probability relative to its reference, across all applicants.

        A level's effect varies only with the log-odds contributed by the other variables, so patterns are
        first aggregated by those log-odds.
        """
        design = self.design
        baseline_exprs = self._log_odds_at_reference()
        rows = []
        for name, result in self.fits.optima.items():
            for idx, (variable, label, *_) in self._indicators(name):
                position = list(baseline_exprs).index((name, variable))
                reference = design.references[variable]
                rows.append(
                    (
                        len(rows),
                        position,
                        result.point[idx],
                        name,
                        variable,
                        label,
                        reference,
                    )
                )
        schema = """effect int, position int, beta double,
            model_spec string, variable string, level string, reference_group string"""
        levels_df = create_local_df(design.spark, rows, schema)

        margins_df = posexplode_array(
            design.patterns,
            f"CAST({array(baseline_exprs.values())} AS array<double>)",
            ["n"],
        )
        margins_df = aggregate(margins_df, ["position", "value"], {"n": "sum(n)"})
        joined_df = margins_df.join(
            broadcast(levels_df.select("position", "effect", "beta")), "position"
        )
        effect_expr = " - ".join(
            clip_probability(logistic(margin), CURVE_EPSILON)
            for margin in ("value + beta", "value")
        )
        counts_df = value_counts(joined_df, ["effect"], effect_expr, {"n": "n"})

        agg_exprs = {
            "n": "sum(n)",
            "average_effect": "sum(n * value) / sum(n)",
            "median_effect": "first(median)",
            "min_effect": "min(value)",
            "max_effect": "max(value)",
        }
        medians_df = compute_percentiles(counts_df, ["effect"], {"median": 50})
        summary_df = aggregate(
            counts_df.join(broadcast(medians_df), "effect"), ["effect"], agg_exprs
        )
        return levels_df.join(broadcast(summary_df), "effect").drop(
            "effect", "position", "beta"
        )

    def scores(self, key: str) -> DataFrame:
        """Return the fitted probability for each applicant and ``model_id``."""
        return score_linear_models(self.design.applicants(key), self.fits)
