"""Linear models for a binary target. Multiple models share the same few training passes over the data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.expressions import literal
from riskloom.models.design import DesignMatrix, DesignLayout
from riskloom.models.losses import LOGIT, Loss
from riskloom.models.newton import (
    PREDICTION_TOLERANCE,
    Derivatives,
    OptimisationResult,
    OptimisationProblem,
    minimise,
)
from riskloom.operators.batches import map_batches, sum_batches
from riskloom.runtime import create_local_df

# The solver holds a dense terms-by-terms Hessian in memory; Spark ML uses the same limit for such solvers.
MAX_TERMS = 4096

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearSpec:
    """Specification of a model that minimises total loss + l1 * |b| + l2 * b^2 / 2, with an unpenalised intercept.

    ``balanced`` gives both classes equal total weight, with a mean row weight of 1. Rows whose ``fold``
    equals ``without_fold`` are excluded from the loss.
    """

    columns: tuple[int, ...]
    loss: Loss = LOGIT
    l1: float = 0.0
    l2: float = 0.0
    balanced: bool = False
    without_fold: int | None = None


@dataclass(frozen=True)
class LinearFits:
    """Fitted models that share a design layout, plus error messages for failed fits."""

    layout: DesignLayout
    specs: Mapping[str, LinearSpec]
    optima: Mapping[str, OptimisationResult]
    errors: Mapping[str, str]

    def converged(self, name: str) -> bool:
        """Return whether the model was fitted and the solver converged."""
        return name in self.optima and self.optima[name].converged

    def coefficients(self, name: str) -> np.ndarray:
        """Return a model's coefficients for all layout columns, with 0 for unused columns."""
        if name in self.errors:
            raise ArithmeticError(
                f"model {name} could not be fitted: {self.errors[name]}"
            )
        dense_coefficients = np.zeros(len(self.layout.columns()))
        dense_coefficients[list(self.specs[name].columns)] = self.optima[name].point
        return dense_coefficients


def compute_class_weights(events: float, non_events: float) -> tuple[float, float]:
    """Return balanced class weights as (event weight, non-event weight)."""
    return tuple(
        (events + non_events) / (2 * max(count, 1)) for count in (events, non_events)
    )


def compute_weighted_gram(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix X' diag(weights) X. Weights must be non-negative."""
    weighted_design = design * np.sqrt(weights)[:, None]
    return weighted_design.T @ weighted_design


def fit_linear(
    design_df: DataFrame,
    layout: DesignLayout,
    specs: Mapping[str, LinearSpec],
    tolerance: float = PREDICTION_TOLERANCE,
    max_terms: int = MAX_TERMS,
) -> LinearFits:
    """Fit the models on checkpointed design rows, each with an applicant count ``n`` and event count ``events``."""
    if any(len(spec.columns) > max_terms for spec in specs.values()):
        raise ValueError(
            f"a linear model has more than {max_terms} terms; raise min_category_rows or max_terms"
        )
    events, non_events = design_df.selectExpr(
        "coalesce(sum(events), 0)", "coalesce(sum(n - events), 0)"
    ).first()
    class_weights = compute_class_weights(events, non_events)

    def build_problem(spec: LinearSpec) -> OptimisationProblem:
        base_rate = (
            0.5
            if spec.balanced
            else min(max(events / max(events + non_events, 1), 1e-12), 1 - 1e-12)
        )
        is_slope = np.array(spec.columns) > 0
        return OptimisationProblem(
            np.where(is_slope, 0.0, spec.loss.link(base_rate)),
            spec.l1 * is_slope,
            spec.l2 * is_slope,
        )

    def compute_derivatives(
        coefficients_by_model: dict[str, np.ndarray],
    ) -> dict[str, Derivatives]:
        def compute_batch_derivatives(batch: pa.RecordBatch) -> list[np.ndarray]:
            full_matrix, batch_sums = layout.matrix(batch), []
            event_counts = batch.column("events").to_numpy()
            class_counts = np.stack(
                [event_counts, batch.column("n").to_numpy() - event_counts]
            )
            for name, coefficients in coefficients_by_model.items():
                spec = specs[name]
                design = (
                    full_matrix
                    if len(spec.columns) == full_matrix.shape[1]
                    else full_matrix[:, spec.columns]
                )
                weights = (
                    class_counts * np.array(class_weights)[:, None]
                    if spec.balanced
                    else class_counts
                )
                if spec.without_fold is not None:
                    weights = weights * (
                        batch.column("fold").to_numpy() != spec.without_fold
                    )
                margin = design @ coefficients
                loss, gradient, curvature = weights[0] * spec.loss.event(
                    margin
                ) + weights[1] * spec.loss.other(margin)
                batch_sums += [
                    loss.sum(),
                    gradient @ design,
                    compute_weighted_gram(design, curvature),
                ]
            return batch_sums

        totals = sum_batches(design_df, compute_batch_derivatives)
        return {
            name: tuple(totals[3 * idx : 3 * idx + 3])
            for idx, name in enumerate(coefficients_by_model)
        }

    results, errors = minimise(
        {name: build_problem(spec) for name, spec in specs.items()},
        compute_derivatives,
        tolerance,
    )
    if unconverged := [
        name for name, result in results.items() if not result.converged
    ]:
        logger.warning("these models did not converge: %s", ", ".join(unconverged))
    return LinearFits(layout, specs, results, errors)


def score_linear_models(
    design: DesignMatrix, fits: LinearFits, *extra_cols: str
) -> DataFrame:
    """Return one row per design row and fitted model, with ``model_id`` and the prediction as ``score``."""
    layout = fits.layout
    model_names = list(fits.optima)
    models = [
        (fits.coefficients(name), fits.specs[name].loss.predict) for name in model_names
    ]

    def predict_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = layout.matrix(batch)
        predictions = np.empty((batch.num_rows, len(models)))
        for idx, (coefficients, predict) in enumerate(models):
            # Sum row by row: a matrix product may round identical rows differently depending on their position.
            predictions[:, idx] = predict((matrix * coefficients).sum(axis=1))
        return predictions

    passthrough_cols = [*design.identity, *extra_cols]
    scored_df = map_batches(design.rows, passthrough_cols, "scores", predict_batch)
    model_ids_expr = f"CAST({literal(model_names)} AS array<string>)"
    return scored_df.selectExpr(
        *passthrough_cols,
        f"inline(arrays_zip({model_ids_expr}, scores)) AS (model_id, score)",
    )


def build_coefficient_table(
    spark: SparkSession, fits: LinearFits, name: str
) -> DataFrame:
    """Return a model's coefficient for each encoded feature, sorted by descending absolute value."""
    term_coefficients = zip(fits.layout.terms, fits.coefficients(name)[1:], strict=True)
    rows = sorted(
        ((*term, coefficient) for term, coefficient in term_coefficients),
        key=lambda row: -abs(row[2]),
    )
    return create_local_df(
        spark, rows, "feature string, level string, coefficient double"
    )
