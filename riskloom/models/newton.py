"""Newton's method for several convex models at once, with one pass over the data per iteration.

A Spark job computes each model's loss, gradient and Hessian; this module only handles those small matrices.
It takes about ten passes, where a first-order method needs hundreds on collinear credit features.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Stopping tolerances on the predicted relative reduction in the objective: for inference, and for scoring only.
INFERENCE_TOLERANCE = 1e-18
PREDICTION_TOLERANCE = 1e-5
MAX_ITERATIONS = 80

# A large step with an improvement this small indicates that there is no finite optimum.
_NEGLIGIBLE_IMPROVEMENT = 1e-11
_ROUNDOFF_TOLERANCE = 1e-12
# Initial limit on the step per coefficient. Full Newton steps overshoot on small segments with extreme rates.
_INITIAL_TRUST_RADIUS = 2.0

Derivatives = tuple[float, np.ndarray, np.ndarray]


class OptimisationProblem(NamedTuple):
    """The starting point and per-coefficient weights for the penalty l1 * |b| + l2 * b^2 / 2."""

    start: np.ndarray
    l1: np.ndarray | float = 0.0
    l2: np.ndarray | float = 0.0

    def penalty(self, point: np.ndarray) -> float:
        return float(np.sum(self.l1 * np.abs(point) + self.l2 * point**2 / 2))


@dataclass(frozen=True)
class OptimisationResult:
    """The best point found, with the unpenalised loss and Hessian from the last accepted evaluation."""

    point: np.ndarray
    loss: float
    hessian: np.ndarray
    converged: bool


def _scale_to_unit_diagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1.0))
    return matrix / np.outer(scale, scale), scale


def pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse of a positive semi-definite matrix, ignoring near-singular directions."""
    scaled_matrix, scale = _scale_to_unit_diagonal(matrix)
    return np.linalg.pinv(scaled_matrix, rcond=1e-13, hermitian=True) / np.outer(
        scale, scale
    )


def _lasso_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the local quadratic plus the L1 penalty using accelerated proximal gradient (FISTA) with restarts.

    If the iteration limit is reached, the result is still a descent step and the next pass continues from it.
    """
    scaled_hessian, scale = _scale_to_unit_diagonal(hessian)
    step_size = 1 / (np.linalg.eigvalsh(scaled_hessian)[-1] * scale**2)
    current = point
    lookahead = point
    steps_since_restart = 0
    for _ in range(5000):
        updated = lookahead - step_size * (gradient + hessian @ (lookahead - point))
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        delta = thresholded - current
        steps_since_restart = (
            0
            if (lookahead - thresholded) @ (delta / step_size) > 0
            else steps_since_restart + 1
        )
        current = thresholded
        lookahead = thresholded + delta * steps_since_restart / (
            steps_since_restart + 3
        )
        if np.abs(delta).max() < 1e-9:
            break
    return current - point


def _damped_step(
    gradient: np.ndarray, hessian: np.ndarray, trust_radius: float
) -> np.ndarray:
    """Return the least-damped Levenberg step that changes no coefficient by more than ``trust_radius``."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    damping_factors = (
        np.linalg.norm(gradient) / trust_radius * np.geomspace(1e-9, 1, 60)
    )
    steps = (
        -(
            gradient
            @ eigenvectors
            / (np.maximum(eigenvalues, 0) + damping_factors[:, None])
        )
        @ eigenvectors.T
    )
    return next(
        (step for step in steps if np.abs(step).max() <= trust_radius), steps[-1]
    )


class _TrustRegionState:
    """Solver state for one problem: the best point, the quadratic model at that point and the trust radius."""

    def __init__(self, problem: OptimisationProblem, tolerance: float):
        self.problem, self.tolerance = problem, tolerance
        self.trial: np.ndarray | None = problem.start
        self.best: OptimisationResult | None = None
        self.objective = np.inf
        self.reach = _INITIAL_TRUST_RADIUS
        self.promised = np.inf
        self.gradient = self.hessian = self.full_step = None

    def _gain(self, point: np.ndarray, step: np.ndarray) -> float:
        l1_reduction = np.sum(self.problem.l1 * (np.abs(point) - np.abs(point + step)))
        return float(
            l1_reduction - self.gradient @ step - step @ self.hessian @ step / 2
        )

    def _accept(
        self, point: np.ndarray, objective: float, derivatives: Derivatives
    ) -> bool:
        """Accept ``point`` as the new best point and return whether the solver should stop."""
        loss, gradient, hessian = derivatives
        self.objective = objective
        self.gradient = gradient + self.problem.l2 * point
        self.hessian = hessian + np.eye(len(point)) * self.problem.l2
        if np.any(self.problem.l1):
            self.full_step = _lasso_step(
                point, self.gradient, self.hessian, self.problem.l1
            )
        else:
            self.full_step = -pseudo_inverse(self.hessian) @ self.gradient
        relative_reduction = self._gain(point, self.full_step) / (1 + abs(objective))
        step_norm = np.abs(self.full_step).max()
        unbounded = relative_reduction <= _NEGLIGIBLE_IMPROVEMENT and step_norm > 0.1
        converged = bool(relative_reduction <= self.tolerance and not unbounded)
        if converged and step_norm <= self.reach:
            # The improvement is too small to justify another pass, but applying the final step is free.
            point = point + self.full_step
        self.best = OptimisationResult(point, float(loss), hessian, converged)
        return converged or unbounded

    def advance(self, derivatives: Derivatives) -> None:
        """Update the state from the derivatives at ``trial``, then set the next trial point (None when finished)."""
        point, self.trial = self.trial, None
        objective = float(derivatives[0]) + self.problem.penalty(point)
        actual_reduction = self.objective - objective
        trial_step_norm = np.abs(point - self.best.point).max() if self.best else 0.0
        if all(
            np.isfinite(term).all() for term in derivatives
        ) and actual_reduction >= -_ROUNDOFF_TOLERANCE * (1 + abs(objective)):
            if actual_reduction > 0.75 * self.promised:
                self.reach = max(self.reach, 2 * trial_step_norm)
            if self._accept(point, objective, derivatives):
                return
        elif self.best:
            self.reach = trial_step_norm / 4
        else:
            raise ArithmeticError(
                "the loss or its derivatives are not finite at the start"
            )

        step = self.full_step
        step_norm = np.abs(self.full_step).max()
        if step_norm > self.reach:
            scaled_step = step * self.reach / step_norm
            step = (
                scaled_step
                if np.any(self.problem.l1)
                else _damped_step(self.gradient, self.hessian, self.reach)
            )
        self.promised, self.trial = (
            self._gain(self.best.point, step),
            self.best.point + step,
        )


def minimise(
    problems: Mapping[str, OptimisationProblem],
    compute_derivatives: Callable[[dict[str, np.ndarray]], Mapping[str, Derivatives]],
    tolerance: float,
) -> tuple[dict[str, OptimisationResult], dict[str, str]]:
    """Solve the problems together and return the results, plus error messages for those that failed.

    Steps are limited to a trust region, and finished problems are skipped in later iterations. A problem
    that exhausts ``MAX_ITERATIONS`` or has no finite optimum is returned with ``converged=False``.
    """
    states = {
        name: _TrustRegionState(problem, tolerance)
        for name, problem in problems.items()
    }
    errors = {}
    for _ in range(MAX_ITERATIONS):
        trial_points = {
            name: state.trial
            for name, state in states.items()
            if state.trial is not None
        }
        if not trial_points:
            break
        for name, derivatives in compute_derivatives(trial_points).items():
            try:
                states[name].advance(derivatives)
            except (ArithmeticError, np.linalg.LinAlgError) as error:
                errors[name] = str(error)
    return {
        name: state.best for name, state in states.items() if name not in errors
    }, errors
