"""Loss functions for linear models with a binary target, expressed in terms of the margin (linear predictor)."""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Loss, first and second derivative for each margin.
LossTerms = tuple[np.ndarray, np.ndarray, np.ndarray]


class Loss(NamedTuple):
    """Loss terms for events and non-events, with the prediction function and the link from event rate to margin."""

    event: Callable[[np.ndarray], LossTerms]
    other: Callable[[np.ndarray], LossTerms]
    predict: Callable[[np.ndarray], np.ndarray]
    link: Callable[[float], float]


def _mirror_loss(
    event_loss: Callable[[np.ndarray], LossTerms],
) -> Callable[[np.ndarray], LossTerms]:
    def non_event_loss(margin: np.ndarray) -> LossTerms:
        loss, gradient, curvature = event_loss(-margin)
        return loss, -gradient, curvature

    return non_event_loss


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _logit_event_loss(margin: np.ndarray) -> LossTerms:
    non_event_probability = _sigmoid(-margin)
    return (
        np.logaddexp(0, -margin),
        -non_event_probability,
        non_event_probability * _sigmoid(margin),
    )


def _normal_cdf(margin: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc, otypes=[float])(-margin / math.sqrt(2)) / 2


def _probit_event_loss(margin: np.ndarray) -> LossTerms:
    margin = np.clip(margin, -30, 30)
    probability = _normal_cdf(margin)
    inverse_mills_ratio = np.exp(-(margin**2) / 2) / (
        math.sqrt(2 * math.pi) * probability
    )
    return (
        -np.log(probability),
        -inverse_mills_ratio,
        inverse_mills_ratio * (inverse_mills_ratio + margin),
    )


def _intensity(margin: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(margin, -100, 30))


def _cloglog_probability(margin: np.ndarray) -> np.ndarray:
    return -np.expm1(-_intensity(margin))


def _cloglog_event_loss(margin: np.ndarray) -> LossTerms:
    intensity = _intensity(margin)
    probability = _cloglog_probability(margin)
    log_prob_gradient = intensity * np.exp(-intensity) / probability
    return (
        -np.log(probability),
        -log_prob_gradient,
        np.maximum(log_prob_gradient * (log_prob_gradient + intensity - 1), 0),
    )


def _squared_error_loss(error: np.ndarray) -> LossTerms:
    return error**2 / 2, error, np.ones_like(error)


def _squared_hinge_event_loss(margin: np.ndarray) -> LossTerms:
    slack = np.maximum(1 - margin, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


LOGIT = Loss(
    _logit_event_loss,
    _mirror_loss(_logit_event_loss),
    _sigmoid,
    lambda rate: math.log(rate / (1 - rate)),
)
PROBIT = Loss(
    _probit_event_loss,
    _mirror_loss(_probit_event_loss),
    _normal_cdf,
    lambda rate: NormalDist().inv_cdf(rate),
)
CLOGLOG = Loss(
    _cloglog_event_loss,
    lambda margin: (_intensity(margin),) * 3,
    _cloglog_probability,
    lambda rate: math.log(-math.log1p(-rate)),
)
LEAST_SQUARES = Loss(
    lambda margin: _squared_error_loss(margin - 1),
    _squared_error_loss,
    np.asarray,
    float,
)
SQUARED_HINGE = Loss(
    _squared_hinge_event_loss,
    _mirror_loss(_squared_hinge_event_loss),
    np.asarray,
    lambda rate: 2 * rate - 1,
)
