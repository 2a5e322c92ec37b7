"""Evaluation, calibration and monitoring of the models in the ``model_scores`` table."""
