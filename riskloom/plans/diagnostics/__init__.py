"""Default driver analysis: business segments, statistical tests and explanatory models."""
