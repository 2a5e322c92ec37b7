"""Credit default prediction: feature preparation, candidate models and model selection."""
