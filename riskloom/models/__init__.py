"""Feature preparation and credit default models, trained on all rows with Spark."""
