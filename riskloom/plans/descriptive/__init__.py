"""Descriptive statistics and correlations of the labelled applicants in the master table."""
