"""The master table: one row per applicant, with application data and aggregates from six history tables."""
