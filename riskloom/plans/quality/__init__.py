"""Data quality audits of the raw tables: keys, missing values, sentinel values, plausibility, outliers and drift."""
