"""Consumer-credit risk analytics on Spark: from raw loan histories to audited, scored applicants."""

__version__ = "0.1.0"
