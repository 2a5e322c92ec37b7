"""SparkSession factory with defaults tuned for riskloom jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # With the Spark UI disabled, there is no need to render and retain hundreds of wide query plans.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single master table build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Source files may use legacy encodings such as windows-1252, which Spark rejects by default.
    "spark.sql.legacy.javaCharsets": "true",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit`` or ``extra_conf``."""
    return (
        SparkSession.builder.appName("riskloom")
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
