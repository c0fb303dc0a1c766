"""SparkSession factory with defaults tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.app.name": "dunlake",
    # Query plans expose debtor data, and the Spark UI has no authentication.
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so long-running jobs do not fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No job adds its own artifacts, and without per-session class loaders, generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site triples the JVM calls needed to build each expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The master and resources come from ``conf`` or ``spark-submit``."""
    return SparkSession.builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    ).getOrCreate()
