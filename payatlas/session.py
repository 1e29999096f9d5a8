"""SparkSession factory and default configuration for payatlas jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A long-running stream would otherwise leave a checkpoint behind for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let a task hold one sketch per city and period before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Recording the Python call site of every column expression doubles the calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A per-session class loader would force every stream to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    The library also runs on any other session; none of its results depend on these settings.
    """
    builder = SparkSession.builder.appName("payatlas")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
