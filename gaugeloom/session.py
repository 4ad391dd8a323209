"""SparkSession builder with the library's recommended settings. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default of 100 is too small for the service's three streams, forcing recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gaugeloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, sizing and ``spark.checkpoint.dir`` via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
