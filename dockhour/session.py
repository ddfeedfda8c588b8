"""Spark session builder and default settings. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` to inherit it from ``spark-submit``."""
    builder = SparkSession.builder.appName("dockhour")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
