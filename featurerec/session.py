"""Recommended Spark session configuration. The jobs also work with any other session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs build the same few plans many times. Cache their generated code, and don't record the
    # Python call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "featurerec") -> SparkSession.Builder:
    """Return a session builder. The caller or cluster sets the master, memory and checkpoint directory."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
