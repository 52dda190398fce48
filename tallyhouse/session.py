"""SparkSession creation and the configuration that the jobs depend on."""

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tallyhouse

REQUIRED_SETTINGS = {
    # Day and month boundaries use UTC unless a job specifies another time zone.
    "spark.sql.session.timeZone": "UTC",
    # JSON with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once a table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Merge session windows map-side first to avoid shuffling all of a high-volume user's events to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Limit Arrow batches by bytes to bound Python worker memory, since a row may contain a large string.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    # Unlike the default encoding, this one lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Jobs and micro-batches repeat the same operations; these three settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def apply_settings(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Set configuration values on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, including one created externally."""
    apply_settings(spark, REQUIRED_SETTINGS)
    # Pickle the few Python UDFs by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(tallyhouse)
    return spark


def build_session(
    app_name: str = "tallyhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=TUNING_SETTINGS | (settings or {})
    )
    return configure_session(builder.getOrCreate())
