"""Spark session setup for the jobs. These settings do not affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let sort-merge joins use the existing sort order of buckets instead of re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the whole plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Loops and streams rerun the same plans, whose generated classes exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and sizing come from `spark-submit` or `extra_conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
