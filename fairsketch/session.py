"""Recommended Spark session configuration. It is optional, as the library works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint() files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Limit Arrow batches by row count only. Any other byte limit makes Spark measure the batch after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # A single-session application needs no per-session class loader, which slows down loading generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let adaptive query execution also resize the partitions of cached histograms and batch statistics.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Training builds a plan per iteration. Recording a Python call site for every expression slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "fairsketch") -> SparkSession.Builder:
    """Return a session builder configured with ``DEFAULT_SPARK_CONF``.

    Master, memory and ``spark.checkpoint.dir`` are left to the deployment.
    """
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
