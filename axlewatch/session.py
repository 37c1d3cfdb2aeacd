"""SparkSession builder with defaults tuned for the jobs. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid a shuffle when data already partitioned by unit is joined on unit and minute.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Jobs and micro-batches repeatedly generate the same code; reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, which logs with many flag columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; the master is set by ``spark-submit`` or ``overrides``."""
    settings = {**_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("axlewatch").config(map=settings).getOrCreate()
