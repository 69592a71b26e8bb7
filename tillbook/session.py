"""Spark session configuration for the CLI. Library functions also accept any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each directory holds one day of data. One task per directory would cost more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # No input comes from a streaming file sink, and the metadata log lookup fails noisily on glob paths.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a builder with the library's settings. Master, memory and parallelism are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
