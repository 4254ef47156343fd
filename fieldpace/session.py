"""Build a Spark session tuned for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing a few years of monthly partitions is much faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # One parse generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark regenerates the plan description after each stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("fieldpace").config(
        map=SPARK_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
