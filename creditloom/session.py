"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

from creditloom.sources.object_store import ObjectStore

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Scheduled jobs don't need the Spark UI; stage and task timings are in the event log.
    "spark.ui.enabled": "false",
    # The JVM won't JIT-compile larger methods, so fall back from whole-stage codegen at this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "creditloom") -> SparkSession:
    """Get or create a SparkSession, applying any object store settings from the environment.

    The master and all sizing (executors, memory, shuffle partitions) are left to the cluster.
    """
    object_store = ObjectStore.from_environment()
    settings = SETTINGS | (object_store.spark_settings() if object_store else {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
