"""Object storage and reconciliation for the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.reshape import union_all
from creditloom.operators.uploads import UPLOAD_KEY
from creditloom.plans.ingest.bronze import land_files, read_bronze
from creditloom.plans.ingest.silver import build_silver
from creditloom.sources.object_store import ObjectStore
from creditloom.sources.store import Store
from creditloom.sources.tables import table_path
from creditloom.workspace import new_folder


def layer_location(spark: SparkSession, layer: str) -> str:
    """The setting ``spark.creditloom.<layer>``, such as ``s3a://bronze``, or a working folder."""
    location = spark.conf.get(f"spark.creditloom.{layer}", None)
    if location and (object_store := ObjectStore.from_environment()):
        object_store.attach(spark, location)
    return location or new_folder(spark, layer)


def reconcile_layers(spark: SparkSession, bronze: str, silver: str) -> DataFrame:
    """Check per file that the bronze data line count equals silver loans plus quarantined lines."""
    tables = {
        "bronze_data_lines": read_bronze(spark, bronze).filter(F.col("line_no") > 1),
        "silver_loans": Store(spark, silver).read("loans"),
        "quarantined_lines": Store(spark, silver).read("quarantine"),
    }
    combined_df = union_all(
        df.select(*UPLOAD_KEY, F.lit(name).alias("_table"))
        for name, df in tables.items()
    )
    counts_df = combined_df.groupBy(*UPLOAD_KEY).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )
    bronze_count, silver_count, quarantine_count = map(F.col, tables)
    return counts_df.withColumn(
        "is_reconciled", bronze_count == silver_count + quarantine_count
    )


def object_store_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bronze and silver buckets, and reconcile their row counts per file.

    The buckets are set by ``spark.creditloom.bronze`` and ``spark.creditloom.silver``, and the
    object store by the environment. Unset buckets fall back to the shared workspace directory.
    """
    bronze_path = layer_location(spark, "bronze")
    silver_path = layer_location(spark, "silver")
    land_files(spark, table_path(data_dir, "loan_csv_lines"), bronze_path)
    if not Store(spark, silver_path).is_built_from(Store(spark, bronze_path)):
        build_silver(spark, bronze_path, silver_path)
    return reconcile_layers(spark, bronze_path, silver_path)
