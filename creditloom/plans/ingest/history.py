"""The loan history table, built from source files as input to profiling, analysis and training."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.ordering import with_rank
from creditloom.operators.uploads import get_accepted_lines, get_rejected_lines
from creditloom.plans.ingest.bronze import land_files, parse_bronze
from creditloom.schema import LOAN_COLUMNS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import table_path
from creditloom.workspace import new_folder


def build_history(
    spark: SparkSession, bronze: str, loans: str, bronze_format: str = "landed"
) -> Commit:
    """Write typed, uncleaned bronze records to ``loans`` and rejected lines to ``quarantine``.

    Unlike silver, the history keeps loans with missing values. ``record_id`` follows load order.
    """
    parsed_df, source_commit = parse_bronze(spark, bronze, bronze_format)
    load_order = ["uploaded_at", "file_name", "line_no"]
    history_df = with_rank(get_accepted_lines(parsed_df), load_order, "record_id")
    with Store(spark, loans).commit(source_commit) as commit:
        commit.write(quarantine=get_rejected_lines(parsed_df))
        commit.write(loans=history_df.select("record_id", *LOAN_COLUMNS))
    return commit


def loan_history_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the latest uploads, numbered by upload time, file name and line."""
    bronze_path = new_folder(spark, "bronze")
    land_files(spark, table_path(data_dir, "loan_csv_lines"), bronze_path)
    return build_history(spark, bronze_path, new_folder(spark, "history")).read("loans")
