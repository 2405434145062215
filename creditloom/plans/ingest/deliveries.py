"""Validation of source CSV files, and permissive parsing for files that fail it."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.uploads import (
    build_upload_audit,
    infer_column_types,
    parse_loans_by_header,
    parse_data_lines,
    get_rejected_lines,
)
from creditloom.plans.ingest.bronze import read_source_lines
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table, table_path
from creditloom.workspace import new_folder


def quarantine_lines(
    spark: SparkSession, source: str, quarantine: str, source_format: str = "lines"
) -> DataFrame:
    """Overwrite the quarantine with the source lines that don't match the loan schema."""
    rejected_df = get_rejected_lines(
        parse_data_lines(read_source_lines(spark, source, source_format))
    )
    return Store(spark, quarantine).replace(lines=rejected_df).read("lines")


def read_by_name(
    spark: SparkSession, source: str, output: str, source_format: str = "lines"
) -> Commit:
    """Parse each file by its own header, and write ``loans`` and the inferred ``column_types``."""
    lines_df = read_source_lines(spark, source, source_format)
    return Store(spark, output).replace(
        loans=parse_loans_by_header(lines_df), column_types=infer_column_types(lines_df)
    )


def read_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file's latest upload by its own header, reporting unparseable numeric values."""
    source_path = table_path(data_dir, "loan_csv_lines")
    return read_by_name(spark, source_path, new_folder(spark, "by-name")).read("loans")


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid data lines of all uploads, with their location and rejection reason.

    The reason is 'header' if the file lacks the standard header, 'shape' if the line has malformed
    quoting or doesn't have 18 fields, and 'type' if the ``bad_column`` field isn't a valid number.
    """
    source_path = table_path(data_dir, "loan_csv_lines")
    return quarantine_lines(spark, source_path, new_folder(spark, "quarantine"))


def audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header, count valid and invalid lines, and detect missing lines."""
    return build_upload_audit(read_table(spark, data_dir, "loan_csv_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each file's latest upload to show where bad values widen a type."""
    return infer_column_types(read_table(spark, data_dir, "loan_csv_lines"))
