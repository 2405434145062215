"""The bronze layer: raw CSV files, stored verbatim.

Files are stored as numbered lines in Parquet rather than one object each, so that a large file can
be written by parallel tasks and small files add no per-file overhead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.uploads import parse_data_lines
from creditloom.sources.csv_files import list_files, read_csv_lines
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table_at, table_path
from creditloom.sources.upload_store import UploadStore
from creditloom.workspace import materialize, new_folder, scratch_scope


def read_source_lines(
    spark: SparkSession, source: str, source_format: str
) -> DataFrame:
    """Read the source as one row per line, from a ``lines`` table or raw ``csv`` files."""
    if source_format == "lines":
        return read_table_at(spark, source, "loan_csv_lines")
    if source_format == "csv":
        return read_csv_lines(spark, source)
    raise ValueError(f"The source format is 'lines' or 'csv', not {source_format!r}.")


def land_files(
    spark: SparkSession, source: str, bronze: str, source_format: str = "lines"
) -> int:
    """Ingest source files into bronze; a newer upload replaces the file of the same name.

    Lines are not parsed or trimmed. Bronze is created if it doesn't exist, and a missing source
    raises an error. Previously ingested uploads are skipped; in ``csv`` format they are not opened.
    Returns the number of files ingested.
    """
    store = UploadStore(Store(spark, bronze))
    new_files_df = None
    with scratch_scope(spark):
        if source_format == "csv":
            files_df = list_files(spark, source)
            new_files_df = files_df.join(store.unseen(files_df), "file_name", "semi")
            lines_df = read_csv_lines(spark, source, new_files_df)
        else:
            lines_df = read_source_lines(spark, source, source_format)
        return store.accept(
            lines_df, lambda new_lines_df: {"lines": new_lines_df}, new_files_df
        )


def read_bronze(
    spark: SparkSession, bronze: str, as_of: Commit | None = None
) -> DataFrame:
    """Read the raw lines in bronze, optionally as of a given commit."""
    return UploadStore(Store(spark, bronze)).read("lines", as_of)


def parse_bronze(
    spark: SparkSession,
    bronze: str,
    bronze_format: str,
    required_columns: Sequence[str] = (),
) -> tuple[DataFrame, Commit | None]:
    """Parse the bronze CSV files using their headers and the declared schema.

    ``bronze_format`` is ``landed`` for the output of ``land_files``, or ``csv`` for a directory of
    raw files. Returns the parsed lines and the source commit (None unless ``landed``). The result
    is materialized so that text is parsed once and later passes read typed columns.
    """
    if bronze_format == "landed":
        source_commit = Store(spark, bronze).latest()
        lines_df = read_bronze(spark, bronze, source_commit)
    else:
        source_commit = None
        lines_df = read_source_lines(spark, bronze, bronze_format)
    return (
        materialize(parse_data_lines(lines_df, required_columns), "parsed-lines"),
        source_commit,
    )


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return all lines in bronze."""
    bronze_path = new_folder(spark, "bronze")
    land_files(spark, table_path(data_dir, "loan_csv_lines"), bronze_path)
    return read_bronze(spark, bronze_path).select(
        "file_name", "line_no", "uploaded_at", "line_text"
    )
