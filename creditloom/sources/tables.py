"""Schemas and readers for the lender's input tables, which share one data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.schema import FORM_CATEGORICALS, LOAN_COLUMNS, LOAN_FIELDS, NUMERICS
from creditloom.sources import folders
from creditloom.sources.store import Store

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30


def _build_schema_ddl(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{field.name} {field.kind}" for field in LOAN_FIELDS if field.name in columns
    )


SCHEMAS = {
    "loans": f"record_id bigint, {_build_schema_ddl(LOAN_COLUMNS)}",
    "loan_updates": f"update_id bigint, changed_at timestamp, {_build_schema_ddl(LOAN_COLUMNS)}",
    "loan_csv_lines": (
        "file_name string, uploaded_at timestamp, line_no bigint, sent_lines bigint, "
        "line_text string"
    ),
    "application_messages": (
        "topic_partition bigint, topic_offset bigint, produced_at timestamp, payload binary"
    ),
    "form_applications": (
        f"submission_id bigint, submitted_at timestamp, {_build_schema_ddl(NUMERICS + FORM_CATEGORICALS)}"
    ),
    "model_scores": (
        "score_id bigint, loan_id string, model_name string, scored_at timestamp, "
        "probability array<double>, defaulted int"
    ),
    "saved_models": (
        "model_id bigint, saved_at timestamp, intercept double, coefficients array<double>, "
        "means array<double>, stddevs array<double>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return folders.join(data_dir, f"{name}.parquet")


def read_table_at(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table ``name`` from plain Parquet or a store's latest commit at ``location``.

    A missing schema column raises an error rather than being filled with nulls.
    """
    store = Store(spark, location)
    df = store.read(name) if store.exists() else spark.read.parquet(str(location))
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_table_at(spark, table_path(data_dir, name), name)


def stream_table_at(
    spark: SparkSession,
    location: str,
    name: str,
    max_batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read the table ``name`` at ``location`` as a stream."""
    return stream_parquet(spark, location, SCHEMAS[name], max_batch_bytes)


def stream_parquet(
    spark: SparkSession, location: str, schema: str, max_batch_bytes: int | None
) -> DataFrame:
    """Stream a single Parquet file or a directory that receives new Parquet files."""
    # By default Spark ignores files that arrive with a modification time over a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if not folders.is_file(spark, location):
        return reader.parquet(str(location))
    # The file source accepts a single file only as a glob, so wrap the file name in braces.
    parent, slash, file_name = str(location).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{file_name}}}")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
