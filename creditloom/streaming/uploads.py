"""Streaming ingestion of CSV uploads into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.uploads import (
    get_accepted_lines,
    parse_data_lines,
    get_rejected_lines,
)
from creditloom.sources.store import Store
from creditloom.sources.tables import stream_table_at, table_path
from creditloom.sources.upload_store import UploadStore
from creditloom.streaming.runner import new_sink_and_checkpoint, run_micro_batches


def _parse_into_tables(lines: DataFrame) -> dict[str, DataFrame]:
    # Skip caching: parsing once per table costs about the same, and batch size is unbounded.
    parsed_df = parse_data_lines(lines)
    return {
        "loans": get_accepted_lines(parsed_df),
        "quarantine": get_rejected_lines(parsed_df),
    }


def ingest_uploads(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> UploadStore:
    """Sync ``loans`` and ``quarantine`` with the latest upload for each file name.

    ``source`` is an append-only table of lines where each upload appears atomically. Batch size is
    unbounded because a limit could split an upload across micro-batches.
    """
    store = UploadStore(Store(spark, sink))
    uploads_df = stream_table_at(spark, source, "loan_csv_lines", max_batch_bytes=None)
    run_micro_batches(
        uploads_df,
        lambda lines: store.accept(lines, _parse_into_tables),
        checkpoint,
        every,
    )
    return store


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return typed loans and lines from each file's latest upload."""
    sink = ingest_uploads(
        spark, table_path(data_dir, "loan_csv_lines"), *new_sink_and_checkpoint(spark)
    )
    return sink.read("loans")
