"""Decoding, quarantining and validating the stream of applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.rules import violations
from creditloom.operators.messages import (
    APPLICATION_COLUMNS,
    MESSAGE_ID_COLUMNS,
    get_valid_messages,
)
from creditloom.operators.reshape import union_all
from creditloom.schema import FORM_LIMITS, NUMERICS
from creditloom.sources.incremental import AppendTable
from creditloom.sources.store import Store
from creditloom.sources.tables import table_path
from creditloom.streaming.consumer import QUARANTINE, consume
from creditloom.streaming.runner import new_sink_and_checkpoint

APPLICATIONS = AppendTable("applications")
ACCEPTED = AppendTable("accepted")
REVIEW = AppendTable("review")


def _select_applications(messages: DataFrame) -> DataFrame:
    return get_valid_messages(messages).select(
        *MESSAGE_ID_COLUMNS, "produced_at", *APPLICATION_COLUMNS
    )


def _validate_applications(messages: DataFrame) -> DataFrame:
    return _select_applications(messages).withColumn(
        "violations", violations(FORM_LIMITS)
    )


def decode_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Append valid messages to the typed ``applications`` table and the rest to ``quarantine``."""
    return consume(
        spark, source, {APPLICATIONS: _select_applications}, sink, checkpoint, every
    )


def validate_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Route applications within the form's limits to ``accepted`` and the rest to ``review``."""
    outputs = {
        ACCEPTED: lambda messages: _validate_applications(messages).filter(
            F.size("violations") == 0
        ),
        REVIEW: lambda messages: _validate_applications(messages).filter(
            F.size("violations") > 0
        ),
    }
    return consume(spark, source, outputs, sink, checkpoint, every)


def stream_decode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid messages with the nine numeric features in model input order."""
    sink = decode_stream(
        spark,
        table_path(data_dir, "application_messages"),
        *new_sink_and_checkpoint(spark)
    )
    return APPLICATIONS.read(sink).select(
        *MESSAGE_ID_COLUMNS,
        "produced_at",
        "loan_id",
        F.array(*NUMERICS).alias("features")
    )


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated malformed messages with their failure reason and invalid fields."""
    source = table_path(data_dir, "application_messages")
    sink = consume(spark, source, {}, *new_sink_and_checkpoint(spark))
    payload_bytes = F.zeroifnull(F.octet_length("payload")).alias("payload_bytes")
    return QUARANTINE.read(sink).select(
        *MESSAGE_ID_COLUMNS, "reason", "bad_fields", payload_bytes
    )


def stream_validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded application with its form limit violations and its route."""
    source = table_path(data_dir, "application_messages")
    sink = validate_stream(spark, source, *new_sink_and_checkpoint(spark))
    routed_df = union_all(
        table.read(sink).withColumn("route", F.lit(table.name))
        for table in (ACCEPTED, REVIEW)
    )
    return routed_df.select(*MESSAGE_ID_COLUMNS, "loan_id", "violations", "route")
