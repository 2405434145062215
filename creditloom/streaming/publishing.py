"""Publishing applications to a topic."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.messages import (
    MESSAGE_ID_COLUMNS,
    is_encodable,
    decode,
    encode_payload,
)
from creditloom.schema import NUMERICS
from creditloom.sources.incremental import AppendTable
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table_at, table_path
from creditloom.sources.topics import open_topic
from creditloom.streaming.consumer import consume
from creditloom.streaming.runner import new_sink_and_checkpoint
from creditloom.workspace import new_folder

TOPIC_SETTING = "spark.creditloom.topic"

MESSAGES = AppendTable("messages")

_log = logging.getLogger(__name__)


class Published(NamedTuple):
    """Counts of rows published and rows skipped for a missing id or numeric feature."""

    sent: int
    skipped: int


def publish_loans(spark: SparkSession, source: str, sink: str) -> Published:
    """Publish each complete loan as a JSON application, with its ``record_id`` as the key."""
    loans_df = read_table_at(spark, source, "loans")
    is_complete = is_encodable()
    open_topic(sink).publish(
        loans_df.filter(is_complete).select(
            F.col("record_id").alias("key"),
            F.current_timestamp().alias("produced_at"),
            encode_payload().alias("payload"),
        )
    )
    counts = Published(
        *loans_df.agg(F.count_if(is_complete), F.count_if(~is_complete)).first()
    )
    level = logging.WARNING if counts.skipped else logging.INFO
    _log.log(level, "Published %d loans and skipped %d incomplete ones.", *counts)
    return counts


def replay_messages(spark: SparkSession, message_log: str, sink: str) -> None:
    """Republish a log's distinct messages unchanged, keyed by original partition and offset."""
    messages = read_table_at(spark, message_log, "application_messages").distinct()
    open_topic(sink).publish(
        messages.withColumn("key", F.concat_ws("-", *MESSAGE_ID_COLUMNS))
    )


def _to_archive_records(messages: DataFrame) -> DataFrame:
    is_valid = F.isnull("reason")
    fields = (
        F.when(is_valid, F.col(name)).alias(name) for name in ("loan_id", *NUMERICS)
    )
    return messages.select(
        *MESSAGE_ID_COLUMNS, "key", "produced_at", "payload", *fields, "reason"
    )


def archive_topic(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Append each message to ``messages`` once, with its raw key, payload and decoded fields."""
    return consume(
        spark,
        source,
        {MESSAGES: _to_archive_records},
        sink,
        checkpoint,
        every,
        keep_raw=True,
    )


def publish_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical loans and return each stored message with its decoded values."""
    sink = new_folder(spark, "topic")
    publish_loans(spark, table_path(data_dir, "loans"), sink)
    return decode(open_topic(sink).read(spark)).select(
        F.col("key").cast("bigint").alias("record_id"),
        F.col("payload").cast("string"),
        "loan_id",
        F.array(*NUMERICS).alias("features"),
    )


def broker_topic_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the message log to a topic and return the messages consumed from its earliest offset.

    The topic is configured by ``spark.creditloom.topic``, such as ``kafka://broker:9092/loans``,
    and defaults to a new ``FolderTopic``. Each message's ``key`` is its original partition and
    offset, and ``reason`` is null for valid messages.
    """
    topic = spark.conf.get(TOPIC_SETTING, None) or new_folder(spark, "topic")
    replay_messages(spark, table_path(data_dir, "application_messages"), topic)
    return MESSAGES.read(archive_topic(spark, topic, *new_sink_and_checkpoint(spark)))
