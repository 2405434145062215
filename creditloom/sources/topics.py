"""Message topics backed by Kafka or by a directory of Parquet files.

Both expose ``topic_partition``, ``topic_offset``, ``produced_at``, ``payload`` and ``key``, so
every streaming job runs on either backend.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.tables import BATCH_BYTES, SCHEMAS, stream_parquet

DEFAULT_TOPIC = "loan_application"

# Header for the event time in microseconds. The Kafka record timestamp is the publish time.
TIME_HEADER = "produced_at"


@dataclass(frozen=True)
class FolderTopic:
    """A message log in Parquet. A backlog is read in batches of about ``max_batch_bytes``."""

    location: str
    max_batch_bytes: int = BATCH_BYTES

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``key``, ``produced_at`` and ``payload``.

        Each call writes a new topic partition with the current timestamp as its id, so publishers
        do not need to read the log or coordinate offsets.
        """
        messages.select(
            F.lit(time.time_ns()).alias("topic_partition"),
            F.monotonically_increasing_id().alias("topic_offset"),
            "produced_at",
            "payload",
            F.col("key").cast("string"),
        ).write.parquet(self.location, mode="append")

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""
        schema = f"{SCHEMAS['application_messages']}, key string"
        return stream_parquet(spark, self.location, schema, self.max_batch_bytes)

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the messages currently in the topic, including their keys."""
        return spark.read.parquet(self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return Kafka source options for reading from the earliest offset in bounded batches."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "100000000",
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return Kafka sink options for writing without losing acknowledged messages."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``key``, ``produced_at`` and ``payload`` with at-least-once delivery."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the messages currently in the topic, including their keys."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.read_options())
        )


Topic = FolderTopic | KafkaTopic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    micros = F.unix_micros("produced_at").cast("string").cast("binary")
    headers = F.array(F.struct(F.lit(TIME_HEADER).alias("key"), micros.alias("value")))
    return messages.select(
        F.col("key").cast("string"),
        F.col("payload").alias("value"),
        headers.alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the record timestamp if there is no time header."""
    time_header = F.get(
        F.filter("headers", lambda header: header["key"] == TIME_HEADER), 0
    )
    event_time = F.timestamp_micros(
        time_header["value"].cast("string").try_cast("bigint")
    )
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.coalesce(event_time, "timestamp").alias("produced_at"),
        F.col("value").alias("payload"),
        F.col("key").cast("string"),
    )


def open_topic(address: str | Topic) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name?option=value`` or a directory path."""
    if isinstance(address, Topic):
        return address
    url = urlsplit(str(address))
    if url.scheme != "kafka":
        return FolderTopic(str(address))
    name = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))
