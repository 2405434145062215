"""Application topic consumer with exactly-once processing.

A message can be redelivered at any time. Spark's ``dropDuplicates`` would keep one state row per
message forever and shuffle all copies of a message to one task. Instead, the sink tracks processed
offsets in a bitmap, written in the same commit as the results. This deduplicates messages whether
they are redelivered, replayed after a failure or reread after a lost checkpoint.
"""

import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.messages import decode, get_malformed_messages
from creditloom.sources.incremental import AppendTable, IncrementalTable, UpsertTable
from creditloom.sources.store import Store
from creditloom.sources.topics import Topic, open_topic
from creditloom.streaming.runner import run_micro_batches
from creditloom.workspace import cached

Outputs = Mapping[IncrementalTable, Callable[[DataFrame], DataFrame]]
"""Maps each sink table to the transform that builds its rows from decoded messages."""

# Maximum number of ranges used to prune the seen offsets to those near the current batch.
_OFFSET_RANGES = 64

# A block is 64 consecutive offsets of a partition, stored as a bitmap in one bigint.
_BLOCK_KEY = ["topic_partition", "block"]


def _merge_offset_bitmaps(blocks: DataFrame) -> DataFrame:
    merged_df = blocks.groupBy(*_BLOCK_KEY).agg(F.bit_or("bits").alias("bits"))
    return merged_df.sortWithinPartitions(*_BLOCK_KEY)


SEEN_OFFSETS = UpsertTable("seen_offsets", tuple(_BLOCK_KEY), _merge_offset_bitmaps)
QUARANTINE = AppendTable("quarantine")


def _with_offset_bit(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            "block": F.expr("topic_offset >> 6"),
            "bits": F.expr("1L << int(topic_offset & 63)"),
        }
    )


def _build_block_pruning_filter(messages: DataFrame) -> Column:
    """Build a pushdown filter that lets Parquet skip blocks outside the batch's offset ranges."""
    buckets = messages.groupBy(F.pmod("topic_partition", F.lit(_OFFSET_RANGES)))
    ranges_df = buckets.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in _BLOCK_KEY)
    )
    partition, block = map(F.col, _BLOCK_KEY)
    conditions = [
        partition.between(*bounds.topic_partition) & block.between(*bounds.block)
        for bounds in ranges_df.collect()
    ]
    return reduce(operator.or_, conditions, F.lit(False))


def deduplicate_messages(batch: DataFrame, sink: Store) -> DataFrame:
    """Drop duplicate and already processed messages, and add the ``block`` and ``bits`` columns."""
    distinct_df = _with_offset_bit(batch.distinct())
    if not sink.exists():
        return distinct_df
    seen_df = SEEN_OFFSETS.read_where(
        sink, _build_block_pruning_filter(_with_offset_bit(batch))
    )
    joined_df = distinct_df.join(
        seen_df.withColumnRenamed("bits", "_seen"), _BLOCK_KEY, "left"
    )
    return joined_df.filter(F.zeroifnull("_seen").bitwiseAND(F.col("bits")) == 0).drop(
        "_seen"
    )


def apply_batch(
    batch: DataFrame, sink: Store, outputs: Outputs, keep_raw: bool = False
) -> None:
    """Decode the batch's unprocessed messages and commit all their outputs atomically.

    Malformed messages always go to the sink's quarantine table. Message keys and the payloads of
    valid messages are passed to the output transforms only if ``keep_raw`` is set.
    """
    decoded_df = decode(
        deduplicate_messages(batch if keep_raw else batch.drop("key"), sink)
    )
    payload_if_needed = F.when(F.isnotnull("reason") | keep_raw, F.col("payload"))
    with cached(decoded_df.withColumn("payload", payload_if_needed)) as messages:
        if not messages.count() and sink.exists():
            return
        with sink.commit() as commit:
            for table, transform in outputs.items():
                table.write(commit, transform(messages))
            QUARANTINE.write(commit, get_malformed_messages(messages))
            SEEN_OFFSETS.write(commit, messages.select(*_BLOCK_KEY, "bits"))


def consume(
    spark: SparkSession,
    source: str | Topic,
    outputs: Outputs,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    keep_raw: bool = False,
) -> Store:
    """Consume the topic from the earliest unread offset and update the sink's tables."""
    store = Store(spark, sink)
    stream_df = open_topic(source).subscribe(spark)
    process_batch = partial(apply_batch, sink=store, outputs=outputs, keep_raw=keep_raw)
    run_micro_batches(stream_df, process_batch, checkpoint, every)
    return store
