"""Helpers for running Structured Streaming queries with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.workspace import new_folder, scratch_scope

STREAM_DEFAULTS = {
    # Use RocksDB to keep state on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce cached batches so partition and output file counts scale with batch size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs so a streaming query copies them at startup."""
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_micro_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``batch_handler``, which must be idempotent.

    Intermediate tables created by the handler are deleted after each batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            batch_handler(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _stream_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def new_sink_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    """Return unique sink and checkpoint paths under the shared working directory."""
    return new_folder(spark, "sink"), new_folder(spark, "checkpoint")
