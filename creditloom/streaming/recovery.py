"""Restart recovery simulation and output reconciliation for the scoring stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.messages import MESSAGE_ID_COLUMNS
from creditloom.operators.reshape import union_all
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table_at
from creditloom.streaming.consumer import QUARANTINE
from creditloom.streaming.runner import new_sink_and_checkpoint
from creditloom.streaming.scoring import (
    PREDICTIONS,
    score_stream,
    get_topic_and_model_paths,
)
from creditloom.workspace import new_folder


def reconcile_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Return a scoring sink's row counts and offset range per partition to compare to the topic."""
    store = Store(spark, sink)
    processed_df = union_all(
        [
            PREDICTIONS.read(store).select(*MESSAGE_ID_COLUMNS, "prediction"),
            QUARANTINE.read(store).select(*MESSAGE_ID_COLUMNS, "reason"),
        ]
    )
    return processed_df.groupBy("topic_partition").agg(
        F.count_if(F.isnull("reason")).alias("scored_rows"),
        F.count("reason").alias("quarantined_rows"),
        F.count_if(F.col("prediction") == 1).alias("predicted_defaults"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )


def rehearse_restart(spark: SparkSession, message_log: str, model: str) -> DataFrame:
    """Score a full message log across three restarts and reconcile the output.

    The initial run scores the first half of the log, then its checkpoint is discarded to simulate
    a failure just after writing, so the first restart replays those batches. The second resumes
    from the checkpoint once the remaining messages have arrived, and the third has no new data.
    """
    messages = read_table_at(spark, message_log, "application_messages")
    event_time = F.unix_seconds("produced_at")
    median_time = messages.agg(
        F.zeroifnull(F.percentile_approx(event_time, 0.5, 100))
    ).first()[0]
    topic, (sink, checkpoint) = new_folder(spark, "topic"), new_sink_and_checkpoint(
        spark
    )
    run_scoring = partial(score_stream, spark, topic, model, sink)

    messages.filter(event_time <= median_time).write.parquet(topic)
    run_scoring(new_folder(spark, "lost-checkpoint"))
    run_scoring(checkpoint)
    messages.filter(event_time > median_time).write.parquet(topic, mode="append")
    run_scoring(checkpoint)
    run_scoring(checkpoint)
    return reconcile_stream(spark, sink)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored and quarantined message counts per partition after simulated restarts."""
    return rehearse_restart(spark, *get_topic_and_model_paths(data_dir))
