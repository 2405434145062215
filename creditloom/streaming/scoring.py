"""Streaming jobs that score loan applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.verdicts import decision_columns
from creditloom.models.scorecards import all_scorecards, score_as_of
from creditloom.models.serving import load_model
from creditloom.operators.messages import MESSAGE_ID_COLUMNS, get_valid_messages
from creditloom.sources.incremental import AppendTable, UpsertTable
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table_at, table_path
from creditloom.streaming.consumer import consume
from creditloom.streaming.runner import new_sink_and_checkpoint


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each loan's total message count and its latest verdict by ``produced_at``."""
    latest_record = F.max(F.struct("produced_at", *MESSAGE_ID_COLUMNS, "p_default"))
    aggregated_df = verdicts.groupBy("loan_id").agg(
        F.sum("message_count").alias("message_count"), latest_record.alias("_last")
    )
    latest_df = aggregated_df.select("loan_id", "message_count", "_last.*")
    return latest_df.select(
        "loan_id",
        "message_count",
        "produced_at",
        *MESSAGE_ID_COLUMNS,
        *decision_columns()
    )


PREDICTIONS = AppendTable("predictions")
LATEST_VERDICTS = UpsertTable("verdicts", ("loan_id",), _get_latest_verdicts)


def _select_predictions(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    return scored_df.select(
        *MESSAGE_ID_COLUMNS,
        "produced_at",
        "loan_id",
        *extra_columns,
        *decision_columns()
    )


def score_stream(
    spark: SparkSession,
    source: str,
    model: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Append verdicts for valid messages to ``predictions``; invalid ones go to ``quarantine``."""
    scorer = load_model(spark, model)
    outputs = {
        PREDICTIONS: lambda messages_df: _select_predictions(
            scorer.score(get_valid_messages(messages_df))
        )
    }
    return consume(spark, source, outputs, sink, checkpoint, every)


def score_stream_by_version(
    spark: SparkSession,
    source: str,
    saved_models: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Append to ``predictions`` using the model version active at each message's event time.

    Model versions are reloaded for every micro-batch, so a new version needs no restart.
    """

    def score_batch(messages_df: DataFrame) -> DataFrame:
        model_versions = all_scorecards(
            read_table_at(spark, saved_models, "saved_models")
        )
        return _select_predictions(
            score_as_of(get_valid_messages(messages_df), model_versions, "produced_at"),
            "model_id",
        )

    return consume(spark, source, {PREDICTIONS: score_batch}, sink, checkpoint, every)


def track_verdicts(
    spark: SparkSession,
    source: str,
    model: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Upsert each loan's latest verdict into ``verdicts``; stale messages only add to the count."""
    scorer = load_model(spark, model)

    def build_verdicts(messages_df: DataFrame) -> DataFrame:
        initial_count = F.lit(1).cast("bigint")
        return _select_predictions(
            scorer.score(get_valid_messages(messages_df))
        ).withColumn("message_count", initial_count)

    return consume(
        spark, source, {LATEST_VERDICTS: build_verdicts}, sink, checkpoint, every
    )


def get_topic_and_model_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the message log and saved models under ``data_dir``."""
    return table_path(data_dir, "application_messages"), table_path(
        data_dir, "saved_models"
    )


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's probability, prediction and verdict for each valid message."""
    sink = score_stream(
        spark, *get_topic_and_model_paths(data_dir), *new_sink_and_checkpoint(spark)
    )
    return PREDICTIONS.read(sink).drop("produced_at")


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid messages with the model active at event time; null if no version existed yet."""
    sink = score_stream_by_version(
        spark, *get_topic_and_model_paths(data_dir), *new_sink_and_checkpoint(spark)
    )
    return PREDICTIONS.read(sink).drop("produced_at", "verdict")


def stream_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan ID with its message count and the verdict for its latest message."""
    sink = track_verdicts(
        spark, *get_topic_and_model_paths(data_dir), *new_sink_and_checkpoint(spark)
    )
    return LATEST_VERDICTS.read(sink).drop(*MESSAGE_ID_COLUMNS)
