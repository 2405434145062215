"""Stateful streaming aggregations over the model score log.

Aggregates are maintained in Spark's state store. Each micro-batch emits the full updated values
for every changed key, so writes to the sink are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.times import utc_day
from creditloom.functions.verdicts import is_labelled
from creditloom.operators.ensemble import latest_member_scores, with_ensemble
from creditloom.operators.keys import last_per_key
from creditloom.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_class_metrics,
)
from creditloom.plans.evaluation.score_log import filter_valid_scores
from creditloom.sources.incremental import Merge, SummaryTable, UpsertTable
from creditloom.sources.store import Store
from creditloom.sources.tables import stream_table_at, table_path
from creditloom.streaming.runner import new_sink_and_checkpoint, run_micro_batches


def _merge_by_latest_commit(keys: Sequence[str]) -> Merge:
    return lambda df: last_per_key(df, keys, "commit_no")


DECISIONS = UpsertTable("decisions", ("loan_id",), _merge_by_latest_commit(["loan_id"]))
DAILY_METRICS = SummaryTable(
    "days", _merge_by_latest_commit(["model_name", "event_day"])
)


def _upsert_changes(
    changes_df: DataFrame,
    table: SummaryTable | UpsertTable,
    sink: str,
    checkpoint: str,
    every: str | None,
) -> Store:
    store = Store(changes_df.sparkSession, sink)

    def upsert_batch(batch_df: DataFrame) -> None:
        with store.commit() as commit:
            table.write(commit, batch_df.withColumn("commit_no", F.lit(commit.number)))

    run_micro_batches(changes_df, upsert_batch, checkpoint, every)
    return store


def track_ensemble(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Upsert each loan's ensemble decision into ``decisions`` once all members have scored it.

    Scores can arrive or be revised at any time, so the on-disk state retains one row per loan.
    """
    scores_df = filter_valid_scores(stream_table_at(spark, source, "model_scores"))
    decisions_df = with_ensemble(latest_member_scores(scores_df))
    return _upsert_changes(decisions_df, DECISIONS, sink, checkpoint, every)


def track_metrics(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Upsert confusion counts and derived metrics per model and UTC day into ``days``."""
    scores_df = filter_valid_scores(
        stream_table_at(spark, source, "model_scores")
    ).filter(is_labelled())
    counts_df = confusion_counts(
        scores_df, ["model_name", utc_day("scored_at").alias("event_day")]
    )
    return _upsert_changes(
        with_class_metrics(counts_df), DAILY_METRICS, sink, checkpoint, every
    )


def stream_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest ensemble decision, regardless of when its three scores arrived."""
    sink = track_ensemble(
        spark, table_path(data_dir, "model_scores"), *new_sink_and_checkpoint(spark)
    )
    return DECISIONS.read(sink).select(
        "loan_id", "ensemble_prob", "ensemble_prediction", "decided_at"
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily confusion counts, accuracy and weighted F1 per model, including late data."""
    sink = track_metrics(
        spark, table_path(data_dir, "model_scores"), *new_sink_and_checkpoint(spark)
    )
    return DAILY_METRICS.read(sink).select(
        "model_name", "event_day", *CONFUSION_COLUMNS, "accuracy", "weighted_f1"
    )
