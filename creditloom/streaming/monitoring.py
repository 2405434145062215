"""Running aggregates over the application stream.

They are stored as mergeable counts, sums and sketches, so a batch never rereads earlier messages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.times import utc_hour
from creditloom.functions.verdicts import prediction
from creditloom.models.serving import load_model
from creditloom.operators.messages import get_valid_messages, get_malformed_messages
from creditloom.operators.metrics import sums
from creditloom.operators.reshape import build_struct, aggregate_to_rows, union_all
from creditloom.schema import NUMERICS
from creditloom.sources.incremental import SummaryTable
from creditloom.sources.store import Store
from creditloom.sources.tables import table_path
from creditloom.streaming.consumer import consume
from creditloom.streaming.runner import new_sink_and_checkpoint
from creditloom.streaming.scoring import get_topic_and_model_paths

# A KLL sketch of this size takes about 25 kB and has a rank error of about 0.3%.
_SKETCH_SIZE = 1000


def _merge_hourly_aggregates(parts: DataFrame) -> DataFrame:
    sum_columns = ["unreadable_count", "default_count", "repaid_count", "p_default_sum"]
    scored_count = F.col("default_count") + F.col("repaid_count")
    hourly_df = parts.groupBy("hour_start").agg(*sums(sum_columns))
    return hourly_df.withColumn(
        "mean_p_default", F.try_divide("p_default_sum", scored_count)
    )


def _merge_profiles(parts: DataFrame) -> DataFrame:
    """Merge each column's stored and batch profiles. The input has at most two rows per column."""
    count = F.col("value_count")
    mean = F.col("mean_value")
    window = Window.partitionBy("column_name")
    pooled_mean = F.try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    sum_of_squares = F.col("squared_deviations") + count * F.pow(
        mean - F.col("_pooled_mean"), 2
    )
    merged_df = (
        parts.withColumn("_pooled_mean", pooled_mean)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.max("_pooled_mean").alias("mean_value"),
            F.sum(sum_of_squares).alias("squared_deviations"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    stddev = F.sqrt(F.col("squared_deviations") / (count - 1))
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    return merged_df.withColumns(
        {
            "stddev_value": F.when(count > 1, stddev),
            "median_value": F.when(count > 0, median),
        }
    )


HOURLY_VERDICTS = SummaryTable("hours", _merge_hourly_aggregates)
FEATURE_PROFILE = SummaryTable("profile", _merge_profiles)


def _profile(messages: DataFrame) -> DataFrame:
    profiles = [
        build_struct(
            column_name=name,
            value_count=F.count(name),
            mean_value=F.avg(name),
            squared_deviations=F.var_pop(name) * F.count(name),
            min_value=F.min(name),
            max_value=F.max(name),
            sketch=F.kll_sketch_agg_double(name, _SKETCH_SIZE),
        )
        for name in NUMERICS
    ]
    return aggregate_to_rows(get_valid_messages(messages), profiles)


def track_hours(
    spark: SparkSession,
    source: str,
    model: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Maintain ``hours``: predicted defaults, repayments and malformed messages per UTC hour."""
    scorer = load_model(spark, model)

    def to_partial_aggregates(messages: DataFrame) -> DataFrame:
        predicted = prediction("p_default")
        return union_all(
            [
                scorer.score(get_valid_messages(messages)),
                get_malformed_messages(messages),
            ]
        ).select(
            utc_hour("produced_at").alias("hour_start"),
            F.isnotnull("reason").cast("bigint").alias("unreadable_count"),
            predicted.eqNullSafe(1).cast("bigint").alias("default_count"),
            predicted.eqNullSafe(0).cast("bigint").alias("repaid_count"),
            F.col("p_default").alias("p_default_sum"),
        )

    return consume(
        spark, source, {HOURLY_VERDICTS: to_partial_aggregates}, sink, checkpoint, every
    )


def track_features(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> Store:
    """Maintain ``profile``: summary statistics and an approximate median per numeric feature."""
    return consume(spark, source, {FEATURE_PROFILE: _profile}, sink, checkpoint, every)


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction counts, malformed counts and mean default probability per event hour."""
    sink = track_hours(
        spark, *get_topic_and_model_paths(data_dir), *new_sink_and_checkpoint(spark)
    )
    return HOURLY_VERDICTS.read(sink).drop("p_default_sum")


def stream_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's exact count, mean, stddev, min, max and approximate median."""
    source = table_path(data_dir, "application_messages")
    sink = track_features(spark, source, *new_sink_and_checkpoint(spark))
    return FEATURE_PROFILE.read(sink).select(
        "column_name",
        "value_count",
        "mean_value",
        "stddev_value",
        "min_value",
        "max_value",
        "median_value",
    )
