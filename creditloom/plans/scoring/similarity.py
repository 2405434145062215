"""Feature drift and distance metrics for applications and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite
from creditloom.functions.times import utc_day
from creditloom.functions.vectors import is_valid_vector
from creditloom.operators.distances import MEASURES, distances_to_anchor, with_distances
from creditloom.operators.messages import decode, get_valid_messages
from creditloom.operators.moments import class_moments, column_moments, pool_moments
from creditloom.operators.reshape import build_struct, aggregate_to_rows
from creditloom.operators.scaling import Standardizer
from creditloom.schema import LABEL, NUMERICS
from creditloom.sources.tables import read_table


def daily_drift(applications_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare each numeric feature's daily mean and standard deviation with the loan history.

    Applications are grouped by the UTC date of ``produced_at``.
    """
    train_moments = column_moments(history_df, NUMERICS)
    comparisons = [
        build_struct(
            column_name=name,
            message_count=F.count("*"),
            day_mean=F.avg(name),
            day_stddev=F.stddev_samp(name),
            train_mean=F.lit(moments.mean).cast("double"),
            train_stddev=F.lit(moments.stddev).cast("double"),
        )
        for name, moments in train_moments.items()
    ]
    dated_df = applications_df.withColumn("event_day", utc_day("produced_at"))
    return aggregate_to_rows(dated_df, comparisons, by=["event_day"]).withColumn(
        "mean_shift",
        F.try_divide(F.col("day_mean") - F.col("train_mean"), "train_stddev"),
    )


def distances_to_classes(
    applications_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute distances to the class centroids in standardized feature space.

    Returns one row per complete application and ``profile_class``.
    """
    moments_by_class = class_moments(
        history_df.filter(all_finite(NUMERICS)), NUMERICS, LABEL
    )
    standardizer = Standardizer.from_moments(pool_moments(moments_by_class, NUMERICS))
    centroids = [
        build_struct(
            profile_class=label,
            _profile=[
                scaler.scale(moments[scaler.column].mean)
                for scaler in standardizer.scales
            ],
        )
        for label, moments in moments_by_class.items()
    ]
    centroid_array = F.array(*centroids).cast(
        "array<struct<profile_class int, _profile array<double>>>"
    )
    pairs_df = (
        applications_df.filter(all_finite(NUMERICS))
        .withColumns(dict(zip(NUMERICS, standardizer.scaled())))
        .select("*", F.inline(centroid_array))
    )
    centroid_columns = [F.col("_profile")[i] for i in range(len(NUMERICS))]
    return with_distances(
        pairs_df, [F.col(name) for name in NUMERICS], centroid_columns
    ).drop("_profile")


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily application drift from the training data, in training standard deviations.

    A large ``mean_shift`` warns of a population shift or unit change before it distorts the scores.
    """
    messages_df = read_table(spark, data_dir, "application_messages").distinct()
    return daily_drift(
        get_valid_messages(decode(messages_df)), read_table(spark, data_dir, "loans")
    )


def application_class_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's distances to the repaid and defaulted class centroids."""
    forms_df = read_table(spark, data_dir, "form_applications")
    submissions_df = forms_df.select("submission_id", *NUMERICS).distinct()
    distances_df = distances_to_classes(
        submissions_df, read_table(spark, data_dir, "loans")
    )
    return distances_df.select("submission_id", "profile_class", *MEASURES)


def vector_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's distances to the first valid embedding by ``vec_id``.

    Distances are null for invalid embeddings and mismatched dimensions.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    anchor_row = (
        embeddings_df.filter(is_valid_vector(F.col("embedding")))
        .orderBy("vec_id")
        .first()
    )
    return distances_to_anchor(
        embeddings_df, "vec_id", "embedding", anchor_row.embedding if anchor_row else []
    )
