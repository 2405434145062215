"""Global ordering and ranking without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.sources.tables import create_small_df
from creditloom.workspace import materialize

BUCKET_ID = "_slice"


def assign_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition id as ``BUCKET_ID``.

    Spark resamples the range boundaries each time the result is evaluated, so callers must
    materialize it before using it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BUCKET_ID, F.spark_partition_id()
    )


def repartition_by_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Give each bucket its own partition for windowing. Hash partitioning would cause collisions."""
    conf = bucketed_df.sparkSession.conf
    max_buckets = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        conf.get("spark.sql.shuffle.partitions"),
    )
    return bucketed_df.repartitionById(int(max_buckets), BUCKET_ID)


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a 1-based global rank as the bigint column ``rank_column``. The order must have no ties.

    Rows are numbered within each bucket. Only the bucket sizes and first row ids are collected,
    and one offset per bucket is broadcast to convert these numbers into global ranks.
    """
    sorted_df = assign_range_buckets(df, order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumn(rank_column, F.monotonically_increasing_id()), "ranked"
    )
    buckets = sorted(
        numbered_df.groupBy(BUCKET_ID).agg(F.min(rank_column), F.count("*")).collect()
    )
    start_ranks = accumulate((size for _, _, size in buckets), initial=1)
    offsets_df = create_small_df(
        df.sparkSession,
        [
            (bucket_id, start - first_id)
            for (bucket_id, first_id, _), start in zip(buckets, start_ranks)
        ],
        f"{BUCKET_ID} int, _shift bigint",
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), BUCKET_ID)
    return joined_df.select(
        *df.columns, (F.col(rank_column) + F.col("_shift")).alias(rank_column)
    )
