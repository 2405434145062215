"""Cosine similarity and L2, L1 and L3 distances between vectors, computed together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.vectors import (
    Vector,
    cosine_similarity,
    euclidean_distance,
    is_valid_vector,
    manhattan_distance,
    minkowski_distance,
)

MEASURES = ("cosine", "euclidean", "manhattan", "minkowski")


def _enforce_distance_order(df: DataFrame) -> DataFrame:
    """Clamp the distances so that L3 <= L2 <= L1 holds despite rounding errors."""
    return df.withColumn("euclidean", F.least("euclidean", "manhattan")).withColumn(
        "minkowski", F.least("minkowski", "euclidean")
    )


def with_distances(df: DataFrame, left: Vector, right: Vector) -> DataFrame:
    """Add a column for each of the four measures between ``left`` and ``right``."""
    functions = (
        cosine_similarity,
        euclidean_distance,
        manhattan_distance,
        minkowski_distance,
    )
    measures = {
        name: measure(left, right) for name, measure in zip(MEASURES, functions)
    }
    return _enforce_distance_order(df.withColumns(measures))


def distances_to_anchor(
    df: DataFrame, key: str, vector: str, anchor: Sequence[float]
) -> DataFrame:
    """Return ``key`` and the four measures between an array column and a constant vector.

    The measures are null for arrays with a different length or a missing element. Does not shuffle.
    """
    vector_col = F.col(vector)
    valid_vector = F.when(
        is_valid_vector(vector_col) & (F.size(vector_col) == len(anchor)), vector_col
    )
    vectors_df = df.select(key, valid_vector.alias(vector))
    anchor_col = F.lit(list(anchor)).cast("array<double>")
    return with_distances(vectors_df, vector_col, anchor_col).select(key, *MEASURES)
