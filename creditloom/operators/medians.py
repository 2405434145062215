"""Exact and approximate medians, without interpolation: the median of 1, 2, 3 and 4 is 2."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import finite_or_null, is_finite
from creditloom.operators.ordering import BUCKET_ID, assign_range_buckets
from creditloom.operators.reshape import (
    explode_structs,
    build_struct,
    aggregate_to_rows,
    fill_missing_keys,
)
from creditloom.operators.sizing import materialize_and_measure
from creditloom.sources.tables import create_small_df
from creditloom.workspace import materialize

RANK_ERROR = 0.01

_GROUP_KEYS = ["column_name", "group_name"]


def approx_median(column: str, rank_error: float = RANK_ERROR) -> Column:
    """Build an aggregate for the median of the finite values, accurate to within ``rank_error``."""
    return F.percentile_approx(
        finite_or_null(column), 0.5, math.ceil(1 / rank_error)
    ).cast("double")


def approx_median_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and an approximate ``median_value`` per column, using fixed-size sketches."""
    structs = [
        build_struct(
            column_name=name,
            value_count=F.count(finite_or_null(name)),
            median_value=approx_median(name),
        )
        for name in columns
    ]
    return aggregate_to_rows(df, structs)


def exact_median_table(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, Column]
) -> DataFrame:
    """Compute ``value_count`` and ``median_value`` per ``column_name`` and ``group_name`` in one scan.

    ``groups`` maps group names to row predicates, which may overlap.
    """
    group_keys = [(name, group) for name in columns for group in groups]
    keys_df = create_small_df(
        df.sparkSession, group_keys, "column_name string, group_name string"
    )
    return fill_missing_keys(
        _compute_medians(df, columns, groups), keys_df, ["value_count"]
    )


def exact_median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has finite values."""
    medians_df = _compute_medians(df, columns, {"all": F.lit(True)})
    return dict(medians_df.select("column_name", "median_value").collect())


def _compute_medians(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, Column]
) -> DataFrame:
    counts = materialize_and_measure(_count_values(df, columns, groups), "tallies")
    candidates_df = (
        counts.frame
        if counts.fits_one_task()
        else _collapse_non_median_buckets(counts.frame)
    )
    if counts.fits_one_task() and len(columns) == len(groups) == 1:
        # A single (column, group) pair ends up in one partition anyway; coalescing avoids a shuffle.
        candidates_df = candidates_df.coalesce(1)
    return _select_median_rows(candidates_df).select(
        *_GROUP_KEYS, "value_count", F.col("value").alias("median_value")
    )


def _count_values(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, Column]
) -> DataFrame:
    """Count the occurrences of each value, so a frequent value is shuffled only once per task."""
    values_df = df.select(
        *(condition.alias(group) for group, condition in groups.items()),
        F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "column_no", "value"
        ),
    )
    counts_df = (
        values_df.filter(is_finite("value"))
        .groupBy("column_no", "value")
        .agg(*(F.count_if(group).alias(group) for group in groups))
    )
    return counts_df.select(
        F.get(F.lit(list(columns)), "column_no").alias("column_name"),
        "value",
        explode_structs(
            build_struct(group_name=group, weight=F.col(group)) for group in groups
        ),
    ).filter(F.col("weight") > 0)


def _select_median_rows(counts_df: DataFrame) -> DataFrame:
    """Return the row holding the median of each (column, group) pair, with the pair's ``value_count``."""
    window = Window.partitionBy(*_GROUP_KEYS)
    cumulative_df = counts_df.withColumns(
        {
            "value_count": F.sum("weight").over(window),
            "_reached": F.sum("weight").over(window.orderBy("value")),
        }
    )
    median_rank = F.shiftright(F.col("value_count") + 1, 1)
    return cumulative_df.filter(
        median_rank.between(F.col("_reached") - F.col("weight") + 1, F.col("_reached"))
    )


def _collapse_non_median_buckets(counts_df: DataFrame) -> DataFrame:
    """Reduce the value counts so each (column, group) pair fits in one task, preserving its median.

    Only the range bucket containing the median keeps its values; every other bucket is aggregated
    to a single row. The broadcast has one row per pair.
    """
    keys = [*_GROUP_KEYS, BUCKET_ID]
    bucketed_df = materialize(
        assign_range_buckets(counts_df, [*_GROUP_KEYS, "value"]), "sliced-tallies"
    )
    totals_df = bucketed_df.groupBy(*keys).agg(
        F.max("value").alias("value"), F.sum("weight").alias("weight")
    )
    median_buckets_df = F.broadcast(_select_median_rows(totals_df).select(*keys))
    return bucketed_df.join(median_buckets_df, keys, "semi").unionByName(
        totals_df.join(median_buckets_df, keys, "anti")
    )
