"""Binary classification metrics, computed for any number of models and segments at once.

The input has one row per prediction: the grouping columns ``by``, the probability ``p_default``
and the label ``defaulted``, which is 0 or 1. Default is the positive class. MLlib's evaluators
give the same results, but need one scan per metric and group.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import ratio_or_zero
from creditloom.functions.verdicts import prediction
from creditloom.operators.lookup import lookup
from creditloom.operators.ordering import (
    BUCKET_ID,
    repartition_by_bucket,
    assign_range_buckets,
)
from creditloom.operators.score_runs import count_concordant_pairs_by_bucket
from creditloom.operators.sizing import measure_table, materialize_and_measure
from creditloom.schema import LABEL
from creditloom.workspace import materialize

SCORE = "p_default"
CONFUSION_COLUMNS = ("true_pos", "false_pos", "false_neg", "true_neg")

_CLASS_COUNT_COLUMNS = ("positives", "negatives")

# Approximate maximum number of scores that one task aggregates and ranks.
SCORES_PER_TASK = 1_000_000


def sums(columns: Sequence[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def _count_classes() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    ]


def _confusion_count_exprs(predicted: Column | None) -> dict[str, Column]:
    flagged = (prediction(SCORE) if predicted is None else predicted) == 1
    defaulted = F.col(LABEL) == 1
    cells = (
        flagged & defaulted,
        flagged & ~defaulted,
        ~flagged & defaulted,
        ~flagged & ~defaulted,
    )
    return {name: F.count_if(cell) for name, cell in zip(CONFUSION_COLUMNS, cells)}


def confusion_counts(scored: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Return the confusion matrix counts per group. Also supports streaming DataFrames."""
    cells = _confusion_count_exprs(None)
    return scored.groupBy(*by).agg(
        *(count.alias(name) for name, count in cells.items())
    )


def with_class_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the metrics derived from confusion matrix counts.

    Weighted metrics average both classes by their support, treating 0/0 as 0.
    """
    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_COLUMNS)
    positives = true_pos + false_neg
    negatives = true_neg + false_pos
    row_count = positives + negatives
    errors = false_pos + false_neg
    accuracy = F.try_divide(true_pos + true_neg, row_count)
    default_precision = ratio_or_zero(true_pos, true_pos + false_pos)

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        return F.try_divide(
            positives * positive_metric + negatives * negative_metric, row_count
        )

    def f1(correct: Column) -> Column:
        return ratio_or_zero(2 * correct, 2 * correct + errors)

    return counts_df.withColumns(
        {
            "row_count": row_count,
            "accuracy": accuracy,
            "majority_accuracy": F.try_divide(
                F.greatest(positives, negatives), row_count
            ),
            "weighted_precision": weighted_average(
                default_precision, ratio_or_zero(true_neg, true_neg + false_neg)
            ),
            "weighted_recall": accuracy,
            "weighted_f1": weighted_average(f1(true_pos), f1(true_neg)),
            "default_precision": default_precision,
            "default_recall": ratio_or_zero(true_pos, positives),
        }
    )


def _merge_score_ranges(
    ranges_df: DataFrame,
    by: Sequence[str],
    order: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge consecutive score ranges into one row per group.

    ``_wins`` counts the concordant pairs within a range. In addition, each positive in a range
    forms a concordant pair with every negative in the preceding ranges.
    """
    cumulative_window = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_negatives = F.sum("negatives").over(cumulative_window) - F.col(
        "negatives"
    )
    concordant_pairs = (
        F.col("_wins") + F.col("positives").cast("double") * preceding_negatives
    )
    grouped = ranges_df.withColumn("_wins", concordant_pairs).groupBy(*by)
    return grouped.agg(*sums([*_CLASS_COUNT_COLUMNS, "_wins", *extra_columns]))


def _pair_count() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def _with_roc_auc(merged_df: DataFrame) -> DataFrame:
    return merged_df.withColumn("roc_auc", F.try_divide("_wins", _pair_count())).drop(
        "_wins"
    )


def _sliced_tallies(
    scored: DataFrame, by: Sequence[str], totals: Mapping[str, Column], rows: int
) -> DataFrame:
    """Aggregate class counts and ``totals`` per group and score, with one partition per range bucket.

    For large inputs, the partition count is derived from the row count, because an input partition
    may hold scores for any number of models and the session's shuffle partition count is fixed.
    """
    keys = [*by, SCORE]
    agg_exprs = [
        *_count_classes(),
        *(total.alias(name) for name, total in totals.items()),
    ]
    num_partitions = ceil(rows / SCORES_PER_TASK)
    if num_partitions <= 1:
        return repartition_by_bucket(
            assign_range_buckets(scored.groupBy(*keys).agg(*agg_exprs), keys)
        )

    num_partitions = max(
        num_partitions, scored.sparkSession.sparkContext.defaultParallelism
    )
    # Salt the first aggregation with the source partition id to avoid skew from heavily tied scores.
    salted_df = scored.withColumn("_from", F.spark_partition_id()).repartition(
        num_partitions, *keys, "_from"
    )
    partial_df = (
        salted_df.groupBy(*keys, "_from")
        .agg(*agg_exprs)
        .repartitionByRange(num_partitions, *keys)
    )
    counts_df = partial_df.groupBy(*keys).agg(*sums([*_CLASS_COUNT_COLUMNS, *totals]))
    return counts_df.withColumn(BUCKET_ID, F.spark_partition_id()).repartitionById(
        num_partitions, BUCKET_ID
    )


def _aggregate_sorted_runs(
    scored: DataFrame, by: Sequence[str], totals: Mapping[str, Column], rows: int
) -> DataFrame:
    """Aggregate bucketed sorted runs to one row per group, computing ``totals`` in a separate scan."""
    num_partitions = max(
        ceil(rows / SCORES_PER_TASK),
        scored.sparkSession.sparkContext.defaultParallelism,
    )
    zero_columns = [
        F.lit(0).alias(name) for name in (BUCKET_ID, *_CLASS_COUNT_COLUMNS, "_wins")
    ]
    totals_df = scored.groupBy(*by).agg(
        *zero_columns, *(total.alias(name) for name, total in totals.items())
    )
    buckets_df = count_concordant_pairs_by_bucket(
        scored, by, SCORE, rows, num_partitions
    )
    combined_df = buckets_df.unionByName(totals_df, allowMissingColumns=True)
    return _merge_score_ranges(combined_df, by, BUCKET_ID, list(totals))


def roc_auc(
    scored: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``roc_auc`` per group; ties count as half.

    Equal scores are pre-aggregated and then ranked per range bucket, so neither heavy ties nor a
    model with most of the rows causes skew. ``totals`` are additional counts or sums to compute in
    the same scan. The AUC is null unless both classes are present.

    Set ``few_groups`` for materialized scores of a few models. Large inputs are then ranked as
    sorted runs, which takes three scans but shuffles far fewer rows.
    """
    totals, rows = totals or {}, scored.count()
    if few_groups and by and rows > SCORES_PER_TASK:
        return _with_roc_auc(_aggregate_sorted_runs(scored, by, totals, rows))
    counts_df = _sliced_tallies(scored, by, totals, rows).withColumn(
        "_wins", _pair_count() / 2
    )
    buckets_df = _merge_score_ranges(counts_df, [*by, BUCKET_ID], SCORE, list(totals))
    return _with_roc_auc(_merge_score_ranges(buckets_df, by, BUCKET_ID, list(totals)))


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], max_error: float = 0.002, bins: int = 4096
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error`` using a histogram of the scores.

    Only pairs that share a bin with several distinct scores can be misranked, which bounds each
    group's error. Groups whose bound exceeds ``max_error`` fall back to the exact computation.
    """
    histogram_df = scored.groupBy(*by, F.floor(F.col(SCORE) * bins).alias("_bin")).agg(
        *_count_classes(), (F.min(SCORE) < F.max(SCORE)).alias("_is_mixed")
    )
    error_bound = F.when(F.col("_is_mixed"), _pair_count() / 2).otherwise(0.0)
    ranges_df = histogram_df.withColumns(
        {"_wins": _pair_count() / 2, "_doubt": error_bound}
    )
    estimates_df = materialize(
        _with_roc_auc(_merge_score_ranges(ranges_df, by, "_bin", ["_doubt"])), "areas"
    )

    within_tolerance = F.col("_doubt") <= max_error * _pair_count()
    accepted_df = estimates_df.filter(within_tolerance).drop("_doubt")
    fallback_groups = measure_table(estimates_df.filter(~within_tolerance).select(*by))
    if not fallback_groups.rows:
        return accepted_df
    return accepted_df.unionByName(
        roc_auc(lookup(scored, fallback_groups, by, spread_by=SCORE), by)
    )


def evaluate(
    scored: DataFrame,
    by: Sequence[str],
    predicted: Column | None = None,
    totals: Mapping[str, Column] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Compute confusion matrix counts, their derived metrics and the exact ROC AUC in one scan.

    ``predicted`` overrides the standard rule that a probability above 0.5 predicts default.
    See ``roc_auc`` for ``few_groups``.
    """
    agg_exprs = {**_confusion_count_exprs(predicted), **(totals or {})}
    return with_class_metrics(roc_auc(scored, by, agg_exprs, few_groups))


def sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return confusion counts and ROC points per group at every ``threshold_pct`` from 0 to 100.

    Rows are first aggregated by the number of thresholds they exceed, so at most 101 rows per group
    are exploded across the thresholds, rather than the full input.
    """
    nearest_pct = F.rint(F.col(SCORE) * 100)
    num_exceeded = nearest_pct.cast("int") + (F.col(SCORE) > nearest_pct / 100).cast(
        "int"
    )
    counts_df = scored.groupBy(*by, num_exceeded.alias("_exceeded")).agg(
        *_count_classes()
    )

    flagged = F.col("threshold_pct") < F.col("_exceeded")

    def sum_if(condition: Column, rows: str) -> Column:
        return F.sum(F.when(condition, F.col(rows)).otherwise(0))

    confusion_df = (
        counts_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy(*by, "threshold_pct")
        .agg(
            sum_if(flagged, "positives").alias("true_pos"),
            sum_if(flagged, "negatives").alias("false_pos"),
            sum_if(~flagged, "positives").alias("false_neg"),
            sum_if(~flagged, "negatives").alias("true_neg"),
        )
    )
    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_COLUMNS)
    return confusion_df.withColumns(
        {
            "true_pos_rate": F.try_divide(true_pos, true_pos + false_neg),
            "false_pos_rate": F.try_divide(false_pos, false_pos + true_neg),
            "default_precision": F.try_divide(true_pos, true_pos + false_pos),
        }
    )


def score_deciles(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return score statistics, defaults, lift and cumulative capture rate per group and decile.

    Decile 1 is the riskiest. A row's decile is derived from the exact number of higher scores, so
    tied scores share a decile and some deciles may be missing. As in ``roc_auc``, score counts are
    accumulated per range bucket.
    """
    row_count = F.col("row_count")
    default_count = F.col("default_count")
    counts_df = scored.groupBy(*by, SCORE).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("default_count"),
    )
    bucketed_df = repartition_by_bucket(
        assign_range_buckets(counts_df, [*by, F.desc(SCORE)])
    )
    bucket_window = Window.partitionBy(*by, BUCKET_ID).orderBy(F.desc(SCORE))
    ranked_df = materialize(
        bucketed_df.withColumn(
            "_above", F.sum(row_count).over(bucket_window) - row_count
        ),
        "tallies",
    )

    group_window = Window.partitionBy(*by)
    offsets_df = (
        ranked_df.groupBy(*by, BUCKET_ID)
        .agg(*sums(["row_count"]))
        .select(
            *by,
            BUCKET_ID,
            (F.sum(row_count).over(group_window.orderBy(BUCKET_ID)) - row_count).alias(
                "_earlier"
            ),
            F.sum(row_count).over(group_window).alias("_all"),
        )
    )
    decile = F.expr("int(1 + 10 * (_earlier + _above) div _all)").alias("decile")
    grouped = lookup(
        ranked_df,
        materialize_and_measure(offsets_df, "slices"),
        [*by, BUCKET_ID],
        SCORE,
    ).groupBy(*by, decile)
    total_rows = F.sum(row_count).over(group_window)
    total_defaults = F.sum(default_count).over(group_window)
    cumulative_defaults = F.sum(default_count).over(group_window.orderBy("decile"))
    return grouped.agg(
        *sums(["row_count", "default_count"]),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        (F.sum(F.col(SCORE) * row_count) / F.sum(row_count)).alias("mean_score"),
    ).withColumns(
        {
            "default_rate": default_count / row_count,
            "lift": F.try_divide(
                default_count / row_count, total_defaults / total_rows
            ),
            "captured_share": F.try_divide(cumulative_defaults, total_defaults),
        }
    )
