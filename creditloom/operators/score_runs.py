"""Concordant pair counting for large datasets, with scores shuffled as sorted runs.

Each shuffled row packs thousands of scores instead of one.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.batches import coalesce_batches
from creditloom.functions.draws import SEED
from creditloom.functions.verdicts import is_labelled
from creditloom.operators.ordering import BUCKET_ID
from creditloom.schema import LABEL
from creditloom.shipping import ship_library

# Approximate number of scores that a scan task sorts at a time.
_SCORES_PER_SORT = 2_000_000

# Scores sampled per bucket to estimate boundaries. Affects bucket sizes, never the result.
_SAMPLES_PER_BUCKET = 200

_RUN_SCHEMA = f"{BUCKET_ID} int, scores binary, positives binary, negatives binary"
_BUCKET_STATS_SCHEMA = (
    f"{BUCKET_ID} int, positives bigint, negatives bigint, _wins double"
)


def _build_runs(
    limits: np.ndarray, scores: np.ndarray, labels: np.ndarray
) -> dict[str, pa.Array]:
    """Pack each non-empty bucket's sorted distinct scores and their per-class counts."""
    unique_scores, counts = np.unique(scores, return_counts=True)
    positive_indices = unique_scores.searchsorted(np.sort(scores[labels == 1]))
    positives = np.bincount(positive_indices, minlength=len(unique_scores))
    offsets = np.concatenate(
        [[0], unique_scores.searchsorted(limits), [len(unique_scores)]]
    )
    bucket_ids = np.flatnonzero(np.diff(offsets))
    arrays = {
        "scores": unique_scores,
        "positives": positives.astype(np.int32),
        "negatives": (counts - positives).astype(np.int32),
    }
    return {BUCKET_ID: pa.array(bucket_ids, pa.int32())} | {
        name: pa.array(
            [values[offsets[i] : offsets[i + 1]].tobytes() for i in bucket_ids]
        )
        for name, values in arrays.items()
    }


def _iter_sorted_runs(
    by: list[str], limits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aggregations = [("_score", "list"), (LABEL, "list")]
    for table in coalesce_batches(batches, _SCORES_PER_SORT):
        groups = table.group_by(by, use_threads=False).aggregate(aggregations)
        for i in range(len(groups)):
            group_arrays = (
                groups[f"{name}_list"][i].values.to_numpy() for name, _ in aggregations
            )
            runs = _build_runs(limits, *group_arrays)
            keys = {
                name: pa.repeat(groups[name][i], len(runs[BUCKET_ID])) for name in by
            }
            yield pa.record_batch(keys | runs)


def _rank(runs: pa.Table) -> dict[str, list]:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(runs[name].to_pylist()), dtype)

    _, score_indices = np.unique(
        unpack_column("scores", np.float64), return_inverse=True
    )
    positives = np.bincount(score_indices, unpack_column("positives", np.int32))
    negatives = np.bincount(score_indices, unpack_column("negatives", np.int32))
    return {
        "positives": [int(positives.sum())],
        "negatives": [int(negatives.sum())],
        "_wins": [float(positives @ (negatives.cumsum() - negatives / 2))],
    }


def count_concordant_pairs_by_bucket(
    df: DataFrame, by: Sequence[str], score_col: str, num_rows: int, num_buckets: int
) -> DataFrame:
    """Count positives, negatives and concordant pairs (``_wins``) per group and score bucket.

    Tied pairs count as 0.5, and equal scores are aggregated before the shuffle. ``num_rows`` is
    the approximate row count of ``df``.
    """
    ship_library(df.sparkSession)
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(-np.inf)).alias("_score")
    scores_df = df.filter(is_labelled()).select(
        *by, score, F.col(LABEL).cast("tinyint")
    )
    sample_df = scores_df.select("_score").sample(
        min(num_buckets * _SAMPLES_PER_BUCKET / num_rows, 1.0), SEED
    )
    limits = sample_df.approxQuantile(
        "_score", [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    )
    keys = [*by, BUCKET_ID]

    def build_schema(ddl: str) -> StructType:
        return StructType([*(df.schema[name] for name in by), *StructType.fromDDL(ddl)])

    def compute_bucket_stats(runs: pa.Table) -> pa.Table:
        return pa.table({name: runs[name][:1] for name in keys} | _rank(runs))

    runs_df = scores_df.mapInArrow(
        partial(_iter_sorted_runs, list(by), np.array(limits)),
        build_schema(_RUN_SCHEMA),
    )
    partitioned_df = runs_df.repartitionById(num_buckets, BUCKET_ID)
    return partitioned_df.groupBy(*keys).applyInArrow(
        compute_bucket_stats, build_schema(_BUCKET_STATS_SCHEMA)
    )
