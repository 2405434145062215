"""Fit multiple learners on the same preprocessed data and score with all of them in one scan."""

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from math import ceil
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.models.batch_scoring import ArrayModel, batch_probabilities
from creditloom.models.binning import (
    EncodedRows,
    Encoding,
    PackedRows,
    bin_rows,
    packed_rows,
)
from creditloom.models.large_logistic import Coefficients, fit_coefficients, is_solvable
from creditloom.models.large_trees import fit_family, tree_families
from creditloom.models.learners import with_probability
from creditloom.models.preparation import FEATURES, FeatureSet, Preparation, Summary
from creditloom.models.serving import TrainedModel
from creditloom.operators.ensemble import (
    unpivot_model_scores,
    probability_column,
    fill_missing_models,
)
from creditloom.operators.metrics import evaluate
from creditloom.operators.reshape import with_columns_evaluated_once
from creditloom.schema import LABEL
from creditloom.workspace import cached, materialize

# Use one task per _MIN_ROWS_PER_TASK training rows, up to _SMALL_INPUT_TASKS. Beyond that, add
# tasks only once each would exceed _MAX_VALUES_PER_TASK values (rows x feature vector slots).
_MIN_ROWS_PER_TASK = 20_000
_SMALL_INPUT_TASKS = 256
_MAX_VALUES_PER_TASK = 32_000_000

# Rows per core at which a single fit saturates the cluster.
_SATURATION_ROWS_PER_CORE = 250_000

# Inputs with at least MIN_BINNED_ROWS rows are fitted from packed blocks. Each task then holds the
# histograms for a whole tree level, so wider vectors fall back to MLlib, which batches its nodes.
MIN_BINNED_ROWS = 250_000
_MAX_BINNED_SLOTS = 4096

Item = TypeVar("Item")
Result = TypeVar("Result")

# Packs a fixed set of rows into blocks, given an encoding and a block count.
RowPacker = Callable[[Encoding, int], AbstractContextManager[PackedRows]]


def fit_each(
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    rows: int,
    share_rows: bool = False,
) -> list[Result]:
    """Run independent fits of about ``rows`` rows each, with enough concurrency to use all cores.

    On small data a fit is a sequence of short jobs, so several fits share a cluster well. On large
    data they run sequentially, so only one caches its input at a time. With ``share_rows``, at
    least two run concurrently, so that one uses the cluster while the other is between jobs.
    """
    workers = ceil(
        spark.sparkContext.defaultParallelism * _SATURATION_ROWS_PER_CORE / max(rows, 1)
    )
    return _fit_concurrently(
        spark, fit, items, max(workers, 2) if share_rows else workers
    )


def _fit_concurrently(
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    at_a_time: int = 4,
) -> list[Result]:
    with ThreadPoolExecutor(at_a_time) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class FittedModels:
    """Named models with shared preprocessing. Block-trained models require their ``learners``."""

    preparation: Preparation
    fits: Mapping[str, Model | ArrayModel]
    learners: Mapping[str, Estimator] = field(default_factory=dict)

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return self.preparation.fitted_rows

    @cached_property
    def models(self) -> dict[str, Model]:
        """All models as standard MLlib models. Scoring does not require this conversion."""
        spark = SparkSession.active()
        return {
            name: (
                fit.as_model(spark, self.learners[name])
                if isinstance(fit, ArrayModel)
                else fit
            )
            for name, fit in self.fits.items()
        }

    @cached_property
    def _array_models(self) -> dict[str, ArrayModel]:
        """The models that are scored without assembling feature vectors."""
        array_models = {
            name: fit for name, fit in self.fits.items() if isinstance(fit, ArrayModel)
        }
        if not array_models:
            return {}
        for name, fit in self.fits.items():
            if (
                isinstance(fit, LogisticRegressionModel)
                and fit.getFamily() == "binomial"
            ):
                array_models[name] = Coefficients(
                    fit.coefficients.toArray(), fit.intercept
                )
        return array_models

    def _probabilities(self, encoded_cols: Iterable[str] = ()) -> dict[str, Column]:
        """Build each array model's probability column from ``encoded_cols`` or the raw columns."""
        if not self._array_models:
            return {}
        encoding = Encoding.of(self.preparation)
        return batch_probabilities(
            encoding, self._array_models, encoded_cols or encoding.columns()
        )

    def for_serving(self, name: str) -> TrainedModel:
        """Return the named model with its preprocessing stages, ready to be saved."""
        return TrainedModel.of(
            self.preparation, self.models[name], self._probabilities().get(name)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``<name>_prob`` column per model. Scores stay on their row, avoiding a join."""
        scored, probs = df, {}
        if self._array_models:
            # Rows are buffered during scoring. Encode first so unused strings are not buffered.
            columns = Encoding.of(self.preparation).columns()
            encoded = {f"_line{i}": column for i, column in enumerate(columns)}
            scored, probs = with_columns_evaluated_once(
                df, encoded
            ), self._probabilities(encoded)
        scored = scored.withColumns(
            {probability_column(name): col for name, col in probs.items()}
        )
        if vector_model_names := [name for name in self.fits if name not in probs]:
            scored = self.preparation.transform(scored)
        for name in vector_model_names:
            scored = with_probability(self.fits[name], scored, probability_column(name))
        return scored.select(*df.columns, *map(probability_column, self.fits))

    def evaluate(self, holdout_df: DataFrame) -> DataFrame:
        """Compute all evaluation metrics per ``model_name`` on labelled data."""
        return evaluate_scored(self.score(holdout_df), list(self.fits))


def evaluate_scored(
    scored: DataFrame, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics per ``model_name`` from labelled rows with ``<model>_prob`` columns.

    Scores are materialized first; otherwise Spark would ship the models with every later stage.
    """
    scores_df = materialize(
        scored.select(LABEL, *by, *map(probability_column, models)), "scores"
    )
    unpivoted_df = unpivot_model_scores(scores_df, models, keep=by)
    metrics_df = evaluate(
        unpivoted_df, ["model_name", *by], F.col("prediction"), few_groups=True
    )
    return fill_missing_models(metrics_df, models)


def _partition_training_rows(
    train: DataFrame, key: str, preparation: Preparation
) -> DataFrame:
    """Return labels and feature vectors in evenly sized, deterministic partitions.

    Bagging samples by row position, so rows are partitioned and sorted by key. The partition count
    depends only on the data, never on the cluster. This makes training reproducible regardless of
    cluster size, storage layout or task retries.
    """
    num_rows = preparation.fitted_rows
    min_tasks = min(ceil(num_rows / _MIN_ROWS_PER_TASK), _SMALL_INPUT_TASKS)
    num_tasks = max(
        min_tasks, ceil(num_rows * len(preparation.slot_sources) / _MAX_VALUES_PER_TASK)
    )
    partitioned_df = train.repartition(num_tasks, F.col(key)).sortWithinPartitions(key)
    return preparation.transform(partitioned_df).select(LABEL, FEATURES)


def _fit_on_vectors(
    learners: Mapping[str, Estimator],
    train: DataFrame,
    key: str,
    preparation: Preparation,
) -> dict[str, Model]:
    if any(learner.hasParam("seed") for learner in learners.values()):
        prepared = cached(_partition_training_rows(train, key, preparation))
    else:
        # Linear models don't sample and cache their own compact copy, so skip the repartition.
        prepared = nullcontext(preparation.transform(train).select(LABEL, FEATURES))
    with prepared as df:
        models = fit_each(
            train.sparkSession,
            lambda est: est.fit(df),
            learners.values(),
            preparation.fitted_rows,
        )
    return dict(zip(learners, models))


def _block_learners(
    learners: Mapping[str, Estimator], preparation: Preparation
) -> dict:
    """Return the learners that are eligible for training on packed blocks."""
    num_slots = len(preparation.slot_sources)
    if (
        preparation.fitted_rows < MIN_BINNED_ROWS
        or not 0 < num_slots <= _MAX_BINNED_SLOTS
    ):
        return {}
    trees = ChainMap(*tree_families(learners))
    return {
        name: est
        for name, est in learners.items()
        if name in trees or is_solvable(est, num_slots)
    }


def _fit_on_blocks(
    learners: Mapping[str, Estimator],
    packed: PackedRows | None,
    pack: RowPacker | None,
    train: DataFrame,
    key: str,
    preparation: Preparation,
) -> Mapping[str, ArrayModel]:
    spark = train.sparkSession
    encoding = Encoding.of(preparation)
    families = tree_families(learners)
    num_blocks = encoding.block_count(preparation.fitted_rows)

    def fit_trees(rows: PackedRows) -> Mapping[str, ArrayModel]:
        blocks, splits = bin_rows(rows, encoding)
        with cached(blocks):
            # Materialize the cache first so concurrent families don't recompute the same blocks.
            blocks.count()
            return ChainMap(
                *_fit_concurrently(spark, partial(fit_family, blocks, splits), families)
            )

    def fit_linear(name: str, rows: PackedRows) -> Mapping[str, ArrayModel]:
        return {name: fit_coefficients(rows, encoding, learners[name])}

    fit_fns = [fit_trees] if families else []
    fit_fns += [
        partial(fit_linear, name)
        for name in learners
        if name not in ChainMap(*families)
    ]
    # Reuse packed rows only if the block count matches; a different count yields a different forest.
    if packed and packed.blocks.getNumPartitions() == num_blocks:
        packed_context = nullcontext(packed)
    elif pack:
        packed_context = pack(encoding, num_blocks)
    else:
        packed_context = packed_rows(train, key, encoding, num_blocks, F.lit(0))
    with packed_context as rows:
        return ChainMap(*_fit_concurrently(spark, lambda fit: fit(rows), fit_fns))


def pack_folds(
    labelled_df: DataFrame,
    features: FeatureSet,
    learners: Mapping[str, Estimator],
    key: str,
    summaries: Mapping[int, Summary],
) -> AbstractContextManager[PackedRows | None]:
    """Pack rows once, tagged by ``fold_no``, for reuse across folds if any learner needs blocks."""
    total = sum(summaries.values(), Summary())
    num_train_rows = total.rows - total.rows // max(len(summaries), 1)
    if num_train_rows < max(MIN_BINNED_ROWS, 1):
        return nullcontext()
    preparation = Preparation.from_summary(total, features)
    if not _block_learners(learners, preparation):
        return nullcontext()
    # Encode every category: the least frequent one overall may still get a slot in some folds.
    full_encoding = Encoding.of(
        Preparation.from_summary(total, replace(features, drop_last=False))
    )
    num_blocks = Encoding.of(preparation).block_count(num_train_rows)
    return packed_rows(labelled_df, key, full_encoding, num_blocks, F.col("fold_no"))


class ScanResults(NamedTuple):
    """Precomputed inputs that let ``fit_models`` skip its own scans of the training data."""

    summary: Summary | None = None
    pack: RowPacker | None = None


def scan_oversampled(
    oversampled_df: DataFrame, features: FeatureSet, key: str = "record_id"
) -> tuple[ScanResults, ScanResults]:
    """Return results for the original rows (``copy_no`` 1) and for all rows, using shared scans."""
    is_duplicate = (F.col("copy_no") > 1).cast("int")
    summaries = Summary.by_part(oversampled_df, features, is_duplicate)
    total = sum(summaries.values(), Summary())
    full_encoding = Encoding.of(
        Preparation.from_summary(total, replace(features, drop_last=False))
    )
    rows = EncodedRows(oversampled_df, key, full_encoding, is_duplicate)
    return ScanResults(summaries[0], partial(rows.packed, part=0)), ScanResults(
        total, rows.packed
    )


def fit_models(
    train: DataFrame,
    features: FeatureSet,
    learners: Mapping[str, Estimator],
    key: str = "record_id",
    summary: Summary | None = None,
    packed: PackedRows | None = None,
    pack: RowPacker | None = None,
) -> FittedModels:
    """Fit the preprocessing stages and then every learner, using only the labelled ``train`` data.

    Pass a precomputed ``summary``, ``packed`` rows or a ``pack`` function to skip those scans.
    """
    preparation = Preparation.from_summary(
        summary or Summary.of(train, features), features
    )
    block_learners = _block_learners(learners, preparation)
    vector_learners = {
        name: est for name, est in learners.items() if name not in block_learners
    }
    fit_fns = (
        [partial(_fit_on_blocks, block_learners, packed, pack)]
        if block_learners
        else []
    )
    fit_fns += [partial(_fit_on_vectors, vector_learners)] if vector_learners else []
    models = ChainMap(
        *_fit_concurrently(
            train.sparkSession, lambda fit: fit(train, key, preparation), fit_fns
        )
    )
    return FittedModels(
        preparation, {name: models[name] for name in learners}, learners
    )
