"""Holdout evaluation and k-fold cross-validation.

Unlike MLlib's tuning classes, these functions compare different model families on the same folds,
refit preprocessing within each fold, and compute exact metrics for all learners in one scan.
"""

from collections.abc import Mapping
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.binning import PackedRows
from creditloom.models.preparation import FeatureSet, Summary
from creditloom.models.training import fit_each, fit_models, pack_folds
from creditloom.operators.sampling import with_folds
from creditloom.schema import LABEL
from creditloom.workspace import cached


class HoldoutResult(NamedTuple):
    """Each learner's holdout ROC AUC, which is None unless the holdout set has both classes."""

    fit_rows: int
    held_out_rows: int
    roc_auc: dict[str, float | None]


def evaluate_on_holdout(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: FeatureSet,
    learners: Mapping[str, Estimator],
    key: str = "record_id",
    summary: Summary | None = None,
    packed: PackedRows | None = None,
) -> HoldoutResult:
    """Fit the learners on ``train_df`` and evaluate them on ``holdout_df``."""
    fitted = fit_models(train_df, features, learners, key, summary, packed)
    metric_rows = fitted.evaluate(holdout_df).collect()
    aucs = {row.model_name: row.roc_auc for row in metric_rows}
    ordered_aucs = {name: aucs[name] for name in learners}
    return HoldoutResult(fitted.train_rows, metric_rows[0].row_count, ordered_aucs)


def cross_validate(
    labelled_df: DataFrame,
    features: FeatureSet,
    learners: Mapping[str, Estimator],
    num_folds: int,
    key: str = "record_id",
) -> list[HoldoutResult]:
    """Run k-fold cross-validation and return the results in fold order.

    The source is read once, and each fold's preprocessing is built from the other folds' summaries.
    Large inputs are also shuffled into blocks only once, but are rescaled and rebinned per fold.
    """
    with cached(
        with_folds(labelled_df.select(key, LABEL, *features.columns), key, num_folds)
    ) as df:
        summaries = Summary.by_part(df, features, F.col("fold_no"))

        def evaluate_fold(packed: PackedRows | None, fold_no: int) -> HoldoutResult:
            in_fold = F.col("fold_no") == fold_no
            fold_learners = {name: learner.copy() for name, learner in learners.items()}
            train_summary = sum(
                (s for fold, s in summaries.items() if fold != fold_no), Summary()
            )
            splits = df.filter(~in_fold), df.filter(in_fold)
            train_packed = packed.without(fold_no) if packed else None
            return evaluate_on_holdout(
                *splits, features, fold_learners, key, train_summary, train_packed
            )

        num_rows = sum(summary.rows for summary in summaries.values())
        with pack_folds(df, features, learners, key, summaries) as packed:
            fit = partial(evaluate_fold, packed)
            return fit_each(
                df.sparkSession,
                fit,
                range(num_folds),
                num_rows,
                share_rows=bool(packed),
            )


def mean_auc(fold_results: list[HoldoutResult], learner: str) -> float | None:
    """Return the learner's unweighted mean ROC AUC, skipping folds where it is undefined."""
    aucs = [
        fold.roc_auc[learner]
        for fold in fold_results
        if fold.roc_auc[learner] is not None
    ]
    return fmean(aucs) if aucs else None


def select_best_learner(aucs: Mapping[str, float | None]) -> str:
    """Return the learner with the highest AUC. Ties go to the first one listed."""
    return max(aucs, key=lambda name: -1.0 if aucs[name] is None else aucs[name])
