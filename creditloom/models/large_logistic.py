"""Fit logistic regression to convergence on large datasets with few features.

MLlib builds and validates a vector for every row twice, then needs dozens of passes. Here each pass
is a single job that aggregates the loss, gradient and Hessian over the packed blocks, and a few
Newton steps minimize the same objective.
"""

from collections.abc import Iterable
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Row, SparkSession

from creditloom.models.binning import Encoding, PackedRows
from creditloom.models.large_trees import save_metadata
from creditloom.sources import folders
from creditloom.workspace import new_folder, scratch_scope

# The Hessian grows quadratically with the number of feature slots.
_MAX_SLOTS = 128

# A lower maxIter may be intentional early stopping, where the result depends on the solver.
_CONVERGENCE_ITERATIONS = 100

# Stop after a step whose predicted decrease in the objective is below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-10

_ROWS_PER_BATCH = 32_768


class Coefficients(NamedTuple):
    """A fitted logistic regression model: one weight per feature slot, plus the intercept."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, slots: Iterable[np.ndarray]) -> np.ndarray:
        """Return each row's probability of default, summing by slot so that identical rows tie."""
        margins = (
            sum(weight * x for weight, x in zip(self.weights, slots)) + self.intercept
        )
        with np.errstate(over="ignore"):
            return 1 - 1 / (1 + np.exp(margins))

    def as_model(
        self, spark: SparkSession, learner: Estimator
    ) -> LogisticRegressionModel:
        """Convert to an MLlib model via save and load, the only way to set fitted coefficients."""
        data = Row(
            numClasses=2,
            numFeatures=len(self.weights),
            interceptVector=Vectors.dense([self.intercept]),
            coefficientMatrix=DenseMatrix(
                1, len(self.weights), self.weights, isTransposed=True
            ),
            isMultinomial=False,
        )
        model_df = spark.createDataFrame(spark.sparkContext.parallelize([data], 1))
        int_columns = {
            name: model_df[name].cast("int") for name in ("numClasses", "numFeatures")
        }
        with scratch_scope(spark):
            location = new_folder(spark, "coefficients")
            save_metadata(spark, location, LogisticRegressionModel, learner)
            model_df.withColumns(int_columns).write.parquet(
                folders.join(location, "data")
            )
            return LogisticRegressionModel.load(location)


def is_solvable(learner: Estimator, slot_count: int) -> bool:
    """Return whether ``fit_coefficients`` supports this learner and feature vector length."""
    if type(learner) is not LogisticRegression or slot_count > _MAX_SLOTS:
        return False
    set_params = {param.name for param in learner.params if learner.isSet(param)}
    model_params = {
        name for name in set_params if name == "weightCol" or not name.endswith("Col")
    }
    return (
        model_params <= {"maxIter", "regParam", "family"}
        and learner.getFamily() == "binomial"
        and learner.getMaxIter() >= _CONVERGENCE_ITERATIONS
    )


def _category_combinations(
    columns: Iterable[np.ndarray], row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group by category combination, returning each row's group ID and one row index per group."""
    group_ids = np.zeros(row_count, np.int64)
    max_groups = 1
    for category_indices in columns:
        radix = int(category_indices.max()) + 1
        if max_groups * radix >= 2**63:
            group_ids = pd.factorize(group_ids)[0]
            max_groups = row_count
        group_ids *= radix
        group_ids += category_indices
        max_groups *= radix
    group_ids, uniques = pd.factorize(group_ids)
    representatives = np.empty(len(uniques), np.intp)
    representatives[group_ids] = np.arange(row_count)
    return group_ids, representatives


def _compute_loss_and_derivatives(
    encoding: Encoding, source: Encoding, weights: np.ndarray, block: list
) -> np.ndarray:
    """Return a block's Hessian, followed by one row for the gradient and one for the loss.

    Rows with the same category combination share their one-hot and intercept values, so they are
    aggregated before multiplying by them. The per-row cost then depends only on numeric features.
    """
    stats = np.zeros((len(weights) + 2, len(weights)))
    n = len(encoding.scales)
    for start in range(0, len(block[0]), _ROWS_PER_BATCH):
        labels, _, *arrays = (array[start : start + _ROWS_PER_BATCH] for array in block)
        group_ids, representatives = _category_combinations(arrays[n:], len(labels))
        slots = list(
            encoding.slots([array[representatives] for array in arrays], source)
        )
        x_group = np.array([*slots[n:], np.ones(len(representatives))], np.float64)
        x_num = np.array(list(encoding.scaled(arrays))).reshape(n, len(labels))

        margins = weights[:n] @ x_num + (weights[n:] @ x_group).take(group_ids)
        odds = np.exp(-np.abs(margins))
        errors = np.where(margins > 0, 1, odds) / (1 + odds) - labels
        variances = odds / (1 + odds) ** 2
        weighted = x_num * variances
        totals = np.array(
            [np.bincount(group_ids, term) for term in (errors, variances, *weighted)]
        )
        cross = totals[2:] @ x_group.T
        stats[-1] += (np.log1p(odds) + margins.clip(0) - labels * margins).sum()
        stats[-2] += np.concatenate([x_num @ errors, x_group @ totals[0]])
        stats[:-2] += np.block(
            [[weighted @ x_num.T, cross], [cross.T, x_group * totals[1] @ x_group.T]]
        )
    return stats


def _unscaling_matrix(gram: np.ndarray) -> np.ndarray:
    """Use the Gram matrix to build the transform from standardized to original-scale weights."""
    count = gram[-1, -1]
    means = gram[-1, :-1] / count
    variances = (gram.diagonal()[:-1] - count * means**2) / max(count - 1, 1)
    factors = np.where(variances > 0, variances, np.inf) ** -0.5
    matrix = np.diag([*factors, 1.0])
    matrix[-1, :-1] = -means * factors
    return matrix


def fit_coefficients(
    rows: PackedRows, encoding: Encoding, learner: Estimator
) -> Coefficients:
    """Minimize mean log loss plus the learner's L2 penalty on standardized coefficients."""

    def aggregate_stats(weights: np.ndarray) -> np.ndarray:
        return rows.blocks.map(
            partial(_compute_loss_and_derivatives, encoding, rows.source, weights)
        ).reduce(add)

    coefs, step = np.zeros((2, encoding.slot_count + 1))
    stats = aggregate_stats(coefs)
    # At zero weights every probability is 0.5, so the derivatives give the moments of the data.
    gram = 4 * stats[:-2]
    count = gram[-1, -1]
    default_rate = (count / 2 - stats[-2, -1]) / count
    if default_rate in (0, 1):
        return Coefficients(coefs[:-1], np.inf if default_rate else -np.inf)

    # The intercept-only model is a better starting point, and its stats follow from those moments.
    coefs[-1] = np.log(default_rate / (1 - default_rate))
    stats[:-2] = default_rate * (1 - default_rate) * gram
    stats[-2] += (default_rate - 0.5) * gram[-1]
    stats[-1] = -count * (default_rate * coefs[-1] + np.log1p(-default_rate))
    unscaling = _unscaling_matrix(gram)
    penalty = np.diag([learner.getRegParam()] * encoding.slot_count + [0.0])

    best_objective = np.inf
    for _ in range(learner.getMaxIter()):
        candidate = coefs + step
        objective = stats[-1, 0] / count + candidate @ penalty @ candidate / 2
        if objective < best_objective:
            coefs, best_objective = candidate, objective
            gradient = stats[-2] @ unscaling / count + penalty @ coefs
            hessian = unscaling.T @ stats[:-2] @ unscaling / count + penalty
            step = -np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
        else:
            step = step / 2
        if -gradient @ step / 2 < _CONVERGENCE_TOLERANCE:
            coefs = coefs + step
            break
        stats = aggregate_stats(unscaling @ (coefs + step))
    weights = unscaling @ coefs
    return Coefficients(weights[:-1], float(weights[-1]))
