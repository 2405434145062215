"""Single-machine reference implementations for verifying the library on small inputs."""

import math

import numpy as np
import pandas as pd

from creditloom.schema import NUMERICS
from creditloom.sources.tables import table_path


def read(data_dir: str, table_name: str = "loans") -> pd.DataFrame:
    """Read a table into pandas, converting null and infinite numeric features to NaN."""
    pdf = pd.read_parquet(table_path(data_dir, table_name))
    numeric_columns = [column for column in NUMERICS if column in pdf]
    pdf[numeric_columns] = (
        pdf[numeric_columns].astype(float).replace([np.inf, -np.inf], np.nan)
    )
    return pdf


def read_labelled_loans(data_dir: str) -> pd.DataFrame:
    """Return loans with a known outcome, indexed by ``record_id``."""
    return (
        read(data_dir).query("defaulted in (0, 1)").set_index("record_id").sort_index()
    )


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of all defaulted-repaid pairs that are ranked correctly."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def with_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def logistic(features, weights) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -with_intercept(features) @ np.asarray(weights)))


def fit_logistic(features, labels, penalty: float = 0.0) -> np.ndarray:
    """Minimize L2-regularized log loss with Newton's method; return intercept and coefficients."""
    design = with_intercept(features)
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = logistic(features, weights)
        gradient = design.T @ (p - np.asarray(labels)) / len(design) + ridge @ weights
        hessian = (design.T * (p * (1 - p))) @ design / len(design) + ridge
        weights -= np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    return weights


def log_loss(labels, probabilities) -> float:
    true_class_probs = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return float(-np.log(true_class_probs).mean())


def is_logit_linear_in(features, probabilities) -> bool:
    """Check whether a linear log-odds fit on unsaturated rows reproduces all probabilities."""
    is_unsaturated = probabilities.between(1e-6, 1 - 1e-6)
    log_odds = np.log(
        probabilities[is_unsaturated] / (1 - probabilities[is_unsaturated])
    )
    weights = np.linalg.lstsq(
        with_intercept(features[is_unsaturated]), log_odds, rcond=None
    )[0]
    # MLlib computes a probability as 1 minus its complement, so tiny values are only accurate to
    # machine epsilon.
    epsilon = np.finfo(float).eps
    return np.allclose(
        logistic(features, weights), probabilities, rtol=1e-7, atol=epsilon
    )


def is_rate_within_tolerance(flags, expected_rate: float) -> bool:
    """Check whether the fraction of true flags is within five standard errors of expected."""
    return abs(np.mean(flags) - expected_rate) <= 5 * math.sqrt(
        expected_rate * (1 - expected_rate) / len(flags)
    )
