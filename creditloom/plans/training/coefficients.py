"""Logistic regression coefficients showing how each numeric feature affects the odds of default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite
from creditloom.functions.verdicts import is_labelled
from creditloom.models.learners import logistic_regression
from creditloom.models.preparation import NUMERIC_FEATURES
from creditloom.models.training import fit_models
from creditloom.schema import NUMERICS
from creditloom.sources.tables import read_table, create_small_df

RIDGE_PENALTIES = (0.01, 0.1)

_TOLERANCE = 1e-9


def coefficient_report(loans_df: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Fit one logistic regression to convergence per penalty and report the coefficients.

    Only labelled loans whose numeric features are all finite are used. ``coefficient`` is per
    standard deviation and ``raw_coefficient`` is per original unit; both describe the same model.
    ``objective`` is the mean log loss plus the regularization term.
    """
    valid_df = loans_df.filter(is_labelled() & all_finite(NUMERICS))
    estimators = {
        str(p): logistic_regression(penalty=p).setTol(_TOLERANCE) for p in penalties
    }
    fitted = fit_models(valid_df, NUMERIC_FEATURES, estimators)

    rows = []
    for penalty, model in zip(penalties, fitted.models.values()):
        terms, raw_intercept = [], model.intercept
        for scaler, coefficient in zip(
            fitted.preparation.standardizer.scales, model.coefficients
        ):
            raw_coefficient = (
                float(coefficient) / scaler.stddev if scaler.stddev else 0.0
            )
            terms.append((scaler.column, float(coefficient), raw_coefficient))
            raw_intercept -= raw_coefficient * scaler.mean
        objective = model.summary.objectiveHistory[-1]
        for term in [("intercept", model.intercept, raw_intercept), *terms]:
            rows.append((penalty, *term, fitted.train_rows, objective))
    return create_small_df(
        loans_df.sparkSession,
        rows,
        "penalty double, term string, coefficient double, raw_coefficient double, "
        "train_rows bigint, objective double",
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularized model and return its standardized and raw coefficients and log loss."""
    report_df = coefficient_report(read_table(spark, data_dir, "loans"), [0.0])
    return report_df.select(
        "term",
        "coefficient",
        "raw_coefficient",
        "train_rows",
        F.col("objective").alias("log_loss"),
    )


def fit_ridge_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized coefficients at two L2 regularization strengths to show shrinkage."""
    loans_df = read_table(spark, data_dir, "loans")
    return coefficient_report(loans_df, RIDGE_PENALTIES).drop("raw_coefficient")
