"""Column expressions for labels, predictions and verdicts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import add_up, as_column
from creditloom.schema import LABEL

THRESHOLD = 0.5


def is_labelled(label: str = LABEL) -> Column:
    """Check that the label is a known outcome: 0 for repaid or 1 for defaulted."""
    return F.col(label).isin(0, 1)


def prediction(probability: Column | str) -> Column:
    """Return 1 if a single model's probability of default is above the threshold, else 0."""
    return (as_column(probability) > THRESHOLD).cast("int")


def verdict(predicted: Column | str) -> Column:
    """Map a prediction to its text label, preserving nulls."""
    predicted = as_column(predicted)
    return F.when(predicted == 1, "did not repay").when(predicted.isNotNull(), "repaid")


def decision_columns(probability: str = "p_default") -> list[Column]:
    """Return the probability, prediction and verdict columns that every scoring job outputs."""
    predicted = prediction(probability)
    return [
        F.col(probability),
        predicted.alias("prediction"),
        verdict(predicted).alias("verdict"),
    ]


def ensemble_probability(probabilities: Sequence[Column | str]) -> Column:
    """Return the unweighted mean of the ensemble members' probabilities."""
    return add_up(probabilities) / len(probabilities)


def ensemble_prediction(probability: Column | str) -> Column:
    """Return 1 if the mean probability is at or above the threshold, so ties predict a default."""
    return (as_column(probability) >= THRESHOLD).cast("int")


def logged_score(probabilities: Column | str) -> Column:
    """Extract P(default) from a logged (repaid, defaulted) array; null unless within [0, 1]."""
    score = F.get(probabilities, 1)
    return F.when(score.between(0.0, 1.0), score)
