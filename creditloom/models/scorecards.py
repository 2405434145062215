"""Logistic regression models stored in a table, one row per model version.

Scoring uses native column expressions, with the coefficients embedded in the plan as literals.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite
from creditloom.operators.reshape import with_columns_evaluated_once, build_struct
from creditloom.schema import NUMERICS

# The version count grows with retraining, not data volume. A larger table is not a model registry.
MAX_VERSIONS = 10_000


@dataclass(frozen=True, order=True)
class Scorecard:
    """A model version: an intercept, plus a coefficient, mean and stddev per numeric feature."""

    model_id: int
    saved_at_micros: int
    intercept: float
    coefficients: list[float]
    means: list[float]
    stddevs: list[float]

    @classmethod
    def from_row(cls, row: Row) -> "Scorecard":
        """Build a scorecard from a saved row. Zero-variance features get a coefficient of 0."""
        coefficients = [
            c if stddev else 0.0 for c, stddev in zip(row.coefficients, row.stddevs)
        ]
        stddevs = [stddev or 1.0 for stddev in row.stddevs]
        return cls(
            row.model_id, row.saved_at, row.intercept, coefficients, row.means, stddevs
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_default``, which is null if any numeric feature is missing."""
        return _apply_scorecard(df.withColumn("_card", _to_literal([self])[0])).drop(
            "model_id"
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``contributions`` (each numeric feature's log-odds term) and ``reasons``.

        ``reasons`` lists the features that increase risk, sorted by descending contribution with
        ties broken by column order.
        """
        params = zip(NUMERICS, self.coefficients, self.means, self.stddevs, strict=True)
        # Adding 0.0 normalizes -0.0 to 0.0.
        terms = F.array(
            *(c * (F.col(name) - mean) / std + 0.0 for name, c, mean, std in params)
        )
        sort_keys = F.transform(
            "contributions", lambda term, i: build_struct(key=-term, place=i)
        )
        adverse = F.filter(F.sort_array(sort_keys), lambda entry: entry["key"] < 0)
        names = F.transform(
            adverse, lambda entry: F.lit(list(NUMERICS))[entry["place"]]
        )
        return df.withColumn("contributions", terms).withColumn("reasons", names)


def _to_literal(scorecards: Iterable[Scorecard]) -> Column:
    return F.from_json(
        F.lit(json.dumps([asdict(scorecard) for scorecard in scorecards])),
        "array<struct<model_id bigint, intercept double, "
        "coefficients array<double>, means array<double>, stddevs array<double>>>",
    )


def _apply_scorecard(df: DataFrame) -> DataFrame:
    """Replace the scorecard struct in ``_card`` with its ``model_id`` and ``p_default``."""
    terms = (
        f"_card.coefficients[{i}] * ({name} - _card.means[{i}]) / _card.stddevs[{i}]"
        for i, name in enumerate(NUMERICS)
    )
    probability = F.expr(f"1 / (1 + exp(-(_card.intercept + ({' + '.join(terms)}))))")
    probability_or_null = F.when(all_finite(NUMERICS), probability)
    return df.select(
        "*", "_card.model_id", probability_or_null.alias("p_default")
    ).drop("_card")


def all_scorecards(saved_models: DataFrame) -> list[Scorecard]:
    """Return all model versions, newest first, or an empty list if none have been saved."""
    versions_df = saved_models.withColumn("saved_at", F.unix_micros("saved_at"))
    rows = versions_df.orderBy(F.desc("model_id")).take(MAX_VERSIONS + 1)
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"Expected at most {MAX_VERSIONS} saved models.")
    return [Scorecard.from_row(row) for row in rows]


def get_latest_scorecard(saved_models: DataFrame) -> Scorecard | None:
    """Return the version with the highest ``model_id``, or None if the table is empty."""
    return next(
        iter(all_scorecards(saved_models.orderBy(F.desc("model_id")).limit(1))), None
    )


def score_all_versions(df: DataFrame, scorecards: Sequence[Scorecard]) -> DataFrame:
    """Return one row per input row and model version, with ``model_id`` and ``p_default``."""
    return _apply_scorecard(df.withColumn("_card", F.explode(_to_literal(scorecards))))


def score_as_of(
    df: DataFrame, scorecards: Sequence[Scorecard], time_col: str
) -> DataFrame:
    """Score each row with the latest model version saved at or before its ``time_col``.

    Adds ``model_id`` and ``p_default``. Both are null for rows that predate the first version.
    """
    sorted_scorecards = sorted(scorecards, key=lambda card: card.saved_at_micros)
    save_times = F.lit([card.saved_at_micros for card in sorted_scorecards]).cast(
        "array<bigint>"
    )
    as_of_idx = (
        F.size(F.filter(save_times, lambda ts: ts <= F.unix_micros(time_col))) - 1
    )
    running_latest = _to_literal(accumulate(sorted_scorecards, max))
    return _apply_scorecard(
        with_columns_evaluated_once(df, {"_card": F.get(running_latest, as_of_idx)})
    )
