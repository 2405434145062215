"""Pairwise Pearson correlations and redundant feature detection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite
from creditloom.sources.tables import create_small_df

REDUNDANCY_THRESHOLD = 0.85


@dataclass(frozen=True)
class Correlations:
    """The correlation matrix of ``features`` over complete rows, whose count is ``rows``."""

    features: Sequence[str]
    rows: int
    values: dict[tuple[str, str], float]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Correlations":
        """Compute the correlation matrix. Pairs involving a constant feature are omitted.

        The first pass computes the means and the second sums centered products. This is numerically
        stable for large values and needs only one running sum per pair in each task.
        """
        complete_df = df.select(*features).filter(all_finite(features))
        mean_exprs = [
            F.when(F.min(name) < F.max(name), F.avg(name)) for name in features
        ]
        num_rows, *means = complete_df.agg(F.count("*"), *mean_exprs).first()
        centered = {
            name: F.col(name) - mean
            for name, mean in zip(features, means)
            if mean is not None
        }
        pairs = list(combinations_with_replacement(centered, 2))
        if not pairs:
            return cls(features, num_rows, {})
        sum_exprs = [F.sum(F.col(a) * F.col(b)) for a, b in pairs]
        sums = dict(
            zip(pairs, complete_df.withColumns(centered).agg(*sum_exprs).first())
        )
        values = {}
        for (a, b), product_sum in sums.items():
            denominator = math.sqrt(sums[a, a]) * math.sqrt(sums[b, b])
            if 0 < denominator < math.inf:
                correlation = (
                    1.0 if a == b else max(-1.0, min(1.0, product_sum / denominator))
                )
                values[a, b] = values[b, a] = correlation
        return cls(features, num_rows, values)

    def redundant(self, threshold: float = REDUNDANCY_THRESHOLD) -> dict[str, str]:
        """Map each redundant feature to the first earlier feature with ``abs(r) > threshold``."""
        correlated_with: dict[str, str] = {}
        for i, feature in enumerate(self.features):
            for earlier in self.features[:i]:
                if abs(self.values.get((feature, earlier), 0.0)) > threshold:
                    correlated_with.setdefault(feature, earlier)
        return correlated_with

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the matrix as a DataFrame with one row per ordered feature pair."""
        return create_small_df(
            spark,
            [
                (a, b, self.rows, self.values.get((a, b)))
                for a in self.features
                for b in self.features
            ],
            "feature_a string, feature_b string, row_count bigint, correlation double",
        )
