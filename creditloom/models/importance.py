"""Random forest feature importances."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.learners import random_forest
from creditloom.models.preparation import FeatureSet, Preparation
from creditloom.models.training import ScanResults, fit_models
from creditloom.operators.sampling import downsample_to_limit
from creditloom.schema import LABEL
from creditloom.sources.tables import create_small_df

NEGLIGIBLE_IMPORTANCE = 0.001


class Importances(NamedTuple):
    """Each column's fraction of a forest's total impurity reduction, in feature set order."""

    shares: dict[str, float]
    preparation: Preparation

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        features: FeatureSet,
        key: str = "record_id",
        max_rows: int | None = None,
        scanned: ScanResults | None = None,
    ) -> "Importances":
        """Compute feature importances by fitting a random forest of 50 trees of depth 5.

        A categorical feature's importance is the sum over its one-hot slots. The forest is trained
        on all rows, or on a stratified sample of size ``max_rows`` if set. Pass the results of an
        earlier full scan as ``scanned`` to avoid reading the rows again.
        """
        train_df = downsample_to_limit(labelled_df, key, LABEL, max_rows)
        summary, pack = scanned if scanned and max_rows is None else ScanResults()
        fitted = fit_models(
            train_df, features, {"rf": random_forest(50, 5)}, key, summary, pack=pack
        )
        slot_importances = fitted.models["rf"].featureImportances.toArray()
        importances = dict.fromkeys(features.columns, 0.0)
        for column, value in zip(
            fitted.preparation.slot_sources, slot_importances, strict=True
        ):
            importances[column] += float(value)
        return cls(importances, fitted.preparation)

    @property
    def train_rows(self) -> int:
        """The number of rows that the forest was fitted on."""
        return self.preparation.fitted_rows

    def selected(self, threshold: float = NEGLIGIBLE_IMPORTANCE) -> list[str]:
        """Return the columns whose importance is strictly above the threshold."""
        return [
            column
            for column, importance in self.shares.items()
            if importance > threshold
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, ranked from 1 by descending importance, then by name."""
        ranked = sorted(self.shares.items(), key=lambda item: (-item[1], item[0]))
        return create_small_df(
            spark,
            [
                (*item, rank, self.train_rows)
                for rank, item in enumerate(ranked, start=1)
            ],
            "feature_name string, importance double, importance_rank int, train_rows bigint",
        )
