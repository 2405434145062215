"""Model persistence and serving. Served models take raw columns and add ``p_default``."""

from dataclasses import dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession

from creditloom.models.learners import with_probability
from creditloom.models.preparation import Preparation
from creditloom.models.scorecards import Scorecard, get_latest_scorecard
from creditloom.operators.scaling import Standardizer
from creditloom.schema import NUMERICS
from creditloom.sources import folders
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table_at


@dataclass(frozen=True)
class TrainedModel:
    """Preprocessing and classifier in a single MLlib pipeline, to prevent training/serving skew.

    A freshly trained model may also have ``probability``, a faster equivalent column expression.
    """

    pipeline: PipelineModel
    standardizer: Standardizer | None = None
    probability: Column | None = field(default=None, compare=False)

    @classmethod
    def of(
        cls,
        preparation: Preparation,
        classifier: Model,
        probability: Column | None = None,
    ) -> "TrainedModel":
        """Combine a classifier with the preprocessing stages it was trained with."""
        stages = [*preparation.pipeline.stages, classifier]
        return cls(PipelineModel(stages), preparation.standardizer, probability)

    @classmethod
    def read(cls, commit: Commit) -> "TrainedModel":
        """Load the model stored in a commit."""
        return cls(PipelineModel.load(commit.path("pipeline")))

    def write(self, commit: Commit) -> None:
        """Write the model to a commit, with any ``scaling`` parameters as a table for other tools."""
        self.pipeline.save(commit.path("pipeline"))
        if self.standardizer:
            commit.write(scaling=self.standardizer.to_frame(commit.store.spark))

    def save(self, spark: SparkSession, location: str) -> None:
        """Publish the model to ``location``, superseding any previously served model."""
        with Store(spark, location).commit() as commit:
            self.write(commit)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_default``. Rows with missing numeric values or unseen categories are kept."""
        if self.probability is not None:
            return df.select("*", self.probability.alias("p_default"))
        return with_probability(self.pipeline, df)


def _from_logistic_model(model: LogisticRegressionModel) -> Scorecard:
    if model.numFeatures != len(NUMERICS):
        raise ValueError(
            f"Expected the nine numerics, found {model.numFeatures} features."
        )
    no_scaling = {"means": [0.0] * len(NUMERICS), "stddevs": [1.0] * len(NUMERICS)}
    return Scorecard(
        0, 0, model.intercept, model.coefficients.toArray().tolist(), **no_scaling
    )


def _load_mllib_folder(spark: SparkSession, location: str) -> TrainedModel | Scorecard:
    saved_class = DefaultParamsReader.loadMetadata(location, spark)["class"].rpartition(
        "."
    )[2]
    if saved_class == "PipelineModel":
        return TrainedModel(PipelineModel.load(location))
    if saved_class == "LogisticRegressionModel":
        return _from_logistic_model(LogisticRegressionModel.load(location))
    raise ValueError(
        f"Expected a fitted pipeline or a logistic model, found a {saved_class}."
    )


def load_model(spark: SparkSession, location: str) -> TrainedModel | Scorecard:
    """Load the model to serve from ``location``.

    Supports the latest output of a training job, the latest row of a model version table, any
    MLlib pipeline that takes loan columns and ends in a classifier, or a standalone MLlib logistic
    regression model fitted on the nine unscaled numeric features.
    """
    store = Store(spark, location)
    if store.exists():
        return TrainedModel.read(store.latest())
    if "metadata" in folders.names_in(spark, location):
        return _load_mllib_folder(spark, location)
    if scorecard := get_latest_scorecard(
        read_table_at(spark, location, "saved_models")
    ):
        return scorecard
    raise ValueError(f"No model has been saved in {location} yet.")
