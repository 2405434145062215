"""MLlib estimators for the four model families, configured for the prepared features and label.

The decision tree and random forest use variance reduction on the 0/1 label. This produces the same
splits as Gini impurity, with leaves that predict default rates. MLlib's classification trees would
also merge sibling leaves with the same majority class. When defaults are rare, that discards most
of the ranking information and can reduce ROC AUC to 0.5.
"""

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.draws import SEED
from creditloom.models.preparation import FEATURES
from creditloom.schema import LABEL

_COLUMN_PARAMS = {
    "featuresCol": FEATURES,
    "labelCol": LABEL,
    "predictionCol": "_prediction",
}

# Fits of up to 20 iterations recompute partitions after executor loss; longer fits checkpoint.
_TREE_PARAMS = {"seed": SEED, "checkpointInterval": 20, **_COLUMN_PARAMS}

# Beyond this depth, caching each row's node ID is cheaper than sending the forest to every task.
_SHALLOW_DEPTH = 5

# Above this vector length, densifying costs more than the forest saves on feature lookups.
_MAX_DENSE_SLOTS = 256


def logistic_regression(
    max_iter: int = 100, penalty: float = 0.0
) -> LogisticRegression:
    """Create an L2-regularized logistic regression estimator.

    It minimizes mean log loss plus ``penalty / 2`` times the sum of squared coefficients.
    """
    learner = LogisticRegression(
        maxIter=max_iter, regParam=penalty, family="binomial", **_COLUMN_PARAMS
    )
    return learner.setProbabilityCol("_probability").setRawPredictionCol("_margin")


def decision_tree(max_depth: int = 10) -> Estimator:
    """Create a decision tree that predicts the default rate of each leaf's training rows."""
    return DecisionTreeRegressor(maxDepth=max_depth, **_TREE_PARAMS)


def random_forest(trees: int = 50, max_depth: int = 5) -> Estimator:
    """Create a random forest that averages the leaf default rates of its bagged trees."""
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=max_depth > _SHALLOW_DEPTH,
        **_TREE_PARAMS,
    )


def boosted_trees(rounds: int = 10, max_depth: int = 5) -> Estimator:
    """Create a gradient-boosted tree classifier that minimizes log loss."""
    learner = GBTClassifier(maxIter=rounds, maxDepth=max_depth, **_TREE_PARAMS)
    return learner.setProbabilityCol("_probability").setRawPredictionCol("_margin")


def ensemble_members() -> dict[str, Estimator]:
    """Return the three learners whose probabilities the ensemble averages."""
    return {"lr": logistic_regression(), "rf": random_forest(), "gbt": boosted_trees()}


def _densify_for_forest(model: Model, prepared_df: DataFrame) -> DataFrame:
    """Densify short feature vectors for a forest to avoid a sparse index search at every node."""
    if (
        not isinstance(model, RandomForestRegressionModel)
        or model.numFeatures > _MAX_DENSE_SLOTS
    ):
        return prepared_df
    column = model.getFeaturesCol()
    return prepared_df.withColumn(
        column, array_to_vector(vector_to_array(F.col(column)))
    )


def with_probability(
    model: Model, df: DataFrame, output_col: str = "p_default"
) -> DataFrame:
    """Add the probability of default predicted by a fitted model or a pipeline ending in one."""
    prepared_df, last_stage = df, model
    while isinstance(last_stage, PipelineModel):
        *feature_stages, last_stage = last_stage.stages
        prepared_df = PipelineModel(feature_stages).transform(prepared_df)
    scored_df = last_stage.transform(_densify_for_forest(last_stage, prepared_df))
    if last_stage.hasParam("probabilityCol"):
        probability = vector_to_array(F.col(last_stage.getProbabilityCol()))[1]
    else:
        probability = F.col(last_stage.getPredictionCol())
    return scored_df.select(*df.columns, probability.alias(output_col))
