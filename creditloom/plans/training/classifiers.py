"""Training tree models and the ensemble, and scoring the train and test sets with them."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.credit import credit_ratios
from creditloom.functions.verdicts import is_labelled, prediction
from creditloom.models.learners import (
    boosted_trees,
    decision_tree,
    ensemble_members,
    random_forest,
)
from creditloom.models.preparation import NUMERIC_FEATURES, PROFILE_FEATURES
from creditloom.models.training import fit_models
from creditloom.operators.ensemble import MEMBERS, probability_column, with_ensemble
from creditloom.operators.sampling import (
    get_train_test_splits,
    with_split,
    with_stratified_split,
)
from creditloom.schema import LABEL
from creditloom.sources.tables import read_table


def train_and_score(loans_df: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit on the numeric features of a stratified 80% split, and score every labelled loan."""
    split_df = with_stratified_split(loans_df, "record_id", LABEL)
    train_df, _ = get_train_test_splits(split_df)
    model = fit_models(train_df, NUMERIC_FEATURES, {"model": estimator}).for_serving(
        "model"
    )
    return model.score(split_df).select(
        "record_id",
        LABEL,
        "split",
        "p_default",
        prediction("p_default").alias("prediction"),
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree (max depth 10) and score the train and test sets."""
    return train_and_score(
        read_table(spark, data_dir, "loans"), decision_tree(max_depth=10)
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (100 trees, max depth 5) and score the train and test sets."""
    return train_and_score(
        read_table(spark, data_dir, "loans"), random_forest(trees=100)
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees (10 rounds, max depth 5) and score the train and test sets."""
    return train_and_score(
        read_table(spark, data_dir, "loans"), boosted_trees(rounds=10)
    )


def train_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three model families and score every labelled loan with each model and their average.

    The models are trained on a 70% split using the credit ratios, loan term and demographics.
    """
    loans_df = (
        read_table(spark, data_dir, "loans")
        .filter(is_labelled())
        .withColumns(credit_ratios())
    )
    split_df = with_split(loans_df, "record_id", train_share=0.7)
    train_df, _ = get_train_test_splits(split_df)
    scored_df = fit_models(train_df, PROFILE_FEATURES, ensemble_members()).score(
        split_df
    )
    return with_ensemble(
        scored_df.select("record_id", LABEL, "split", *map(probability_column, MEMBERS))
    )
