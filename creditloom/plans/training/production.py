"""Train the production logistic regression model and save it with its preprocessing."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.verdicts import is_labelled, prediction
from creditloom.models.learners import logistic_regression
from creditloom.models.preparation import FEATURES, FeatureSet, Preparation
from creditloom.models.serving import TrainedModel, load_model
from creditloom.models.training import fit_models
from creditloom.models.versions import Version, add_version, newest_version, next_id
from creditloom.operators.metrics import evaluate
from creditloom.operators.sampling import get_train_test_splits, with_stratified_split
from creditloom.operators.scaling import Standardizer
from creditloom.plans.ingest.silver import write_silver
from creditloom.schema import FORM_CATEGORICALS, LABEL, NUMERICS, REQUIRED_NUMERICS
from creditloom.sources.plain_silver import read_plain_silver
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import (
    read_table_at,
    read_table,
    create_small_df,
    table_path,
)
from creditloom.workspace import new_folder

# On standardized features, ten iterations get within a fraction of a percent of the minimum loss.
SERVING_ITERATIONS = 10

# All application form fields. Every known category gets a one-hot slot, so unseen ones add nothing.
FORM_FEATURES = FeatureSet(NUMERICS, FORM_CATEGORICALS, drop_last=False)


def train_model(spark: SparkSession, silver: str, model: str) -> Commit:
    """Train on a stratified 80% split of the silver layer and publish the model for serving.

    ``silver`` is the output of ``build_silver`` or an externally written Parquet folder (see
    ``read_plain_silver``). The saved model is reloaded and scores all labelled loans from their raw
    columns. These ``predictions`` and the ``metrics`` of the 20% test split are committed with the
    model. If any step fails, the previous model stays in place.
    """
    store = Store(spark, silver)
    source_commit = store.latest() if store.exists() else None
    if source_commit:
        loans_df = source_commit.read("loans")
        standardizer = Standardizer.from_frame(source_commit.read("scaling"))
    else:
        loans_df, standardizer = read_plain_silver(spark, silver)
    split_df = with_stratified_split(loans_df, "record_id", LABEL)
    train_df, _ = get_train_test_splits(split_df)
    if train_df.isEmpty():
        raise ValueError(f"There are no labelled rows to train on in {silver}.")
    classifier = logistic_regression(SERVING_ITERATIONS).fit(
        train_df.select(
            LABEL, array_to_vector(F.col("scaled_features")).alias(FEATURES)
        )
    )
    raw_df = split_df.select("record_id", "loan_id", LABEL, "split", *NUMERICS)

    with Store(spark, model).commit(source_commit) as commit:
        TrainedModel.of(Preparation.from_fitted(standardizer), classifier).write(commit)
        scored_df = TrainedModel.read(commit).score(raw_df).drop(*NUMERICS)
        commit.write(
            predictions=scored_df.withColumn("prediction", prediction("p_default"))
        )
        _, test_df = get_train_test_splits(commit.read("predictions"))
        commit.write(metrics=evaluate(test_df, ["split"]))
    return commit


def describe_model(spark: SparkSession, model: str) -> DataFrame:
    """Return the terms, split row counts and test ROC AUC of a model saved by ``train_model``."""
    model_commit = Store(spark, model).latest()
    version = Version.read(model_commit)
    split_counts = dict(
        model_commit.read("predictions").groupBy("split").count().collect()
    )
    metrics = model_commit.read("metrics").first()
    summary = (
        split_counts.get("train", 0),
        split_counts.get("test", 0),
        metrics.roc_auc if metrics else None,
    )
    terms = [("intercept", version.intercept, None, None)]
    terms += zip(NUMERICS, version.coefficients, version.means, version.stddevs)
    return create_small_df(
        spark,
        [(*term, *summary) for term in terms],
        "term string, coefficient double, mean_value double, stddev_value double, "
        "train_rows bigint, test_rows bigint, test_auc double",
    )


def register_model(spark: SparkSession, model: str, saved_models: str) -> int:
    """Register a logistic model trained on the nine numeric features in ``saved_models``.

    Version-aware scoring streams use it for messages sent after registration, and backtests include
    it. Returns its ``model_id``. A model that matches the latest version is not registered again.
    """
    latest_version = newest_version(spark, saved_models)
    version = Version.read(Store(spark, model).latest(), next_id(latest_version))
    if latest_version and version.is_same_model(latest_version):
        return latest_version.model_id
    add_version(spark, saved_models, version)
    return version.model_id


def train_form_model(spark: SparkSession, loans: str, model: str) -> TrainedModel:
    """Train and save a model on all labelled loans, including the form's categorical features."""
    labelled_df = read_table_at(spark, loans, "loans").filter(is_labelled())
    fitted = fit_models(
        labelled_df, FORM_FEATURES, {"lr": logistic_regression(SERVING_ITERATIONS)}
    )
    trained_model = fitted.for_serving("lr")
    trained_model.save(spark, model)
    return trained_model


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer, train and save the model, and score every labelled loan."""
    loans_df = read_table(spark, data_dir, "loans").select(
        "record_id", "loan_id", LABEL, *NUMERICS
    )
    silver_path = new_folder(spark, "silver")
    with Store(spark, silver_path).commit() as commit:
        write_silver(commit, loans_df.dropna(subset=REQUIRED_NUMERICS), categoricals=())
    return train_model(spark, silver_path, new_folder(spark, "model")).read(
        "predictions"
    )


def model_reload_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw applications with both the in-memory model and its reloaded copy."""
    model_path = new_folder(spark, "model")
    trained_model = train_form_model(spark, table_path(data_dir, "loans"), model_path)
    submissions_df = read_table(spark, data_dir, "form_applications").distinct()
    scored_df = trained_model.score(submissions_df).withColumnRenamed(
        "p_default", "p_before"
    )
    rescored_df = (
        load_model(spark, model_path)
        .score(scored_df)
        .withColumnRenamed("p_default", "p_after")
    )
    return rescored_df.select(
        "submission_id",
        "p_before",
        "p_after",
        prediction("p_after").alias("prediction"),
    )
