"""Evaluation metrics for individual models and their ensemble, computed from the prediction log.

Only rows with a logged probability of default between 0 and 1 are included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.verdicts import is_labelled, logged_score
from creditloom.operators import metrics
from creditloom.operators.cleaning import fill_categories
from creditloom.operators.ensemble import (
    ENSEMBLE,
    MEMBERS,
    latest_member_scores,
    unpivot_model_scores,
    with_ensemble,
    fill_missing_models,
)
from creditloom.operators.lookup import lookup
from creditloom.operators.ordering import with_rank
from creditloom.operators.sizing import materialize_and_measure
from creditloom.schema import LABEL
from creditloom.sources.tables import read_table

_MODEL_KEY = ["model_name"]


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return rows with a valid score, extracted as ``p_default``. Supports streaming DataFrames."""
    scores = score_log.withColumn("p_default", logged_score("probability")).drop(
        "probability"
    )
    return scores.filter(F.isnotnull("p_default"))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scores(spark, data_dir).filter(is_labelled())


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per model, with default as the positive class and ties counted 0.5."""
    return metrics.roc_auc(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002 using a score histogram."""
    return metrics.approx_roc_auc(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per model at threshold 0.5."""
    counts = metrics.confusion_counts(
        _read_labelled_scores(spark, data_dir), _MODEL_KEY
    )
    return metrics.with_class_metrics(counts).drop("row_count", "majority_accuracy")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors and ROC points in 1% threshold steps, for threshold tuning."""
    return metrics.sweep_thresholds(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed default rates per model and score decile, riskiest first."""
    return metrics.score_deciles(_read_labelled_scores(spark, data_dir), _MODEL_KEY)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by ROC AUC on the latest labelled prediction for each loan.

    When defaults are rare, always predicting the majority class yields high accuracy.
    ``majority_accuracy`` is that baseline, and ``one_class_only`` flags single-class predictors.
    """
    scores = _read_labelled_scores(spark, data_dir).filter(F.isnotnull("loan_id"))
    latest_scores = scores.groupBy("loan_id", *_MODEL_KEY).agg(
        *(F.max_by(name, "score_id").alias(name) for name in ("p_default", LABEL))
    )
    predicted_pos = F.col("true_pos") + F.col("false_pos")
    metrics_df = metrics.evaluate(latest_scores, _MODEL_KEY).select(
        *_MODEL_KEY,
        F.col("row_count").alias("loan_count"),
        "roc_auc",
        "accuracy",
        "weighted_f1",
        "majority_accuracy",
        ((predicted_pos == 0) | (predicted_pos == F.col("row_count"))).alias(
            "one_class_only"
        ),
    )
    ranked_df = with_rank(
        metrics_df, [F.desc_nulls_last("roc_auc"), *_MODEL_KEY], "auc_rank"
    )
    return ranked_df.withColumn("auc_rank", F.col("auc_rank").cast("int"))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by loan purpose to identify segments where it underperforms.

    The purpose comes from the loan's earliest ingested record and defaults to 'Unknown'.
    """
    loans = read_table(spark, data_dir, "loans").filter(F.isnotnull("loan_id"))
    purposes = loans.groupBy("loan_id").agg(
        F.min_by("loan_purpose", "record_id").alias("segment")
    )
    scores = _read_labelled_scores(spark, data_dir)
    joined_df = lookup(
        scores,
        materialize_and_measure(purposes, "purposes"),
        ["loan_id"],
        "score_id",
        "left",
    )
    group_cols = [*_MODEL_KEY, "segment"]
    metrics_df = metrics.evaluate(
        fill_categories(joined_df, ["segment"]),
        group_cols,
        totals={"score_sum": F.sum("p_default")},
    )
    return metrics_df.select(
        *group_cols,
        "row_count",
        (F.col("positives") / F.col("row_count")).alias("default_rate"),
        (F.col("score_sum") / F.col("row_count")).alias("mean_score"),
        "accuracy",
        "roc_auc",
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per loan from the mean of the latest 'lr', 'rf' and 'gbt' scores."""
    return with_ensemble(
        latest_member_scores(_read_scores(spark, data_dir)).drop("decided_at")
    )


def ensemble_versus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ensemble and its members on the same loans, including ensemble agreement."""
    models = [*MEMBERS, ENSEMBLE]
    ensemble_df = ensemble_scores(spark, data_dir).filter(is_labelled())
    prediction = F.col("prediction")
    metrics_df = metrics.evaluate(
        unpivot_model_scores(ensemble_df, models, keep=["ensemble_prediction"]),
        _MODEL_KEY,
        prediction,
        totals={"agreeing": F.count_if(prediction == F.col("ensemble_prediction"))},
    )
    return fill_missing_models(metrics_df, models).select(
        *_MODEL_KEY,
        F.col("row_count").alias("loan_count"),
        "accuracy",
        F.try_divide("agreeing", "row_count").alias("agreement"),
        "roc_auc",
    )
