"""Compare model families and class balancing strategies on a shared test set."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.verdicts import is_labelled
from creditloom.models.learners import (
    boosted_trees,
    decision_tree,
    logistic_regression,
    random_forest,
)
from creditloom.models.preparation import FEATURES, NUMERIC_FEATURES, Preparation
from creditloom.models.serving import load_model
from creditloom.models.training import (
    FittedModels,
    evaluate_scored,
    fit_each,
    fit_models,
)
from creditloom.operators import sampling
from creditloom.operators.ensemble import probability_column
from creditloom.operators.metrics import CONFUSION_COLUMNS
from creditloom.plans.training.production import SERVING_ITERATIONS
from creditloom.schema import LABEL
from creditloom.sources.tables import (
    read_table_at,
    read_table,
    create_small_df,
    table_path,
)
from creditloom.workspace import cached, new_folder


def _fit_families(train_df: DataFrame) -> FittedModels:
    learners = {
        "lr": logistic_regression(SERVING_ITERATIONS),
        "dt": decision_tree(max_depth=10),
        "rf": random_forest(trees=100),
        "gbt": boosted_trees(rounds=10),
    }
    return fit_models(train_df, NUMERIC_FEATURES, learners)


def compare_families(spark: SparkSession, loans: str, model: str) -> DataFrame:
    """Evaluate four model families on a stratified 20% test split and save the logistic model.

    The logistic model is reloaded from ``model`` first, so its metrics reflect what is served.
    """
    split_df = sampling.with_stratified_split(
        read_table_at(spark, loans, "loans"), "record_id", LABEL
    )
    train_df, test_df = sampling.get_train_test_splits(split_df)
    fitted = _fit_families(train_df)
    fitted.for_serving("lr").save(spark, model)
    scored_df = load_model(spark, model).score(fitted.score(test_df))
    scored_df = scored_df.withColumn(probability_column("lr"), F.col("p_default"))
    return evaluate_scored(scored_df, list(fitted.fits))


def compare_balancing(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Evaluate logistic regression per resampling ``strategy``: none, oversample or undersample.

    Each row's copy count is used as its sample weight. This is equivalent to duplicating the row
    and lets all strategies share one cached training set. Test rows are never resampled.
    """
    spark = train_df.sparkSession
    preparation = Preparation.fit(train_df, NUMERIC_FEATURES)
    with cached(
        preparation.transform(train_df).select("record_id", LABEL, FEATURES)
    ) as prepared_df:
        class_sizes = sampling.count_rows_by_class(prepared_df, LABEL)
        strategies = {
            "none": dict.fromkeys(class_sizes, 1.0),
            "oversample": sampling.oversampling_rates(class_sizes),
            "undersample": sampling.undersampling_rates(class_sizes),
        }

        def fit_strategy(strategy: str) -> tuple[Model, tuple]:
            copies = sampling.copy_count("record_id", LABEL, strategies[strategy])
            resampled_df = prepared_df.withColumn("copies", copies).filter(
                F.col("copies") > 0
            )
            counts = dict(resampled_df.groupBy(LABEL).sum("copies").collect())
            model = logistic_regression().setWeightCol("copies").fit(resampled_df)
            return model, (strategy, counts.get(1, 0), counts.get(0, 0))

        models, class_counts = zip(
            *fit_each(spark, fit_strategy, strategies, preparation.fitted_rows)
        )

    metrics_df = FittedModels(preparation, dict(zip(strategies, models))).evaluate(
        test_df
    )
    class_counts_df = create_small_df(
        spark,
        class_counts,
        "strategy string, train_defaults bigint, train_repaid bigint",
    )
    return class_counts_df.join(
        metrics_df.withColumnRenamed("model_name", "strategy"), "strategy"
    )


def four_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, decision tree, random forest and GBT on numeric features."""
    metrics_df = compare_families(
        spark, table_path(data_dir, "loans"), new_folder(spark, "model")
    )
    return metrics_df.select(
        "model_name",
        F.col("row_count").alias("test_rows"),
        *CONFUSION_COLUMNS,
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "roc_auc",
    )


def overfitting_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test ROC AUC of each model family, and the gap between them."""
    split_df = sampling.with_stratified_split(
        read_table(spark, data_dir, "loans"), "record_id", LABEL
    )
    fitted = _fit_families(sampling.get_train_test_splits(split_df)[0])
    metrics_df = evaluate_scored(
        fitted.score(split_df), list(fitted.fits), by=["split"]
    )
    auc_df = metrics_df.groupBy("model_name").agg(
        *(
            F.max(F.when(F.col("split") == split, F.col("roc_auc"))).alias(
                f"{split}_auc"
            )
            for split in ("train", "test")
        )
    )
    return auc_df.withColumn("auc_gap", F.col("train_auc") - F.col("test_auc"))


def compare_class_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how balancing the training classes affects accuracy and recall on defaults."""
    labelled_df = read_table(spark, data_dir, "loans").filter(is_labelled())
    split_df = sampling.with_split(labelled_df, "record_id", train_share=0.7)
    return compare_balancing(*sampling.get_train_test_splits(split_df)).select(
        "strategy",
        "train_defaults",
        "train_repaid",
        *CONFUSION_COLUMNS,
        "accuracy",
        "default_recall",
        "roc_auc",
    )
