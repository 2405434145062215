"""Clean raw loans, tune a random forest on the caller's parameter grid and save it for serving."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import MAX_CREDIT_SCORE
from creditloom.functions.verdicts import is_labelled
from creditloom.models.learners import random_forest
from creditloom.models.preparation import PROFILE_FEATURES
from creditloom.models.serving import TrainedModel, load_model
from creditloom.models.training import fit_models
from creditloom.models.validation import select_best_learner, evaluate_on_holdout
from creditloom.operators.cleaning import (
    fill_numbers,
    median_bands,
    median_values,
    filter_within_bands,
)
from creditloom.operators.keys import first_per_key, split_by_key_uniqueness
from creditloom.operators.metrics import roc_auc
from creditloom.operators.sampling import oversample, downsample_to_limit, with_split
from creditloom.schema import LABEL, MAIN_NUMERICS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table_at, create_small_df, table_path
from creditloom.workspace import materialize, new_folder

_TUNING_RESULT_SCHEMA = "num_trees int, max_depth int, validation_auc double, is_best boolean, test_auc double"


def _clean_loans(loans_df: DataFrame, rank_error: float) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned, labelled loans and a single-row DataFrame of the medians used."""
    fill_values = median_values(loans_df, MAIN_NUMERICS, rank_error)
    by_id = split_by_key_uniqueness(fill_numbers(loans_df, fill_values), ["loan_id"])
    deduplicated_df = by_id.reduced(
        lambda df: first_per_key(df, ["loan_id"], "record_id")
    )
    clean_df = materialize(deduplicated_df, "cleaned")
    bands = median_bands(clean_df, MAIN_NUMERICS, rank_error=rank_error)
    medians_df = create_small_df(
        loans_df.sparkSession,
        [(list(fill_values.values()), [band.median for band in bands])],
        "fill_medians array<double>, band_medians array<double>",
    )
    return filter_within_bands(clean_df, bands).filter(is_labelled()), medians_df


def _with_three_way_split(loans_df: DataFrame) -> DataFrame:
    """Add a ``split`` column: 30% test, with the rest divided 80/20 into fit and validation."""
    outer_split_df = with_split(loans_df, "record_id", 0.7).withColumnRenamed(
        "split", "_outer"
    )
    inner_split = F.when(F.col("split") == "train", "fit").otherwise("validation")
    split = F.when(F.col("_outer") == "test", "test").otherwise(inner_split)
    nested_split_df = with_split(outer_split_df, "record_id", 0.8, purpose="validation")
    return nested_split_df.withColumn("split", split).drop("_outer")


def _build_ratio_stage(median_score: float | None) -> SQLTransformer:
    """Build the credit ratio stage, imputing null credit scores with the median from cleaning."""
    score_sql = f"coalesce(credit_score, double({'NULL' if median_score is None else median_score}))"
    ratios_sql = (
        f"dti_ratio AS dti, {score_sql} / {MAX_CREDIT_SCORE} AS credit_utilization"
    )
    return SQLTransformer(statement=f"SELECT *, {ratios_sql} FROM __THIS__")


def tune_model(
    spark: SparkSession,
    loans: str,
    model: str,
    output: str,
    num_trees: Sequence[int] = (50, 100),
    max_depth: Sequence[int] = (5, 10),
    rank_error: float = 0.05,
    max_rows: int | None = None,
) -> Commit:
    """Clean the loans, grid search tree count and depth, and save the best forest for serving.

    Forests are fitted with the minority class oversampled and compared on the validation split. The
    best is refitted on the fit and validation splits; the test split stays held out. The search
    uses the full fit split unless ``max_rows`` limits it to a stratified sample. ``output`` gets the
    cleaning ``medians``, the ROC AUC of all ``settings``, and the reloaded model's ``predictions``.
    """
    labelled_df, medians_df = _clean_loans(
        read_table_at(spark, loans, "loans"), rank_error
    )
    split_df = _with_three_way_split(labelled_df)
    ratio_stage = _build_ratio_stage(
        medians_df.first().fill_medians[MAIN_NUMERICS.index("credit_score")]
    )
    features_df = ratio_stage.transform(split_df)

    param_grid = {
        f"rf_{n}_{depth}": (n, depth) for n, depth in product(num_trees, max_depth)
    }
    forests = {name: random_forest(*params) for name, params in param_grid.items()}
    fit_df = downsample_to_limit(
        features_df.filter("split = 'fit'"), "record_id", LABEL, max_rows
    )
    holdout_splits = oversample(fit_df, "record_id", LABEL), features_df.filter(
        "split = 'validation'"
    )
    validation_aucs = evaluate_on_holdout(
        *holdout_splits, PROFILE_FEATURES, forests
    ).roc_auc
    best_name = select_best_learner(validation_aucs)

    train_df = oversample(features_df.filter("split != 'test'"), "record_id", LABEL)
    best_model = fit_models(
        train_df, PROFILE_FEATURES, {best_name: forests[best_name]}
    ).for_serving(best_name)
    with Store(spark, model).commit() as model_commit:
        pipeline = PipelineModel([ratio_stage, *best_model.pipeline.stages])
        TrainedModel(pipeline, best_model.standardizer).write(model_commit)
        model_commit.write(medians=medians_df)

    with Store(spark, output).commit(model_commit) as reports:
        scored_df = load_model(spark, model).score(split_df)
        reports.write(
            predictions=scored_df.select("record_id", LABEL, "split", "p_default")
        )
        test_metrics = roc_auc(
            reports.read("predictions").filter("split = 'test'"), ["split"]
        ).first()
        test_aucs = {best_name: test_metrics.roc_auc} if test_metrics else {}
        rows = [
            (
                *param_grid[name],
                validation_aucs[name],
                name == best_name,
                test_aucs.get(name),
            )
            for name in param_grid
        ]
        reports.write(
            settings=create_small_df(spark, rows, _TUNING_RESULT_SCHEMA),
            medians=medians_df,
        )
    return reports


def loans_to_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cleaned, labelled loans with the best of four forests; add its params and medians."""
    output_paths = new_folder(spark, "model"), new_folder(spark, "tuning")
    reports = tune_model(spark, table_path(data_dir, "loans"), *output_paths)
    best_params = (
        reports.read("settings")
        .filter("is_best")
        .select("num_trees", "max_depth")
        .first()
    )
    metadata_cols = {name: F.lit(value) for name, value in best_params.asDict().items()}
    for name, values in reports.read("medians").first().asDict().items():
        metadata_cols[name] = F.lit(values).cast("array<double>")
    return reports.read("predictions").withColumns(metadata_cols)
