"""Batch scoring of the loan book and form applications with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite
from creditloom.functions.rules import violations
from creditloom.functions.verdicts import decision_columns, is_labelled, prediction
from creditloom.models.scorecards import (
    all_scorecards,
    get_latest_scorecard,
    score_all_versions,
)
from creditloom.models.serving import load_model
from creditloom.operators.keys import first_per_key
from creditloom.operators.metrics import evaluate
from creditloom.operators.ordering import with_rank
from creditloom.operators.reshape import (
    with_columns_evaluated_once,
    union_all,
    fill_missing_keys,
)
from creditloom.schema import FORM_CHOICES, FORM_LIMITS, LABEL, NUMERICS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import (
    read_table_at,
    read_table,
    create_small_df,
    table_path,
)
from creditloom.workspace import cached, new_folder

_EXPLANATION_SCHEMA = (
    "submission_id bigint, p_default double, prediction int, contributions array<double>, "
    "reasons array<string>"
)


def score_loans(spark: SparkSession, loans: str, model: str, output: str) -> Commit:
    """Score every row of the loan history and overwrite ``predictions``.

    Loans with a missing numeric feature get a null verdict, even if the model could impute it.
    """
    scored_df = load_model(spark, model).score(read_table_at(spark, loans, "loans"))
    masked_df = scored_df.withColumn(
        "p_default", F.when(all_finite(NUMERICS), F.col("p_default"))
    )
    predictions_df = masked_df.select(
        "record_id", "loan_id", LABEL, *decision_columns()
    )
    return Store(spark, output).replace(predictions=predictions_df)


def score_forms(
    spark: SparkSession, applications: str, model: str, output: str
) -> Commit:
    """Write valid submissions to ``scored`` and the rest to ``rejected`` with their violations."""
    scorer = load_model(spark, model)
    with cached(
        read_table_at(spark, applications, "form_applications").distinct()
    ) as forms_df:
        validated_df = with_columns_evaluated_once(
            forms_df, {"violations": violations(FORM_LIMITS, FORM_CHOICES)}
        )
        is_valid = F.size("violations") == 0
        return Store(spark, output).replace(
            scored=scorer.score(validated_df.filter(is_valid)).select(
                *validated_df.columns, *decision_columns()
            ),
            rejected=validated_df.filter(~is_valid),
        )


def backtest_versions(spark: SparkSession, loans: str, saved_models: str) -> DataFrame:
    """Evaluate all saved model versions on the complete, labelled loans in a single scan."""
    scorecards = all_scorecards(read_table_at(spark, saved_models, "saved_models"))
    valid_df = read_table_at(spark, loans, "loans").filter(
        is_labelled() & all_finite(NUMERICS)
    )
    prediction_col = prediction("p_default")
    baseline_df = score_all_versions(valid_df, scorecards[:1])
    baseline_df = baseline_df.select(LABEL, *NUMERICS, prediction_col.alias("_newest"))
    count_exprs = {
        "predicted_defaults": F.sum(prediction_col),
        "changed_predictions": F.count_if(prediction_col != F.col("_newest")),
    }
    metrics_df = evaluate(
        score_all_versions(baseline_df, scorecards), ["model_id"], totals=count_exprs
    )
    versions_df = create_small_df(
        spark, [(scorecard.model_id,) for scorecard in scorecards], "model_id bigint"
    )
    return fill_missing_keys(
        metrics_df, versions_df, ["row_count", *count_exprs]
    ).select("model_id", "row_count", *count_exprs, "accuracy", "roc_auc")


def explain_forms(
    spark: SparkSession, applications: str, saved_models: str
) -> DataFrame:
    """Compute numeric feature contributions for complete submissions using the latest model.

    Returns an empty DataFrame if there is no saved model.
    """
    scorecard = get_latest_scorecard(read_table_at(spark, saved_models, "saved_models"))
    if not scorecard:
        return create_small_df(spark, [], _EXPLANATION_SCHEMA)
    forms_df = read_table_at(spark, applications, "form_applications").filter(
        all_finite(NUMERICS)
    )
    explanations_df = scorecard.explain(
        scorecard.score(forms_df.select("submission_id", *NUMERICS).distinct())
    )
    prediction_col = prediction("p_default").alias("prediction")
    return explanations_df.select(
        "submission_id", "p_default", prediction_col, "contributions", "reasons"
    )


def score_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's probability, prediction and verdict per loan; null if incomplete."""
    loans_path = table_path(data_dir, "loans")
    model_path = table_path(data_dir, "saved_models")
    return score_loans(
        spark, loans_path, model_path, new_folder(spark, "predictions")
    ).read("predictions")


def score_form_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's validation rule violations, or its verdict if it is valid."""
    forms_path = table_path(data_dir, "form_applications")
    model_path = table_path(data_dir, "saved_models")
    commit = score_forms(spark, forms_path, model_path, new_folder(spark, "forms"))
    return union_all([commit.read("scored"), commit.read("rejected")]).select(
        "submission_id", "violations", "p_default", "prediction", "verdict"
    )


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete submission's prediction and risk factors, largest contribution first."""
    forms_path = table_path(data_dir, "form_applications")
    model_path = table_path(data_dir, "saved_models")
    return explain_forms(spark, forms_path, model_path)


def predicted_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that the latest model predicts will default, ranked by descending risk.

    Loans are deduplicated by ID, keeping the first-loaded row. Scoring runs before deduplication so
    that only three numeric values per row are shuffled.
    """
    model = load_model(spark, table_path(data_dir, "saved_models"))
    loans_df = read_table(spark, data_dir, "loans").filter(F.isnotnull("loan_id"))
    scored_df = model.score(loans_df).select(
        "loan_id", "record_id", "loan_amount", "p_default"
    )
    defaulters_df = first_per_key(scored_df, ["loan_id"], "record_id").filter(
        prediction("p_default") == 1
    )
    return with_rank(defaulters_df, [F.desc("p_default"), "record_id"], "risk_rank")


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model version and count its predictions that differ from the latest model's."""
    loans_path = table_path(data_dir, "loans")
    models_path = table_path(data_dir, "saved_models")
    return backtest_versions(spark, loans_path, models_path)
