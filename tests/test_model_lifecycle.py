"""Tests for training on external tables and tuning, registering, promoting and loading models."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array

from creditloom import cli, plain_sql
from creditloom.functions.numbers import all_finite
from creditloom.functions.verdicts import is_labelled
from creditloom.models.importance import Importances
from creditloom.models.preparation import FeatureSet
from creditloom.models.serving import load_model
from creditloom.operators.sampling import with_hash_split
from creditloom.operators.sizing import materialize_and_measure
from creditloom.plans.features.tables import prepare_analysis
from creditloom.plans.scoring.batch import score_loans
from creditloom.plans.training import comparisons, production
from creditloom.plans.training.tuned_forest import loans_to_tuned_model
from creditloom.schema import MAIN_NUMERICS, NUMERICS
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.brute_force import is_rate_within_tolerance, log_loss, logistic, pairwise_auc
from tests.comparison import assert_same_table, run_sql

NUMERIC_COLUMNS = list(NUMERICS)


def read_complete_loans(spark, data_dir):
    return read_table(spark, data_dir, "loans").where(
        is_labelled() & all_finite(NUMERICS)
    )


def make_scaling_stages():
    return [
        VectorAssembler(inputCols=NUMERICS, outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True),
    ]


def test_training_on_external_silver_recovers_scaling_and_fits_well(
    spark, medium_dir, tmp_path
):
    loans = read_complete_loans(spark, medium_dir)
    silver_path = f"{tmp_path}/s"
    model_path = f"{tmp_path}/m"
    mllib_model = Pipeline(stages=make_scaling_stages()).fit(loans.where("age > 35"))
    columns = [
        "loan_id AS LoanID",
        "defaulted AS Default",
        "features",
        "scaled_features",
    ]
    mllib_model.transform(loans).selectExpr(columns).write.parquet(silver_path)
    production.train_model(spark, silver_path, model_path)

    terms = production.describe_model(spark, model_path).toPandas()
    scaler = mllib_model.stages[1]
    loans_pdf = loans.toPandas()
    assert list(terms.term) == ["intercept", *NUMERICS]
    assert np.allclose(
        terms[["mean_value", "stddev_value"]][1:].T, [scaler.mean, scaler.std]
    )
    assert set(terms.train_rows + terms.test_rows) == {len(loans_pdf)}
    assert terms.test_auc.between(0.72, 0.92).all()

    features = (
        loans_pdf[NUMERIC_COLUMNS] - scaler.mean.toArray()
    ) / scaler.std.toArray()
    reference_scores = logistic(
        features, brute_force.fit_logistic(features, loans_pdf.defaulted)
    )
    scored = load_model(spark, model_path).score(loans).toPandas()
    assert np.allclose(scored.p_default, logistic(features, terms.coefficient))
    assert log_loss(loans_pdf.defaulted, scored.p_default) < 1.02 * log_loss(
        loans_pdf.defaulted, reference_scores
    )


def test_load_model_accepts_mllib_pipeline_and_rejects_other_stages(
    spark, small_dir, tmp_path
):
    loans = read_complete_loans(spark, small_dir)
    classifier = LogisticRegression(
        featuresCol="scaled_features", labelCol="defaulted", maxIter=3
    )
    mllib_model = Pipeline(stages=[*make_scaling_stages(), classifier]).fit(loans)
    mllib_model.save(f"{tmp_path}/pipeline")
    scored = load_model(spark, f"{tmp_path}/pipeline").score(loans)
    expected = mllib_model.transform(loans).withColumn(
        "p_default", vector_to_array("probability")[1]
    )
    assert_same_table(scored, expected.select(scored.columns))

    mllib_model.stages[1].save(f"{tmp_path}/scaler")
    with pytest.raises(ValueError, match="StandardScalerModel"):
        load_model(spark, f"{tmp_path}/scaler")


def test_mllib_still_works_after_materialize_and_measure(spark, small_dir):
    assert materialize_and_measure(spark.range(3), "test").rows == 3
    loans = make_scaling_stages()[0].transform(read_complete_loans(spark, small_dir))
    assert (
        LogisticRegression(labelCol="defaulted", maxIter=1)
        .fit(loans)
        .transform(loans)
        .first()
    )


def test_register_model_accepts_only_numeric_feature_models(spark, odd_dir, tmp_path):
    loans_path = table_path(odd_dir, "loans")
    model_path = f"{tmp_path}/m"
    registry_path = f"{tmp_path}/v"
    comparisons.compare_families(spark, loans_path, model_path)
    assert production.register_model(spark, model_path, registry_path) == 1
    pipeline_predictions, registry_predictions = (
        score_loans(spark, loans_path, path, f"{tmp_path}/out").read("predictions")
        for path in (model_path, registry_path)
    )
    assert_same_table(pipeline_predictions, registry_predictions)
    assert pipeline_predictions.where("p_default IS NULL").count() > 0

    production.train_form_model(spark, loans_path, model_path)
    with pytest.raises(ValueError, match="just the nine numerics"):
        production.register_model(spark, model_path, registry_path)


def test_tuned_forest_scores_all_cleaned_loans(spark, medium_dir):
    scored = loans_to_tuned_model(spark, medium_dir).toPandas()
    loans = brute_force.read(medium_dir).sort_values("record_id")
    columns = list(MAIN_NUMERICS)
    loans = loans.fillna(dict(zip(columns, scored.fill_medians[0]))).drop_duplicates(
        "loan_id"
    )
    for column, median in zip(columns, scored.band_medians[0], strict=True):
        assert (
            max((loans[column] < median).mean(), (loans[column] > median).mean())
            <= 0.55
        )
        loans = loans[loans[column].between(0.05 * median, 2 * median)]
    assert sorted(scored.record_id) == list(
        loans.query("defaulted in (0, 1)").record_id
    )
    for split, fraction in {"fit": 0.56, "validation": 0.14, "test": 0.3}.items():
        assert is_rate_within_tolerance(scored.split == split, fraction)
    test_set = scored[scored.split == "test"]
    assert 0.66 < pairwise_auc(test_set.defaulted, test_set.p_default) < 0.92


def test_tune_model_uses_param_grid_from_cli(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    path_args = f"--loans {odd_dir}/loans.parquet --model {tmp_path}/model --output {tmp_path}/out"
    options = "--num-trees 3 --max-depth 1 2 --rank-error 0.1 --max-rows 100"
    cli.main(f"tune-model {path_args} {options}".split())
    settings = Store(spark, f"{tmp_path}/out").read("settings").collect()
    assert sorted(row[:2] for row in settings) == [(3, 1), (3, 2)]
    forest = load_model(spark, f"{tmp_path}/model").pipeline.stages[-1]
    assert [row.max_depth for row in settings if row.is_best] == [forest.getMaxDepth()]


def test_feature_importances_use_sample_limited_by_max_rows(spark, medium_dir):
    features = FeatureSet(("credit_score", "loan_term"))
    importances = Importances.of(
        read_complete_loans(spark, medium_dir), features, max_rows=2000
    )
    assert importances.train_rows == pytest.approx(2000, rel=0.1)
    assert importances.shares["credit_score"] > importances.shares["loan_term"]


def test_prepare_analysis_supports_approximate_medians(
    spark, small_dir, tmp_path, monkeypatch
):
    exact = run_sql(plain_sql.load_statement("engineer_features"), small_dir)
    monkeypatch.setattr("creditloom.operators.cleaning.exact_median_values", None)
    output = prepare_analysis(
        spark, table_path(small_dir, "loans"), str(tmp_path), rank_error=0.01
    )
    assert output.read("features").count() == pytest.approx(exact.num_rows, rel=0.05)
