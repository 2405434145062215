"""End-to-end tests for the pipeline, from input files to predictions, and for the CLI."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from creditloom import cli, plain_sql
from creditloom.catalog import all_queries
from creditloom.functions.verdicts import is_labelled
from creditloom.models.serving import load_model
from creditloom.operators.messages import MESSAGE_ID_COLUMNS
from creditloom.plans.end_to_end import STAGES, files_to_verdicts, run_layers
from creditloom.plans.ingest.bronze import land_files
from creditloom.plans.ingest.history import build_history
from creditloom.plans.scoring.batch import score_loans
from creditloom.plans.training.production import register_model
from creditloom.schema import CSV_HEADER, NUMERICS
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table, table_path
from creditloom.streaming.scoring import PREDICTIONS
from tests import brute_force, made_up
from tests.comparison import assert_same_table, run_sql


def test_predictions_are_close_to_reference_logistic_fit(spark, loans_dir):
    lines = run_sql(plain_sql.load_statement("silver_lines"), loans_dir).to_pandas()
    lines = lines[lines.defaulted.isin([0, 1])]
    numerics = lines[list(NUMERICS)].astype(float)
    mean, stddev = numerics.mean(), numerics.std()
    weights = brute_force.fit_logistic(
        ((numerics - mean) / stddev).fillna(0), lines.defaulted
    )

    messages = run_sql(
        plain_sql.load_statement("stream_decode_applications"), loans_dir
    ).to_pandas()
    predictions = files_to_verdicts(spark, loans_dir).toPandas()
    joined = messages.merge(
        predictions, on=[*MESSAGE_ID_COLUMNS, "loan_id"], validate="1:1"
    )
    assert len(joined) == len(messages) == len(predictions)
    features = (
        pd.DataFrame(joined.features.tolist(), columns=NUMERICS) - mean
    ) / stddev
    assert brute_force.is_logit_linear_in(features, joined.p_default)
    assert (
        np.abs(joined.p_default - brute_force.logistic(features, weights)).mean() < 0.03
    )
    assert ((joined.verdict == "did not repay") == (joined.p_default > 0.5)).all()


def test_pipeline_resumes_after_completed_stages(
    spark, odd_dir, tmp_path, stop_before_commit
):
    files_path = table_path(odd_dir, "loan_csv_lines")
    topic_path = table_path(odd_dir, "application_messages")
    stores = [Store(spark, str(tmp_path / stage)) for stage in STAGES]

    def run_and_count_commits(stage=None):
        run_layers(spark, files_path, topic_path, str(tmp_path), stage)
        return [len(store.commits()) for store in stores]

    assert run_and_count_commits("bronze") == [1, 0, 0, 0]
    with stop_before_commit(str(tmp_path / "model")):
        run_and_count_commits()
    assert run_and_count_commits("silver") == [1, 1, 0, 0]
    assert run_and_count_commits() == run_and_count_commits() == [1, 1, 1, 1]

    holdout = stores[2].read("predictions").where("split = 'test'").toPandas()
    metrics = stores[2].read("metrics").first()
    assert metrics.row_count == len(holdout)
    assert metrics.roc_auc == pytest.approx(
        brute_force.pairwise_auc(holdout.defaulted, holdout.p_default)
    )
    with pytest.raises(ValueError, match="gold"):
        run_and_count_commits("gold")


def test_cli_runs_pipeline_from_csv_to_predictions(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    lines = [
        CSV_HEADER,
        *(made_up.make_csv_line(**row) for row in made_up.make_random_loans(200)),
    ]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    messages = [
        made_up.make_message(n, made_up.payload(credit_score=n)) for n in (350, 800)
    ]
    topic_path = made_up.append_data_file(
        tmp_path / "topic", "application_messages", messages
    )
    forms_path = table_path(odd_dir, "form_applications")
    for command in (
        f"run-layers --files {tmp_path}/loans.csv --source-format csv "
        f"--topic {topic_path} --root {tmp_path}",
        f"score-forms --applications {forms_path} --model {tmp_path}/model --output {tmp_path}/forms",
        f"query --name null_fractions --data-dir {odd_dir} --save-to {tmp_path}/nulls",
    ):
        cli.main(command.split())

    predictions = PREDICTIONS.read(Store(spark, f"{tmp_path}/verdicts")).orderBy(
        "topic_offset"
    )
    assert [row.verdict for row in predictions.collect()] == ["did not repay", "repaid"]
    assert (
        Store(spark, f"{tmp_path}/forms").read("scored").where("p_default > 0").count()
        > 0
    )
    assert spark.read.parquet(f"{tmp_path}/nulls").count() == 18


def test_loan_history_is_readable_by_downstream_jobs_and_queries(
    spark, odd_dir, tmp_path
):
    bronze = str(tmp_path / "bronze")
    loans_path = table_path(str(tmp_path), "loans")
    land_files(spark, table_path(odd_dir, "loan_csv_lines"), bronze)
    history = build_history(spark, bronze, loans_path).read("loans")
    scored = score_loans(
        spark, loans_path, table_path(odd_dir, "saved_models"), str(tmp_path / "out")
    )
    assert scored.read("predictions").count() == history.count() > 0
    assert all_queries()["preview_loans"](spark, str(tmp_path)).first().record_id == 1


def test_registered_model_scores_match_trained_model(spark, small_dir, tmp_path):
    files_path = table_path(small_dir, "loan_csv_lines")
    for stage in ("bronze", "silver", "model"):
        run_layers(spark, files_path, "no topic yet", str(tmp_path), stage)
    model_path = str(tmp_path / "model")
    empty_registry = str(tmp_path / "first")
    registry = made_up.append_data_file(
        tmp_path / "later", "saved_models", [made_up.make_saved_model(4, hours=0)]
    )
    assert [
        register_model(spark, model_path, path)
        for path in (empty_registry, registry, registry)
    ] == [1, 5, 5]

    complete_loans = read_table(spark, small_dir, "loans").dropna(subset=NUMERICS)
    actual, expected = (
        load_model(spark, path).score(complete_loans) for path in (registry, model_path)
    )
    assert_same_table(actual, expected)


def test_serves_standalone_mllib_model_trained_on_raw_numerics(
    spark, small_dir, tmp_path
):
    loans = (
        read_table(spark, small_dir, "loans")
        .dropna(subset=NUMERICS)
        .where(is_labelled())
    )
    vectors = VectorAssembler(inputCols=NUMERICS, outputCol="features").transform(loans)
    model = LogisticRegression(labelCol="defaulted", maxIter=5).fit(vectors)
    model.save(str(tmp_path / "model"))
    expected = model.transform(vectors).withColumn(
        "p_default", vector_to_array("probability")[1]
    )
    served = load_model(spark, str(tmp_path / "model")).score(loans)
    assert_same_table(served, expected.select(served.columns))


def test_cli_lists_all_jobs_and_queries(capsys):
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    help_text = cli.build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in help_text for job in cli.JOBS)
