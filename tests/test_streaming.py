"""Tests that streams run incrementally, with stops and restarts, match a single full run."""

import json
import math
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom import plain_sql, workspace
from creditloom.operators.messages import MESSAGE_ID_COLUMNS
from creditloom.schema import NUMERICS, WIRE_NAMES
from creditloom.sources import folders, topics
from creditloom.sources.store import Store
from creditloom.sources.tables import create_small_df, table_path
from creditloom.streaming import intake, monitoring, publishing, score_log, scoring
from creditloom.streaming.consumer import QUARANTINE
from creditloom.streaming.runner import STREAM_DEFAULTS
from creditloom.streaming.uploads import ingest_uploads
from tests import brute_force, made_up
from tests.comparison import assert_same_table, run_sql
from tests.made_up import (
    make_csv_line,
    append_data_file,
    make_message,
    payload,
    make_saved_model,
    make_upload,
)


@pytest.fixture
def places(tmp_path):
    return {"sink": str(tmp_path / "sink"), "checkpoint": str(tmp_path / "checkpoint")}


def run_incrementally(job, table_name, source_dir, num_batches=3):
    """Append an edge-case table's shuffled rows in batches, running the job after each batch."""
    rows = made_up.make_edge_case_tables()[table_name]
    random.Random(0).shuffle(rows)
    return [
        job(append_data_file(source_dir, table_name, rows[n::num_batches]))
        for n in range(num_batches)
    ][-1]


def assert_matches_sql(result, statement_name, data_dir):
    expected = run_sql(plain_sql.load_statement(statement_name), data_dir)
    assert_same_table(result.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (scoring.score_stream, scoring.PREDICTIONS, "stream_score_applications"),
        (scoring.track_verdicts, scoring.LATEST_VERDICTS, "stream_latest_verdicts"),
        (monitoring.track_hours, monitoring.HOURLY_VERDICTS, "stream_hourly_verdicts"),
    ],
)
def test_result_is_independent_of_batching(
    spark, odd_dir, tmp_path, places, job, table, statement
):
    model_path = table_path(odd_dir, "saved_models")
    sink = run_incrementally(
        lambda topic: job(spark, topic, model_path, **places),
        "application_messages",
        tmp_path / "topic",
    )
    assert len(sink.commits()) == 3
    assert_matches_sql(table.read(sink), statement, odd_dir)


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (score_log.track_ensemble, score_log.DECISIONS, "stream_ensemble_scores"),
        (score_log.track_metrics, score_log.DAILY_METRICS, "stream_daily_metrics"),
    ],
)
def test_state_survives_restarts(
    spark, odd_dir, tmp_path, places, job, table, statement
):
    sink = run_incrementally(
        lambda log: job(spark, log, **places), "model_scores", tmp_path / "log"
    )
    assert_matches_sql(table.read(sink), statement, odd_dir)


def test_retried_score_batch_is_counted_exactly_once(
    spark, tmp_path, places, stop_before_commit
):
    log = append_data_file(
        tmp_path / "log", "model_scores", [made_up.score(1, "L1", "lr", 0.9, label=1)]
    )
    with stop_before_commit(places["sink"]):
        score_log.track_metrics(spark, log, **places)
    sink = score_log.track_metrics(spark, log, **places)
    assert [row.true_pos for row in score_log.DAILY_METRICS.read(sink).collect()] == [1]


def assert_profiles(profile_df, data_dir):
    decoded = run_sql(plain_sql.load_statement("stream_decode_applications"), data_dir)
    features = pd.DataFrame(
        decoded["features"].to_pylist(), columns=NUMERICS, dtype=float
    )
    stats = profile_df.toPandas().set_index("column_name")
    assert sorted(stats.index) == sorted(NUMERICS)
    exact_stats = stats[
        ["value_count", "mean_value", "stddev_value", "min_value", "max_value"]
    ]
    for name, values in features.items():
        actual = exact_stats.loc[name]
        expected = values.agg(["count", "mean", "std", "min", "max"])
        assert np.allclose(actual.astype(float), expected, rtol=1e-12, equal_nan=True)
        median = stats.median_value[name]
        assert np.isnan(median) == values.empty
        max_side_count = max((values < median).sum(), (values > median).sum())
        assert max_side_count <= math.ceil(0.55 * len(values))


@pytest.mark.parametrize("folder", ["medium_dir", "single_dir", "empty_dir"])
def test_feature_profile_summarizes_valid_messages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_profiles(monitoring.stream_feature_profile(spark, data_dir), data_dir)


def test_feature_profiles_merge_across_restarts(spark, odd_dir, tmp_path, places):
    def run_job(topic):
        return monitoring.track_features(spark, topic, **places)

    run_job(
        append_data_file(
            tmp_path / "topic",
            "application_messages",
            [make_message(10**6, b"unreadable")],
        )
    )
    sink = run_incrementally(run_job, "application_messages", tmp_path / "topic")
    assert_profiles(monitoring.FEATURE_PROFILE.read(sink), odd_dir)


def offsets(table, sink):
    return sorted(row.topic_offset for row in table.read(sink).collect())


def test_tables_stay_consistent_after_failure_redelivery_and_checkpoint_loss(
    spark, tmp_path, places, stop_before_commit
):
    def append_messages(*messages):
        return append_data_file(
            tmp_path / "topic", "application_messages", list(messages)
        )

    def read_stored_offsets():
        sink = Store(spark, places["sink"])
        return [
            offsets(table, sink)
            for table in (intake.ACCEPTED, intake.REVIEW, QUARANTINE)
        ]

    topic = append_messages(make_message(63, payload()))
    intake.validate_stream(spark, topic, **places)
    append_messages(
        make_message(63, payload()),
        make_message(64, payload(age=17)),
        make_message(0, b"\xff\x00"),
    )
    with stop_before_commit(places["sink"]):
        intake.validate_stream(spark, topic, **places)
    assert read_stored_offsets() == [[63], [], []]

    sink = intake.validate_stream(spark, topic, **places)
    assert read_stored_offsets() == [[63], [64], [0]]
    assert QUARANTINE.read(sink).first().payload == b"\xff\x00"

    intake.validate_stream(
        spark, topic, places["sink"], str(tmp_path / "new checkpoint")
    )
    assert read_stored_offsets() == [[63], [64], [0]] and len(sink.commits()) == 2


def test_running_stream_ingests_files_with_old_modification_times(
    spark, tmp_path, places
):
    def wait_for(commits):
        deadline = time.monotonic() + 120
        while len(Store(spark, places["sink"]).commits()) < commits:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    topic = append_data_file(
        tmp_path / "topic", "application_messages", [make_message(0, payload())]
    )
    append_data_file(
        tmp_path / "archive", "application_messages", [make_message(1, payload())]
    )
    archived_file = next((tmp_path / "archive").iterdir())
    os.utime(archived_file, (1e9, 1e9))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            intake.decode_stream, spark, topic, **places, every="1 second"
        )
        try:
            wait_for(commits=1)
            os.link(archived_file, tmp_path / "topic" / archived_file.name)
            wait_for(commits=2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert offsets(intake.APPLICATIONS, stream_future.result()) == [0, 1]


def test_streams_leave_session_config_unchanged(spark, odd_dir):
    score_log.stream_daily_metrics(spark, odd_dir)
    assert [spark.conf.get(name, None) for name in STREAM_DEFAULTS] == [None] * len(
        STREAM_DEFAULTS
    )


def test_new_model_version_takes_effect_without_rescoring(spark, tmp_path, places):
    def run_scoring(model, *messages):
        models_path = append_data_file(tmp_path / "models", "saved_models", [model])
        topic = append_data_file(
            tmp_path / "topic", "application_messages", list(messages)
        )
        return scoring.score_stream_by_version(spark, topic, models_path, **places)

    run_scoring(
        make_saved_model(1, hours=10),
        make_message(0, payload(), hours=9),
        make_message(1, payload(), hours=10),
    )
    sink = run_scoring(
        make_saved_model(2, 20),
        make_message(2, payload(), hours=21),
        make_message(3, payload(), hours=19),
    )
    scored = scoring.PREDICTIONS.read(sink).orderBy("topic_offset").collect()
    assert [row.model_id for row in scored] == [None, 1, 2, 1]


def test_latest_upload_replaces_rows_from_same_file(spark, tmp_path, places):
    def append_and_ingest(rows):
        sink = ingest_uploads(
            spark, append_data_file(tmp_path / "in", "loan_csv_lines", rows), **places
        )
        loans = sink.read("loans").collect()
        rejected = sink.read("quarantine").collect()
        return sorted(row.loan_id for row in loans), [row.line_text for row in rejected]

    working_tables = folders.names_in(spark, workspace.run_folder(spark))
    first_batch = make_upload("a.csv", 2, [make_csv_line(loan_id="a")])
    first_batch += make_upload("b.csv", 2, [make_csv_line(loan_id="b")])
    assert append_and_ingest(first_batch) == (["a", "b"], [])
    assert append_and_ingest(
        make_upload("a.csv", 1, [make_csv_line(loan_id="outdated")])
    ) == (["a", "b"], [])
    assert append_and_ingest(make_upload("a.csv", 3, ["broken"])) == (["b"], ["broken"])
    assert append_and_ingest(first_batch) == (["b"], ["broken"])
    assert folders.names_in(spark, workspace.run_folder(spark)) == working_tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_messages_match_source_loans_exactly(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = ["loan_id", *NUMERICS]
    loans = brute_force.read(data_dir).set_index("record_id")[columns].dropna()
    messages = publishing.publish_applications(spark, data_dir).collect()
    assert sorted(row.record_id for row in messages) == sorted(loans.index)
    for row in messages:
        fields = json.loads(row.payload)
        assert list(fields) == [WIRE_NAMES[name] for name in columns]
        assert type(fields["Age"]) is int and "\n" not in row.payload
        source_values = list(loans.loc[row.record_id])
        assert list(fields.values()) == [row.loan_id, *row.features] == source_values


def test_stream_consumes_all_published_messages(spark, odd_dir, tmp_path, places):
    topic = str(tmp_path / "topic")
    loans_path = table_path(odd_dir, "loans")
    reports = [publishing.publish_loans(spark, loans_path, topic) for _ in range(2)]
    assert reports[0].skipped > 0 and sum(reports[0]) == len(brute_force.read(odd_dir))
    sink = intake.decode_stream(spark, topic, **places)
    assert intake.APPLICATIONS.read(sink).count() == 2 * reports[0].sent


def test_log_replay_delivers_all_messages_unchanged(spark, odd_dir):
    expected = run_sql(
        f"""SELECT topic_partition || '-' || topic_offset AS key, sent AS payload, produced_at,
                   if(reason IS NULL, loan_id, NULL) AS loan_id, reason
            FROM ({plain_sql.load_statement("decoded_messages")})
            JOIN (SELECT DISTINCT topic_partition, topic_offset, payload AS sent
                  FROM application_messages) USING (topic_partition, topic_offset)""",
        odd_dir,
    )
    received = publishing.broker_topic_exchange(spark, odd_dir)
    assert_same_table(received.select(*expected.column_names), expected)


def test_open_topic_parses_servers_topic_and_options_from_uri():
    # These host names are test placeholders.
    servers = "a.example:9092,b.example:9092"
    topic = topics.open_topic(f"kafka://{servers}/loans?kafka.security.protocol=SSL")
    common_options = {
        "kafka.bootstrap.servers": servers,
        "kafka.security.protocol": "SSL",
    }
    read_options = common_options | {
        "subscribe": "loans",
        "startingOffsets": "earliest",
    }
    assert read_options.items() <= topic.read_options().items()
    assert (
        common_options | {"topic": "loans"}
    ).items() <= topic.write_options().items()
    assert topics.open_topic("kafka://a.example:9092").name == "loan_application"
    assert topics.open_topic("s3a://bucket/log") == topics.FolderTopic(
        "s3a://bucket/log"
    )


def test_kafka_record_round_trip_preserves_key_payload_and_timestamp(spark):
    schema = "key string, payload binary, produced_at timestamp"
    sent = create_small_df(spark, [("17", payload(), made_up.at(0.1234567))], schema)
    metadata_exprs = [
        "3 AS partition",
        "99L AS offset",
        "timestamp_seconds(5) AS timestamp",
    ]
    records = topics.to_kafka_records(sent).selectExpr("*", *metadata_exprs)
    received = topics.from_kafka_records(records)
    assert received.select(*MESSAGE_ID_COLUMNS).collect() == [(3, 99)]
    assert_same_table(received.select(sent.columns), sent)

    without_headers = topics.from_kafka_records(
        records.withColumn("headers", F.slice("headers", 1, 0))
    )
    assert without_headers.select(F.unix_seconds("produced_at")).first()[0] == 5
