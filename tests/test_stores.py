"""Tests for commits, incremental tables and the shared working directory."""

import contextlib
import threading
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from creditloom import workspace
from creditloom.sources import folders
from creditloom.sources.incremental import (
    AppendTable,
    SummaryTable,
    UpsertTable,
    get_live_commits,
)
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table_at, table_path


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def test_replace_exposes_only_new_rows_and_retains_previous_version(spark, store):
    first_commit = store.replace(rows=spark.range(3))
    store.replace(rows=spark.range(5))
    assert (store.read("rows").count(), first_commit.read("rows").count()) == (5, 3)


def test_interrupted_commit_is_not_visible(spark, store):
    store.replace(rows=spark.range(3))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.write(rows=spark.range(100))
        raise InterruptedError
    assert store.read("rows").count() == 3
    assert store.replace(rows=spark.range(4)).number == 1


def test_slower_writer_fails_on_commit_conflict(spark, store):
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.commit() as stale_commit:
        store.replace(rows=spark.range(1))
        stale_commit.write(rows=spark.range(2))
    assert store.read("rows").count() == 1


def test_only_one_concurrent_writer_claims_commit_number(spark, store, monkeypatch):
    def try_commit(_):
        with contextlib.suppress(RuntimeError):
            with Store(spark, store.location).commit() as commit:
                barrier.wait()
            return commit.name

    barrier = threading.Barrier(4)
    with monkeypatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Store, "commit_count", lambda self: 0)
        committed = list(filter(None, pool.map(try_commit, range(4))))
    assert (
        committed == [commit.name for commit in store.commits()] and len(committed) == 1
    )


def test_reads_and_writes_avoid_listing_full_commit_history(
    spark, store, tmp_path, monkeypatch
):
    for number in range(5000):
        marker_dir = tmp_path / "a store" / "_commits" / f"{number:08d}"
        marker_dir.mkdir(parents=True)
        (marker_dir / f"{number:08d}-name").touch()
    fs_spies = {
        name: Mock(wraps=getattr(folders, name)) for name in ("exists", "names_in")
    }
    for name, spy in fs_spies.items():
        monkeypatch.setattr(folders, name, spy)

    assert len(get_live_commits(store.latest())) == 9, "5000 is 4096 + 512 + 6 * 64 + 8"
    assert sum(spy.call_count for spy in fs_spies.values()) < 40
    for spy in fs_spies.values():
        spy.reset_mock()
    with store.commit() as commit:
        AppendTable("rows").write(commit, spark.range(1))
    assert sum(spy.call_count for spy in fs_spies.values()) <= 3


def test_append_table_compacts_without_losing_or_duplicating_rows(spark, store):
    table = AppendTable("rows")
    for number in range(10):
        with store.commit() as commit:
            table.write(commit, spark.range(number, number + 1, numPartitions=1))
    assert sorted(row.id for row in table.read(store).collect()) == list(range(10))
    assert len({file.rsplit("/", 1)[0] for file in table.read(store).inputFiles()}) == 3


def test_read_before_first_commit_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("rows")
    with pytest.raises(FileNotFoundError):
        AppendTable("rows").read(store)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_incremental_tables_count_every_commit_exactly_once(
    spark, store, setting, broadcast_limit
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    upsert_table = UpsertTable("keyed", ("id",), sum_by_id, fan_in=2)
    tables = [AppendTable("all"), SummaryTable("sum", sum_by_id), upsert_table]
    for number in range(7):
        batch_df = spark.range(number, number + 3, numPartitions=1).withColumn(
            "amount", F.lit(1)
        )
        with store.commit() as commit:
            for table in tables:
                table.write(commit, batch_df)
        appended, summary, upserted = (table.read(store) for table in tables)
        assert (
            dict(summary.collect())
            == dict(upserted.collect())
            == dict(sum_by_id(appended).collect())
        )
    input_dirs = {file.rsplit("/", 1)[0] for file in upserted.inputFiles()}
    assert len(input_dirs) == 3, "seven commits are read as runs of four, two and one"


def test_read_with_missing_schema_columns_raises(spark, small_dir):
    with pytest.raises(AnalysisException):
        read_table_at(spark, table_path(small_dir, "model_scores"), "loans")


def test_materialize_writes_to_configured_shared_directory(spark):
    materialized = workspace.materialize(spark.range(3), "test")
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert (
        all(shared_dir in file for file in materialized.inputFiles())
        and materialized.count() == 3
    )


def test_cleanup_removes_intermediate_tables_and_keeps_result(spark):
    def build_result():
        return workspace.materialize(spark.range(3), "step").filter("id > 0")

    before = set(folders.names_in(spark, workspace.run_folder(spark)))
    assert (
        workspace.materialize_and_clean_up(spark, build_result, "result").count() == 2
    )
    [added] = set(folders.names_in(spark, workspace.run_folder(spark))) - before
    assert added.startswith("result")


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
