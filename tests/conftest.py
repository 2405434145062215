"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from creditloom.session import SETTINGS
from creditloom.sources import folders
from tests import made_up

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a non-UTC time zone to expose implicit UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark configs for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    setting: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force large-table code paths on small inputs: many partitions, salted joins, no inlining."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("creditloom.operators.sizing.ONE_TASK_BYTES", -1)
    monkeypatch.setattr("creditloom.operators.vocabulary.INLINE_BYTES", -1)
    monkeypatch.setattr("creditloom.operators.lookup.ROWS_PER_SALT", 20)
    monkeypatch.setattr("creditloom.operators.lookup.PROBE_FRACTION", 0.5)


@pytest.fixture
def stop_before_commit() -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that fails a job between writing data and its commit marker."""
    original_claim = folders.claim

    @contextmanager
    def inject_commit_failure(store_path: str) -> Iterator[None]:
        def claim_or_fail(spark: SparkSession, folder: str, marker: str) -> bool:
            if folder.startswith(store_path):
                raise RuntimeError("stopped for the test")
            return original_claim(spark, folder, marker)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(folders, "claim", claim_or_fail)
            with pytest.raises(Exception, match="stopped for the test"):
                yield

    return inject_commit_failure


def _get_test_data_dir(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )


@pytest.fixture(
    params=["medium_dir", pytest.param("learnable_dir", marks=pytest.mark.slow)]
)
def loans_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the datasets that have enough loans for statistical checks."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tied_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("tied"), made_up.make_tied_tables()
    )


@pytest.fixture(scope="session")
def single_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("single"), made_up.make_single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
