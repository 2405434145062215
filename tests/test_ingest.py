"""Tests for bronze and silver ingestion, including updates, reruns and out-of-order arrivals."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom import plain_sql
from creditloom.operators.scaling import Standardizer
from creditloom.plans.ingest.bronze import land_files, read_bronze
from creditloom.plans.ingest.deliveries import quarantine_lines
from creditloom.plans.ingest.layers import layer_location, object_store_layers
from creditloom.plans.ingest.silver import build_silver, write_silver
from creditloom.schema import (
    CATEGORICALS,
    CSV_HEADER,
    LOAN_COLUMNS,
    MEAN_FILLED_NUMERICS,
)
from creditloom.sources.csv_files import read_csv_lines, read_loan_files
from creditloom.sources.object_store import ObjectStore
from creditloom.sources.store import Store
from tests.comparison import assert_same_table, run_sql
from tests.made_up import at, make_csv_line, append_data_file, make_loan, make_upload


def texts_by_file(lines_df):
    texts = {}
    for row in lines_df.orderBy("line_no").collect():
        texts.setdefault(row.file_name, []).append(row.line_text)
    return texts


def test_keeps_latest_upload_per_file_regardless_of_arrival_order(spark, tmp_path):
    bronze = str(tmp_path / "not" / "there" / "yet")
    batches = [
        make_upload("a.csv", 2, ["x", "y", "z"]) + make_upload("b.csv", 1, [" b ", ""]),
        make_upload("a.csv", 3, ["newest"]),
        make_upload("a.csv", 1, ["late and old"]) + make_upload("c.csv", 1, []),
    ]
    sources = [
        append_data_file(tmp_path / str(n), "loan_csv_lines", batch)
        for n, batch in enumerate(batches)
    ]
    assert [land_files(spark, source, bronze) for source in sources + sources] == [
        2,
        1,
        1,
        0,
        0,
        0,
    ]
    assert len(Store(spark, bronze).commits()) == 3
    assert texts_by_file(read_bronze(spark, bronze)) == {
        "a.csv": [CSV_HEADER, "newest"],
        "b.csv": [CSV_HEADER, " b ", ""],
        "c.csv": [CSV_HEADER],
    }


@pytest.mark.parametrize("source_format", ["lines", "csv"])
def test_missing_source_raises(spark, tmp_path, source_format):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        land_files(
            spark, str(tmp_path / "absent"), str(tmp_path / "bronze"), source_format
        )


def test_retry_after_interrupted_ingest_creates_no_duplicates(
    spark, tmp_path, stop_before_commit
):
    source = append_data_file(
        tmp_path / "in", "loan_csv_lines", make_upload("a.csv", 1, ["x"])
    )
    bronze = str(tmp_path / "bronze")
    with stop_before_commit(bronze):
        land_files(spark, source, bronze)
    assert land_files(spark, source, bronze) == 1
    assert texts_by_file(read_bronze(spark, bronze)) == {"a.csv": [CSV_HEADER, "x"]}


@pytest.fixture
def csv_folder(tmp_path, setting):
    """Return a folder of CSV files and each file's lines. The first spans several input splits."""
    setting("spark.sql.files.maxPartitionBytes", "4096")
    files = {
        "large.csv": [
            CSV_HEADER,
            *(make_csv_line(income=n) for n in range(400)),
            "",
            "cut o",
        ],
        "may/a b+c 100%.csv": [
            CSV_HEADER,
            make_csv_line(loan_purpose='"Home, garden"'),
        ],
        "packed.csv.gz": [CSV_HEADER, make_csv_line(), make_csv_line()],
        "late header.csv": ["Exported loans", CSV_HEADER, make_csv_line()],
    }
    folder = tmp_path / "drop box"
    (folder / "may").mkdir(parents=True)
    for name, lines in files.items():
        content = ("\r\n" if "/" in name else "\n").join(lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return folder, files


def test_read_csv_lines_returns_numbered_lines(spark, csv_folder):
    folder, files = csv_folder
    lines_df = read_csv_lines(spark, str(folder))
    assert texts_by_file(lines_df) == files
    line_numbers = sorted(
        row.line_no for row in lines_df.where("file_name = 'large.csv'").collect()
    )
    assert line_numbers == list(range(1, 404))


def test_read_loan_files_validates_headers(spark, csv_folder):
    folder, _ = csv_folder
    loans = read_loan_files(spark, str(folder)).toPandas()
    expected_counts = {"large.csv": 400, "may/a b+c 100%.csv": 1, "packed.csv.gz": 2}
    assert loans.file_name.value_counts().to_dict() == expected_counts
    assert set(loans.loan_purpose) == {"Auto", "Home, garden"}
    assert (
        read_loan_files(spark, str(folder / "large.csv")).first().file_name
        == "large.csv"
    )


def test_redelivered_file_replaces_previous_version(spark, csv_folder, tmp_path):
    folder, files = csv_folder
    bronze = str(tmp_path / "bronze")
    os.utime(folder / "large.csv", (1e9, 1e9))
    assert land_files(spark, str(folder), bronze, "csv") == 4
    (folder / "large.csv").write_text("shorter\n")
    assert land_files(spark, str(folder), bronze, "csv") == 1
    assert texts_by_file(read_bronze(spark, bronze)) == files | {
        "large.csv": ["shorter"]
    }


def test_skips_already_ingested_files(spark, tmp_path):
    folder = tmp_path / "in"
    bronze = str(tmp_path / "bronze")
    folder.mkdir()

    def write_old_file(content):
        (folder / "old.csv.gz").write_bytes(content)
        os.utime(folder / "old.csv.gz", (1e9, 1e9))

    write_old_file(gzip.compress(b"old"))
    assert land_files(spark, str(folder), bronze, "csv") == 1
    write_old_file(b"corrupted on purpose, so that opening it would fail")
    (folder / "new.csv").write_text("new")
    assert [land_files(spark, str(folder), bronze, "csv") for _ in range(2)] == [1, 0]
    (folder / "late.csv").write_text("late")
    os.utime(folder / "late.csv", (1e8, 1e8))
    assert land_files(spark, str(folder), bronze, "csv") == 1
    ingested = texts_by_file(read_bronze(spark, bronze))
    assert ingested == {"old.csv.gz": ["old"], "new.csv": ["new"], "late.csv": ["late"]}


def test_ingest_preserves_line_content_exactly(spark, tmp_path, setting, caplog):
    setting("spark.sql.files.maxPartitionBytes", "64")
    files = {
        "breaks.csv": (
            "mid\rline\r\n\r\r\n\nlast\r",
            ["mid\rline", "\r", "", "last\r"],
        ),
        "marked.csv": ("\ufeffé\r\n" + "x\n" * 70, ["\ufeffé", *"x" * 70]),
        "marked [open] {1}*.txt": ("\ufeff\ufeffa\r", ["\ufeff\ufeffa\r"]),
        "marked.csv.gz": ("\ufeffa\r\nb\n", ["\ufeffa", "b"]),
        "_hidden.csv": ("a\n", None),
    }
    folder = tmp_path / "in"
    bronze = str(tmp_path / "bronze")
    folder.mkdir()
    for name, (text, _) in files.items():
        compress = gzip.compress if name.endswith(".gz") else bytes
        (folder / name).write_bytes(compress(text.encode()))
        os.utime(folder / name, (1e9, 1e9))
    expected = {name: lines for name, (_, lines) in files.items() if lines}
    assert land_files(spark, str(folder), bronze, "csv") == 4
    assert texts_by_file(read_bronze(spark, bronze)) == expected
    assert "_hidden.csv" in caplog.text

    (folder / "breaks.csv").write_bytes(b"")
    assert [land_files(spark, str(folder), bronze, "csv") for _ in range(2)] == [1, 0]
    assert set(texts_by_file(read_bronze(spark, bronze))) == set(expected) - {
        "breaks.csv"
    }


def test_bronze_compaction_drops_superseded_uploads(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    for hour in range(8):
        lines = make_upload(f"{hour % 3}.csv", hour, [], header=str(hour))
        land_files(
            spark,
            append_data_file(tmp_path / str(hour), "loan_csv_lines", lines),
            bronze,
        )
    compacted = Store(spark, bronze).read("lines")
    assert texts_by_file(compacted) == {"0.csv": ["6"], "1.csv": ["7"], "2.csv": ["5"]}
    assert read_bronze(spark, bronze).inputFiles() == compacted.inputFiles()


def test_silver_row_size_does_not_grow_with_vocabulary(spark, tmp_path):
    columns = {name: F.lit(value) for name, value in make_loan().items()}
    columns["loan_purpose"] = F.format_string("note %05d", "record_id")
    with Store(spark, str(tmp_path)).commit() as silver:
        write_silver(silver, spark.range(50_000).toDF("record_id").withColumns(columns))
    stored = silver.read("loans")
    assert stored.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] < 2000
    vector_reader = spark.read.schema(StructType().add("loan_purpose_vec", VectorUDT()))
    vector = vector_reader.parquet(silver.path("loans")).first()[0]
    assert (vector.size, vector.values.tolist()) == (49_999, [1.0])


def test_silver_rebuild_overwrites_and_loads_or_quarantines_every_line(spark, tmp_path):
    lines = [
        make_csv_line(income=1),
        make_csv_line(income=2, education="PhD"),
        make_csv_line(income=None),
    ]
    lines += [make_csv_line(age=None), make_csv_line(age="N/A"), ""]
    bronze = str(tmp_path / "bronze")
    silver = str(tmp_path / "silver")
    land_files(
        spark,
        append_data_file(
            tmp_path / "in", "loan_csv_lines", make_upload("a.csv", 1, lines)
        ),
        bronze,
    )
    build_silver(spark, bronze, silver)
    build_silver(spark, bronze, silver)

    store = Store(spark, silver)
    loans = store.read("loans").orderBy("line_no").toPandas()
    derived_columns = [
        f"{name}_{suffix}" for name in CATEGORICALS for suffix in ("index", "vec")
    ]
    derived_columns += [f"{name}_filled" for name in MEAN_FILLED_NUMERICS]
    assert {*LOAN_COLUMNS, *derived_columns, "features", "scaled_features"} <= set(
        loans.columns
    )
    assert list(loans.income_filled) == [1, 2, 1]
    rejected = store.read("quarantine").orderBy("line_no")
    assert rejected.select("line_text", "reason", "bad_column").collect() == [
        (lines[3], "missing", "Age"),
        (lines[4], "type", "Age"),
        ("", "shape", None),
    ]
    assert Standardizer.from_frame(store.read("scaling")).fitted_rows == 3
    assert store.read("vocabulary").count() == len(CATEGORICALS) + 1


def test_builds_silver_directly_from_csv_files(spark, csv_folder, tmp_path):
    silver = build_silver(
        spark, str(csv_folder[0]), str(tmp_path / "silver"), bronze_format="csv"
    )
    assert silver.read("loans").count() == 403
    reasons = sorted(row.reason for row in silver.read("quarantine").collect())
    assert reasons == ["header", "header", "shape", "shape"]


def test_quarantine_lines_is_idempotent(spark, tmp_path):
    source = append_data_file(
        tmp_path / "in",
        "loan_csv_lines",
        make_upload("a.csv", 1, ["x", "x", make_csv_line()]),
    )
    for _ in range(2):
        assert (
            quarantine_lines(spark, source, str(tmp_path / "quarantine")).count() == 2
        )


def test_object_store_settings_use_path_style_access_and_omit_credentials():
    # The endpoint and secret key are dummy values.
    endpoint = "http://store.example:9000"
    environment = {"AWS_ENDPOINT_URL": endpoint, "AWS_SECRET_ACCESS_KEY": "made-up"}
    settings = ObjectStore.from_environment(environment).spark_settings()
    assert settings["spark.hadoop.fs.s3a.endpoint"] == endpoint
    assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "made-up" not in str(settings)
    assert ObjectStore.from_environment({}) is None


def test_active_session_s3a_settings_are_scoped_to_layer_bucket(
    spark, setting, monkeypatch
):
    # The endpoint is a dummy value and is never contacted.
    monkeypatch.setenv("AWS_ENDPOINT_URL", "https://store.example")
    setting("spark.creditloom.bronze", "s3a://landing/loans")
    assert layer_location(spark, "bronze") == "s3a://landing/loans"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    assert hadoop_conf.get("fs.s3a.bucket.landing.endpoint") == "https://store.example"
    assert hadoop_conf.get("fs.s3a.bucket.landing.path.style.access") == "true"
    assert not hadoop_conf.get("fs.s3a.endpoint")


def test_layers_support_bucket_uris(spark, odd_dir, tmp_path, setting):
    """Use Hadoop ViewFs to mount local directories at URIs of the form scheme://bucket."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for layer in ("bronze", "silver"):
        (tmp_path / layer).mkdir()
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{layer}.link./loans", (tmp_path / layer).as_uri()
        )
        setting(f"spark.creditloom.{layer}", f"viewfs://{layer}/loans")
    expected = run_sql(plain_sql.load_statement("object_store_layers"), odd_dir)
    for _ in range(2):
        assert_same_table(object_store_layers(spark, odd_dir), expected)
    assert len(Store(spark, str(tmp_path / "silver")).commits()) == 1
