"""Read folders of uploaded CSV files. Large files are split across tasks like any text file."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.operators.sizing import materialize_and_measure
from creditloom.operators.uploads import (
    UPLOAD_KEY,
    join_file_metadata,
    with_loan_fields,
)
from creditloom.schema import CSV_HEADER, LOAN_COLUMNS
from creditloom.sources import folders
from creditloom.sources.tables import SCHEMAS, create_small_df
from creditloom.workspace import materialize

_BYTE_ORDER_MARK = "\ufeff"
_BOM_BYTES = _BYTE_ORDER_MARK.encode()

_log = logging.getLogger(__name__)


def _read_text(
    spark: SparkSession, paths: str | list[str], line_end: str | None
) -> DataFrame:
    """Read text lines with their file URI, modification time and ``_block`` start offset."""
    return spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line_text"),
    )


def _with_line_order(lines_df: DataFrame) -> DataFrame:
    """Add ``_order``, which is consecutive within a block because one task reads it in order."""
    return lines_df.withColumn("_order", F.monotonically_increasing_id())


def _with_file_name(files_df: DataFrame, location: str) -> DataFrame:
    """Add ``file_name``: the path relative to ``location``, or the base name for a single file."""
    root = folders.absolute_path(files_df.sparkSession, location).rstrip("/")
    uri_path = F.regexp_replace("_uri", r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        path.startswith(f"{root}/"), F.substr(path, F.lit(len(root) + 2))
    )
    return files_df.withColumn(
        "file_name", relative_path.otherwise(F.substring_index(path, "/", -1))
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``file_name``, ``uploaded_at``, ``location`` and ``size`` of all files, even empty ones.

    The modification time is used as the upload time. Spark can't read files whose names start with
    ``_`` or ``.``, so these are skipped, with a warning unless they are empty.
    """
    listed_files = folders.list_files_recursive(spark, location)
    if hidden_paths := [
        file.location for file in listed_files if file.is_hidden and file.size
    ]:
        _log.warning(
            "Rename these hidden files to have them read: %s", ", ".join(hidden_paths)
        )
    files_df = create_small_df(
        spark,
        [file[:4] for file in listed_files if not file.is_hidden],
        "location string, _uri string, _millis bigint, size bigint",
    ).withColumn("uploaded_at", F.timestamp_millis("_millis"))
    return _with_file_name(files_df, location).select(*UPLOAD_KEY, "location", "size")


def read_csv_lines(
    spark: SparkSession, location: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Read a CSV file or folder as raw lines, optionally only a subset of its ``list_files`` rows.

    Lines end at LF or CRLF. Any other CR is preserved, as is a leading byte order mark (BOM).
    """
    input_files = (
        (list_files(spark, location) if files_df is None else files_df)
        .filter("size > 0")
        .collect()
    )
    if not input_files:
        return create_small_df(spark, [], SCHEMAS["loan_csv_lines"])
    escaped_paths = [
        re.sub(r"[\\*?{}[\]]", r"\\\g<0>", file.location) for file in input_files
    ]
    # Materialize, because a second read could split the files differently and change ``_order``.
    lines_df = materialize(
        _with_line_order(_read_text(spark, escaped_paths, "\n")), "csv-lines"
    )
    block_metadata = materialize_and_measure(
        _compute_block_metadata(lines_df, input_files, location), "csv-blocks"
    )

    line_no = F.col("_order") + F.col("_shift")
    line = F.col("line_text")
    ends_with_crlf = line.endswith("\r") & ~line_no.eqNullSafe(F.col("_open_line"))
    line = F.when(ends_with_crlf, F.left(line, F.length(line) - 1)).otherwise(line)
    bom = F.when(F.col("_has_mark") & (line_no == 1), _BYTE_ORDER_MARK).otherwise("")
    return join_file_metadata(
        lines_df, block_metadata, ["_uri", "_block"], "_order"
    ).select(
        *UPLOAD_KEY,
        line_no.alias("line_no"),
        F.lit(None).cast("bigint").alias("sent_lines"),
        F.concat(bom, line).alias("line_text"),
    )


def _compute_block_metadata(
    lines_df: DataFrame, files: Sequence[Row], location: str
) -> DataFrame:
    """Compute each block's line number offset (``_shift``) and file details the reader omits.

    ``_has_mark`` flags a leading BOM; ``_open_line`` is the number of a final line with no LF.
    For uncompressed files, both are inferred by comparing the file size with the total line bytes.
    """
    spark = lines_df.sparkSession
    prefixes = {
        file.location: folders.read_decompressed_prefix(
            spark, file.location, len(_BOM_BYTES)
        )
        for file in files
        if not file.location.endswith(".csv")
    }
    files_df = create_small_df(
        spark,
        [(file.file_name, file.size, prefixes.get(file.location)) for file in files],
        "file_name string, _size bigint, _unpacked_start binary",
    )
    blocks_df = lines_df.groupBy("_uri", "_block").agg(
        F.min("_order").alias("_first"),
        F.count("*").alias("_lines"),
        F.sum(F.octet_length("line_text") + 1).alias("_bytes"),
    )
    file_window = Window.partitionBy("_uri")
    prefix = F.col("_unpacked_start")
    cumulative_lines = F.sum("_lines").over(file_window.orderBy("_block"))
    extra_bytes = F.when(
        prefix.isNull(), F.col("_size") - F.sum("_bytes").over(file_window)
    )
    has_bom = F.coalesce(extra_bytes > 0, prefix == _BOM_BYTES)
    missing_final_newline = extra_bytes < has_bom.cast("int") * len(_BOM_BYTES)
    return (
        _with_file_name(blocks_df, location)
        .join(files_df, "file_name")
        .select(
            "_uri",
            "_block",
            "file_name",
            (cumulative_lines - F.col("_lines") + 1 - F.col("_first")).alias("_shift"),
            has_bom.alias("_has_mark"),
            F.when(missing_final_newline, F.sum("_lines").over(file_window)).alias(
                "_open_line"
            ),
        )
    )


def read_loan_files(
    spark: SparkSession, location: str, line_end: str | None = None
) -> DataFrame:
    """Parse a CSV file or folder into typed loan records, each with its ``file_name``.

    Files without the expected header and lines that don't match the schema are dropped. To see
    what was rejected and why, quarantine the result of ``read_csv_lines``.
    """
    lines_df = _read_text(spark, str(location), line_end)
    starts_with_header = F.min_by(F.col("line_text") == CSV_HEADER, "_order")
    first_blocks_df = _with_line_order(lines_df.filter(F.col("_block") == 0))
    files_df = first_blocks_df.groupBy("_uri").agg(starts_with_header.alias("_ok"))
    valid_files = materialize_and_measure(
        _with_file_name(files_df.filter("_ok").select("_uri"), location), "csv-files"
    )
    parsed_df = with_loan_fields(
        join_file_metadata(lines_df, valid_files, ["_uri"], spread_by="_block")
    )
    return parsed_df.filter(F.isnull("reason")).select("file_name", *LOAN_COLUMNS)
