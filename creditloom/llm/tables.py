"""Helpers for reading corpus tables and identifying their rows."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.tables import table_path

IDENTITY_COLUMNS = ["doc_rank", "doc_version"]

_MAX_RANK = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string modulo ``folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def identity_columns() -> list[Column]:
    """Build ``IDENTITY_COLUMNS`` to identify and order documents, even with duplicate or null ids.

    Rows with the same ``doc_id`` and ``text`` are the same document. Null ids sort last, and
    different texts that share an id are ordered by hash.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_RANK)).alias("doc_rank"),
        F.xxhash64("doc_id", "text").alias("doc_version"),
    ]


def wrap_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_columns``, replacing columns of the same name."""
    row = F.col("row")
    for name in output_columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")
