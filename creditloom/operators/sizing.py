"""Table size estimation. Only measured tables are broadcast, collected or processed in one task."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import add_up
from creditloom.sources import folders
from creditloom.workspace import new_folder, materialize_at

# Amount of data that a single task can sort in about one second.
ONE_TASK_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 16
_SMALL_FILES_BYTES = 2**20


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def fits_broadcast(self, multiplier: int = 1) -> bool:
        """Return whether the table fits ``multiplier`` times the session's broadcast threshold."""
        return self.size_bytes <= multiplier * _get_broadcast_threshold(
            self.frame.sparkSession
        )

    def fits_one_task(self) -> bool:
        """Return whether the table is small enough for an unpartitioned window."""
        return self.size_bytes <= ONE_TASK_BYTES


def _size(df: DataFrame) -> Row:
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    row_bytes = add_up(
        [fixed_bytes, *(F.zeroifnull(F.octet_length(name)) for name in varlen_cols)]
    )
    return df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()


def measure_table(df: DataFrame) -> SizedTable:
    """Measure a flat-schema DataFrame that is already materialized and so is cheap to rescan."""
    return SizedTable(df, *_size(df))


def materialize_and_measure(df: DataFrame, label: str) -> SizedTable:
    """Materialize a flat-schema DataFrame in the shared working directory and measure it.

    Small outputs are measured in a single task to avoid a shuffle. An ``Observation`` on the write
    would need no extra task, but in Spark 4.1 it leaves the session unserializable, which breaks
    scoring with any newly fitted MLlib classifier.
    """
    spark = df.sparkSession
    path = new_folder(df.sparkSession, label)
    stored_df = materialize_at(df, path)
    is_small = folders.total_bytes(spark, path) <= _SMALL_FILES_BYTES
    return SizedTable(
        stored_df, *_size(stored_df.coalesce(1) if is_small else stored_df)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
