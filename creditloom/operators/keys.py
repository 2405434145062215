"""Duplicate key detection and deduplication.

These operators use aggregations rather than windows, so each task partially aggregates its rows
before the shuffle. A skewed key, such as a placeholder id on a third of the table, therefore costs
no more than any other key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.workspace import materialize

# Minimum row count at which splitting off rows with a unique key is worth the overhead.
MIN_SIFTED_ROWS = 1_000_000

# Sizing of the duplicate-key Bloom filter: input rows per 64-bit word, and maximum word count.
_ROWS_PER_WORD = 100
_MAX_WORDS = 2**20


class UniquenessSplit(NamedTuple):
    """A table split into possible duplicates (``suspects``) and any rows known to be ``unique``."""

    suspects: DataFrame
    unique: DataFrame | None = None

    def reduced(self, deduplicate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Deduplicate ``suspects`` and union the result with the unique rows.

        ``deduplicate`` must leave rows with a unique key unchanged.
        """
        deduplicated_df = deduplicate(self.suspects)
        return (
            deduplicated_df
            if self.unique is None
            else self.unique.unionByName(deduplicated_df)
        )


def split_by_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> UniquenessSplit:
    """Split off rows with a unique key, so that only possible duplicates need a full-row shuffle.

    Only key hashes are shuffled here. Each duplicate hash sets three bits in a size-bounded Bloom
    filter, which is broadcast. A saturated filter gives more false positives but no false negatives.
    The input is read several times, so it must be deterministic.
    """
    row_count = df.count()
    if row_count < MIN_SIFTED_ROWS:
        return UniquenessSplit(df)
    word_index = F.pmod(
        F.shiftright("_hash", 18),
        F.lit(min(row_count // _ROWS_PER_WORD + 1, _MAX_WORDS)),
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int((_hash >> {n}) & 63))" for n in (0, 6, 12))
    )
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicates_df = hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
    bloom_df = duplicates_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = hashed_df.join(
        F.broadcast(materialize(bloom_df, "repeats")),
        word_index == F.col("_word"),
        "left",
    )
    is_candidate = bitmask.bitwiseAND(F.zeroifnull("_bits")) == bitmask
    return UniquenessSplit(
        *(
            probed_df.filter(cond).select(*df.columns)
            for cond in (is_candidate, ~is_candidate)
        )
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null keys form one group."""
    return _deduplicate_by_key(df, keys, lambda row: F.min_by(row, order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Null keys form one group."""
    return _deduplicate_by_key(df, keys, lambda row: F.max_by(row, order_by))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the duplicate keys, with ``first_<row_id>``, ``row_count`` and ``version_count``.

    ``version_count`` counts a key's distinct rows, ignoring ``row_id``; 1 means exact duplicates.
    """
    first_id = f"first_{row_id}"
    data_columns = [name for name in df.columns if name != row_id]
    versions_df = df.groupBy(*data_columns).agg(
        F.min(row_id).alias(first_id), F.count("*").alias("_rows")
    )
    key_counts_df = versions_df.groupBy(*keys).agg(
        F.min(first_id).alias(first_id),
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("version_count"),
    )
    return key_counts_df.filter(F.col("row_count") > 1)
