"""A many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.sizing import SizedTable
from creditloom.workspace import materialize

ROWS_PER_SALT = 100_000
PROBE_FRACTION = 0.01

# Caps the broadcast list of hot keys. Keys beyond the cap are still joined, but without salting.
MAX_HOT_KEYS = 200_000


def lookup(
    df: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    threshold_multiplier: int = 1,
) -> DataFrame:
    """Join ``df`` to the lookup ``table``, which must have one row per join key.

    The table is broadcast if it fits within ``threshold_multiplier`` times the session's broadcast
    threshold. Otherwise each hot key is salted in proportion to its row count, using a hash of the
    ``spread_by`` column, and only the table's hot keys are replicated across the salts. ``how`` is
    ``inner`` or ``left``.
    """
    if table.fits_broadcast(threshold_multiplier):
        return df.join(F.broadcast(table.frame), list(on), how)

    hot_keys_df = F.broadcast(_estimate_hot_keys(df, on))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.withColumn("_key", F.xxhash64(*on)).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.fillna({"_salts": 1})

    row_salt = F.pmod(F.xxhash64(spread_by), F.col("_salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    replicated_df = with_salt_count(table.frame).select(
        *table.frame.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _estimate_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes of the keys that need more than one salt, estimated from a sample.

    The estimate affects only partition balance, never the join result. It is materialized so that
    both sides of the join, and any retried task, see the same estimate.
    """
    sample_df = df.select(*on).sample(PROBE_FRACTION, seed=0)
    salt_count = F.ceil(F.count("*") / (PROBE_FRACTION * ROWS_PER_SALT))
    keys_df = sample_df.groupBy(F.xxhash64(*on).alias("_key")).agg(
        salt_count.alias("_salts")
    )
    hot_keys_df = (
        keys_df.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    return materialize(hot_keys_df, "hot-keys")
