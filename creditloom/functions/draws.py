"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand`` and ``sample``, they don't depend on row order or partitioning, so a task retried
after an executor failure produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import as_column

SEED = 42


def uniform(*keys: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Each ``purpose`` gives independent values."""
    key_hash = F.xxhash64(F.lit(f"{seed}:{purpose}"), *keys)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def portable_uniform(text: Column | str, prefix: str) -> Column:
    """Hash text to a value in [0, 1), reproducible in any engine with MD5; null for null text."""
    digest = F.md5(F.concat(F.lit(prefix), as_column(text)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
