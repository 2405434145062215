"""Helpers for running this package's Python code on executors in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.tables import unwrap_row, wrap_row
from creditloom.shipping import ship_library

# Approximate number of text bytes processed at a time. A single longer text is never split.
SLICE_BYTES = 4 * 2**20


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into consecutive slices of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def with_computed_columns(
    table: DataFrame,
    source: Column | str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name, without a shuffle.

    ``compute`` receives a slice of the string or binary column ``source``, with nulls replaced by
    empty values, and returns a list or array per new column. No other column is sent to Python.
    """
    ship_library(table.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                columns = zip(
                    compute(batch[row_slice].fill_null("")), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    result = compute_batches.asNondeterministic()(source).alias("result")
    return unwrap_row(
        table.select(wrap_row(), result).select("row", "result.*"), output_schema.names
    )


class BoundedCache(dict):
    """Memoizes a function of strings or bytes within a memory budget.

    When the cache is full, the newest half is evicted, since frequent words tend to be seen first.
    """

    BUDGET_BYTES = 64 * 2**20

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function
        self._used = 0

    def __missing__(self, key: str | bytes) -> object:
        if self._used > self.BUDGET_BYTES:
            while self._used > self.BUDGET_BYTES // 2:
                self._used -= _entry_bytes(self.popitem()[0])
        self[key] = value = self._function(key)
        self._used += _entry_bytes(key)
        return value


def _entry_bytes(key: str | bytes) -> int:
    return 160 + 4 * len(key)
