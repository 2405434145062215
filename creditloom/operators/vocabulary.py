"""Indexing and one-hot encoding of categorical columns.

Results match MLlib's string indexer and one-hot encoder, which collect all distinct values to the
driver. Categorical columns usually have low cardinality, but free text can leak into them, so this
module does not assume that a vocabulary fits on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.vectors import one_hot, sparse_one_hot
from creditloom.operators.lookup import lookup
from creditloom.operators.ordering import with_rank
from creditloom.operators.sizing import (
    SizedTable,
    measure_table,
    materialize_and_measure,
)

# Vocabularies up to this size (about 200 values) are inlined as literals; larger ones are joined.
INLINE_BYTES = 16 * 2**10


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> SizedTable:
    """Compute the ``frequency`` of each non-null ``category`` per ``column_name`` in one scan."""
    long_df = df.select(*by, *columns).unpivot(
        list(by), list(columns), "column_name", "category"
    )
    grouped = long_df.filter(F.isnotnull("category")).groupBy(
        *by, "column_name", "category"
    )
    return materialize_and_measure(
        grouped.agg(F.count("*").alias("frequency")), "categories"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Non-null categories per column, indexed from 0 by descending frequency, then by value."""

    columns: Sequence[str]
    entries: SizedTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Count the categories of all columns in one scan and index them."""
        counts = count_categories(df, columns)
        return cls(columns, replace(counts, frame=_with_category_index(counts)))

    @classmethod
    def from_frame(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Restore a vocabulary from the saved output of ``to_frame``."""
        return cls(columns, measure_table(df))

    def to_frame(self) -> DataFrame:
        """Return ``column_name``, ``category``, ``frequency`` and ``category_index`` per entry."""
        return self.entries.frame

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each column."""
        if self._inline is not None:
            return {name: len(values) for name, values in self._inline.items()}
        counts = dict(self.entries.frame.groupBy("column_name").count().collect())
        return {name: counts.get(name, 0) for name in self.columns}

    @property
    def slots(self) -> dict[str, int]:
        """The length of each column's one-hot vector, with the last category dropped."""
        return {name: max(size - 1, 0) for name, size in self.sizes.items()}

    def with_indexes(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<column>_index``. Null and unseen values get the first unused index.

        ``row_id`` is used to salt skewed keys if the vocabulary has to be joined.
        """
        if self._inline is None:
            indexed_df = self._join_indexes(df, row_id)
            return indexed_df.fillna(
                {f"{name}_index": size for name, size in self.sizes.items()}
            )
        indexes = {}
        for name, values in self._inline.items():
            pos = F.zeroifnull(
                F.array_position(F.lit(values).cast("array<string>"), F.col(name))
            )
            # Positions are one-based, with 0 for no match, which wraps to the first unused index.
            indexes[f"{name}_index"] = F.pmod(pos - 1, F.lit(len(values) + 1)).cast(
                "int"
            )
        return df.withColumns(indexes)

    def with_one_hot(
        self, df: DataFrame, row_id: str, sparse: bool = False
    ) -> DataFrame:
        """Add ``<column>_index`` and ``<column>_vec`` (all zeros for last or unseen categories)."""
        encode = sparse_one_hot if sparse else one_hot
        vectors = {
            f"{name}_vec": encode(f"{name}_index", n) for name, n in self.slots.items()
        }
        return self.with_indexes(df, row_id).withColumns(vectors)

    def slot_map(self, first_slot: int = 0) -> DataFrame:
        """Map each ``slot`` of the concatenated vectors to its ``column_name`` and ``category``."""
        index = F.col("category_index")
        slot = F.lit(None).cast("int")
        for name, num_slots in self.slots.items():
            has_slot = (F.col("column_name") == name) & (index < num_slots)
            slot = F.when(has_slot, first_slot + index).otherwise(slot)
            first_slot += num_slots
        slots_df = self.entries.frame.select(
            slot.alias("slot"), "column_name", "category"
        )
        return slots_df.filter(F.isnotnull("slot"))

    @cached_property
    def _inline(self) -> dict[str, list[str]] | None:
        if self.entries.size_bytes > INLINE_BYTES:
            return None
        rows = sorted(self.entries.frame.collect(), key=lambda row: row.category_index)
        return {
            name: [row.category for row in rows if row.column_name == name]
            for name in self.columns
        }

    def _join_indexes(self, df: DataFrame, row_id: str) -> DataFrame:
        indexed_df = df
        for name in self.columns:
            lookup_df = self.entries.frame.filter(F.col("column_name") == name).select(
                F.col("category").alias(name),
                F.col("category_index").alias(f"{name}_index"),
            )
            indexed_df = lookup(
                indexed_df,
                materialize_and_measure(lookup_df, "vocabulary"),
                [name],
                row_id,
                "left",
            )
        return indexed_df.select(
            *df.columns, *(f"{name}_index" for name in self.columns)
        )


def category_indexes(columns: Sequence[str]) -> Column:
    """Combine the ``<column>_index`` columns into a ``category_indexes`` array."""
    return F.array(*(f"{name}_index" for name in columns)).alias("category_indexes")


def _with_category_index(counts: SizedTable) -> DataFrame:
    order = [F.desc("frequency"), F.asc("category")]
    if counts.fits_one_task():
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
        return counts.frame.coalesce(1).withColumn("category_index", rank - 1)
    ranked_df = with_rank(counts.frame, ["column_name", *order], "_rank")
    min_ranks = ranked_df.groupBy("column_name").agg(F.min("_rank").alias("_first"))
    index = (F.col("_rank") - F.col("_first")).cast("int")
    return ranked_df.join(F.broadcast(min_ranks), "column_name").select(
        *counts.frame.columns, index.alias("category_index")
    )
