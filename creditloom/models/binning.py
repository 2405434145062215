"""Bin training rows into the format used for tree training: one byte per column.

A numeric feature is encoded as its quantile bin index. A categorical feature's code identifies its
one-hot slot, or is 0 if the value has no slot. Categorical features with more slots than available
codes span multiple columns.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.batches import coalesce_batches
from creditloom.functions.numbers import add_up
from creditloom.models.preparation import Preparation
from creditloom.models.tree_nodes import BINS, Block, Splits
from creditloom.operators.scaling import ColumnScale
from creditloom.schema import LABEL, UNKNOWN
from creditloom.shipping import ship_library
from creditloom.workspace import cached

# Allocate one block per _MIN_ROWS_PER_BLOCK rows, up to _SMALL_INPUT_BLOCKS blocks. Beyond that,
# blocks grow to _MAX_CODES_PER_BLOCK codes (rows times columns) before more are added.
_MIN_ROWS_PER_BLOCK = 125_000
_SMALL_INPUT_BLOCKS = 24
_MAX_CODES_PER_BLOCK = 8_000_000

# Task startup costs about as much as one tree level on one block, so tasks process several blocks.
_MAX_BLOCKS_PER_TASK = 8

# Approximate number of rows that a scan task partitions into blocks at a time.
_ROWS_PER_SHUFFLE_BATCH = 250_000

# Number of bits in a bigint, excluding the sign bit.
_WORD_BITS = 63

# Maximum number of quantiles in a block's sketch of each numeric feature.
_NUM_QUANTILES = 2048


def _bin_indices(thresholds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Count the thresholds each value exceeds. With few bins, this beats a binary search."""
    bins = np.zeros(len(numbers), np.uint8)
    for threshold in thresholds:
        bins += (numbers > threshold).view(np.uint8)
    return bins


class Encoding(NamedTuple):
    """The transformations of a ``Preparation``, applied to one NumPy array per feature column."""

    scales: Sequence[ColumnScale]
    vocabularies: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, preparation: Preparation) -> "Encoding":
        """Create an encoding equivalent to a fitted ``Preparation``."""
        return cls(preparation.standardizer.scales, preparation.vocabularies)

    @property
    def names(self) -> list[str]:
        """The source column name of each array."""
        return [*(scale.column for scale in self.scales), *self.vocabularies]

    @property
    def categories(self) -> list[tuple[str, Sequence[str]]]:
        """The source column name and values of each encoded categorical column."""
        return [
            (name, values[start : start + BINS - 1])
            for name, values in self.vocabularies.items()
            for start in range(0, len(values), BINS - 1)
        ]

    @property
    def slot_count(self) -> int:
        """The length of the feature vector."""
        return len(self.scales) + sum(map(len, self.vocabularies.values()))

    @property
    def _words(self) -> list[dict[str, range]]:
        """The bit range of each categorical, packed in order into the fewest 64-bit words."""
        words, offset = [], _WORD_BITS
        for name, values in self.vocabularies.items():
            width = len(values).bit_length()
            if offset + width > _WORD_BITS:
                words.append({})
                offset = 0
            words[-1][name] = range(offset, offset + width)
            offset += width
        return words

    def columns(self) -> list[Column]:
        """Return the inputs for ``lines``, bit-packing categoricals to cut per-column overhead."""

        def category_index(name: str) -> Column:
            values = F.lit(list(self.vocabularies[name]))
            return F.array_position(values, F.coalesce(name, F.lit(UNKNOWN)))

        words = (
            add_up(
                F.shiftleft(category_index(name), bits.start)
                for name, bits in word.items()
            )
            for word in self._words
        )
        return [*(F.col(scale.column).cast("double") for scale in self.scales), *words]

    def lines(self, columns: Sequence[pa.ChunkedArray]) -> list[np.ndarray]:
        """Unpack into raw numeric arrays, then 1-based category indices (0 if out of vocabulary)."""
        arrays = [column.to_numpy() for column in columns]
        unpacked = arrays[: len(self.scales)]
        for packed, word in zip(arrays[len(self.scales) :], self._words):
            for bits in word.values():
                mask = 2 ** len(bits) - 1
                unpacked.append(
                    (packed >> bits.start).astype(np.min_scalar_type(mask)) & mask
                )
        return unpacked

    def scaled(self, lines: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the imputed and standardized numeric features."""
        for scale, values in zip(self.scales, lines):
            imputed = np.where(np.isfinite(values), values, scale.fill)
            yield scale.scale(imputed) if scale.stddev else np.zeros(len(values))

    def slots(
        self, lines: Sequence[np.ndarray], source: "Encoding"
    ) -> Iterator[np.ndarray]:
        """Yield one array per feature vector slot.

        ``lines`` is encoded by ``source``, whose vocabularies may contain additional values.
        """
        yield from self.scaled(lines)
        indices = dict(zip(source.vocabularies, lines[len(self.scales) :]))
        for name, values in self.vocabularies.items():
            yield from (
                indices[name] == source.vocabularies[name].index(v) + 1 for v in values
            )

    def codes(
        self,
        thresholds: Sequence[np.ndarray],
        lines: Sequence[np.ndarray],
        source: "Encoding",
    ) -> np.ndarray:
        """Return the same features as ``slots``, encoded as bin codes for tree models."""
        codes = list(map(_bin_indices, thresholds, self.scaled(lines)))
        indices = dict(zip(source.vocabularies, lines[len(self.scales) :]))
        for name, values in self.categories:
            code_by_value = {value: code for code, value in enumerate(values, start=1)}
            lookup = [
                0,
                *(code_by_value.get(value, 0) for value in source.vocabularies[name]),
            ]
            codes.append(np.array(lookup, np.uint8).take(indices[name]))
        return np.array(codes, np.uint8)

    def block_count(self, rows: int) -> int:
        """Return the number of blocks for the given training row count."""
        column_count = len(self.scales) + len(self.categories)
        min_blocks = min(ceil(rows / _MIN_ROWS_PER_BLOCK), _SMALL_INPUT_BLOCKS)
        return max(min_blocks, ceil(rows * column_count / _MAX_CODES_PER_BLOCK))


class PackedRows(NamedTuple):
    """Labelled rows before binning, in blocks of label, part ID and ``source`` column arrays."""

    blocks: RDD
    source: Encoding

    def without(self, part: int) -> "PackedRows":
        """Exclude the rows of one part, such as a fold, preserving row order."""

        def exclude_part(lines: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
            if len(row_indices := np.flatnonzero(lines[1] != part)):
                yield [array.take(row_indices) for array in lines]

        return self._replace(blocks=self.blocks.flatMap(exclude_part))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _partition_by_block(
    block_count: int, tables: Iterable[pa.Table]
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(block ID, rows)`` for each non-empty block. The first column holds the key hash."""
    if tables := [table for table in tables if len(table)]:
        rows = pa.concat_tables(tables).combine_chunks()
        block_ids = (rows[0].to_numpy() % block_count).astype(
            np.min_scalar_type(block_count)
        )
        order = block_ids.argsort(kind="stable")
        for row_indices in np.split(
            order, np.flatnonzero(np.diff(block_ids[order])) + 1
        ):
            yield int(block_ids[row_indices[0]]), rows.take(row_indices)


def _pieces(
    source: Encoding, block_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Serialize each coalesced batch into one shuffle record per destination block."""
    for table in coalesce_batches(batches, _ROWS_PER_SHUFFLE_BATCH):
        hashes, keys, labels, part_ids, *columns = table.columns
        arrays = [
            labels.to_numpy().astype(np.uint8),
            part_ids.to_numpy().astype(np.uint16),
        ]
        arrays += source.lines(columns)
        rows = pa.table(
            {str(i): array for i, array in enumerate([hashes, keys, *arrays])}
        )
        block_ids, block_tables = zip(*_partition_by_block(block_count, [rows]))
        payloads = list(map(_serialize_table, block_tables))
        yield pa.record_batch(
            {"block": pa.array(block_ids, pa.int32()), "piece": payloads}
        )


def _dealt(
    labelled: DataFrame, key: str, source: Encoding, block_count: int, part: Column
) -> RDD:
    """Shuffle into one partition per block, as Arrow tables of key hash, key and block columns."""
    ship_library(labelled.sparkSession)
    columns = [F.hash(key), F.col(key), F.col(LABEL), part, *source.columns()]
    return (
        labelled.select(
            *(column.alias(f"_line{n}") for n, column in enumerate(columns))
        )
        .mapInArrow(partial(_pieces, source, block_count), "block int, piece binary")
        .repartitionById(block_count, "block")
        .rdd.map(lambda row: pa.ipc.open_stream(row.piece).read_all())
    )


def _concat_and_sort(tables: Iterable[pa.Table]) -> Iterator[list[np.ndarray]]:
    """Concatenate a block's tables into one array per column, sorted by key."""
    if tables := [table for table in tables if len(table)]:
        _, keys, *columns = pa.concat_tables(tables).columns
        order = pc.array_sort_indices(keys.combine_chunks(), null_placement="at_start")
        row_indices = order.to_numpy().astype(np.intp)
        yield [column.to_numpy().take(row_indices) for column in columns]


@contextmanager
def _cache_packed_rows(dealt: RDD, source: Encoding) -> Iterator[PackedRows]:
    with cached(dealt.mapPartitions(_concat_and_sort)) as blocks:
        blocks.count()
        yield PackedRows(blocks, source)


def packed_rows(
    labelled: DataFrame, key: str, source: Encoding, block_count: int, part: Column
) -> AbstractContextManager[PackedRows]:
    """Pack all rows into cached blocks, from which any part can later be excluded.

    Bagging samples by position, so block assignment and row order depend only on the keys, never
    on the cluster or the storage layout.
    """
    return _cache_packed_rows(_dealt(labelled, key, source, block_count, part), source)


class EncodedRows:
    """Labelled rows shared by multiple fits on subsets of their columns and parts.

    The first ``packed`` call reads and encodes the rows. Later calls reuse its shuffle files.
    """

    def __init__(self, labelled: DataFrame, key: str, source: Encoding, part: Column):
        self._deal = partial(_dealt, labelled, key, source, part=part)
        self._source, self._dealt = source, None

    def packed(
        self, encoding: Encoding, block_count: int, part: int | None = None
    ) -> AbstractContextManager[PackedRows]:
        """Pack one or all parts like ``packed_rows``, selecting the columns ``encoding`` uses."""
        if self._dealt is None:
            self._dealt = self._deal(block_count)
        columns = [
            *range(4),
            *(4 + self._source.names.index(name) for name in encoding.names),
        ]
        tables_rdd = self._dealt.map(lambda rows: rows.select(columns))
        if part is not None:
            tables_rdd = tables_rdd.map(
                lambda rows: rows.filter(pc.equal(rows[3], part))
            )
        if tables_rdd.getNumPartitions() != block_count:
            keyed_rdd = tables_rdd.mapPartitions(
                partial(_partition_by_block, block_count)
            )
            tables_rdd = keyed_rdd.partitionBy(block_count, int).values()
        vocabularies = {
            name: self._source.vocabularies[name] for name in encoding.vocabularies
        }
        return _cache_packed_rows(tables_rdd, Encoding(encoding.scales, vocabularies))


def _sketch_quantiles(numbers: np.ndarray) -> np.ndarray:
    """Return a two-row array of evenly spaced quantiles and the row count each represents."""
    values, counts = np.unique(numbers, return_counts=True)
    if len(values) <= _NUM_QUANTILES:
        return np.array([values, counts])
    ranks = counts.cumsum()
    indices = np.unique(
        np.searchsorted(ranks, np.linspace(0, ranks[-1], _NUM_QUANTILES))
    )
    return np.array([values[indices], np.diff(ranks[indices], prepend=0)])


def _compute_bin_thresholds(quantiles: Iterable[np.ndarray]) -> np.ndarray:
    """Merge per-block sketches and return the midpoints that give roughly equal-frequency bins."""
    points, weights = np.hstack(list(quantiles))
    values, inverse = np.unique(points, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    ranks = np.bincount(inverse, weights).cumsum()
    steps = np.arange(1, BINS)
    nearest = np.searchsorted(
        (ranks[:-1] + ranks[1:]) / 2, steps * ranks[-1] / BINS, "right"
    )
    # When a frequent value spans several bins, shift the duplicate thresholds to the next values.
    distinct = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[distinct[distinct < len(midpoints)]]


def _build_splits(
    thresholds: Sequence[np.ndarray], categories: Sequence[tuple]
) -> Splits:
    candidates = [
        (slot, slot, code, BINS - 1, threshold)
        for slot, slot_thresholds in enumerate(thresholds)
        for code, threshold in enumerate(slot_thresholds, start=1)
    ]
    slot_count = len(thresholds)
    for column, (_, values) in enumerate(categories, start=len(thresholds)):
        candidates += [
            (slot_count + i, column, i + 1, i + 1, 0.5) for i in range(len(values))
        ]
        slot_count += len(values)
    table = np.array(candidates, np.float64).reshape(-1, 5).T
    return Splits(slot_count, *table[:4].astype(np.intp), table[4])


def bin_rows(rows: PackedRows, encoding: Encoding) -> tuple[RDD, Splits]:
    """Return an evenly partitioned RDD of one ``Block`` per packed block, and candidate splits."""
    packed, source = rows
    numeric_count = len(encoding.scales)
    quantiles = packed.flatMap(
        lambda lines: enumerate(map(_sketch_quantiles, encoding.scaled(lines[2:])))
    )
    by_slot = (
        quantiles.groupByKey(max(numeric_count, 1))
        .mapValues(_compute_bin_thresholds)
        .collectAsMap()
    )
    thresholds = [by_slot[slot] for slot in range(numeric_count)]

    def bin_partition(
        index: int, blocks: Iterable[list[np.ndarray]]
    ) -> Iterator[tuple[int, Block]]:
        for labels, _, *arrays in blocks:
            yield index, Block(
                index, encoding.codes(thresholds, arrays, source), labels
            )

    block_count = packed.getNumPartitions()
    cores = packed.context.defaultParallelism
    task_count = min(
        block_count, cores * ceil(block_count / (cores * _MAX_BLOCKS_PER_TASK))
    )
    blocks = (
        packed.mapPartitionsWithIndex(bin_partition)
        .partitionBy(task_count, int)
        .values()
    )
    return blocks, _build_splits(thresholds, encoding.categories)
