"""Pack tokenized documents into fixed-length sequences with online, bounded-space bin packing.

Each task keeps a fixed number of open windows (bins) and places documents by best fit. If a
document fits no window and the limit is reached, the fullest window is emitted to make room. Only
the windows still open at the end are shuffled, to be merged with those of other tasks.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from creditloom.llm.byte_bpe import ID_BYTES, pack_ids
from creditloom.llm.words import Words, between_bpe_pieces
from creditloom.llm.workers import BoundedCache, ship_library, slices
from creditloom.workspace import materialize

# Number of packing tasks whose leftover windows are combined by one merge task.
MERGE_FAN_IN = 16

_SEQUENCES_PER_BATCH = 1024

# Sequence id bit layout, high to low: task index, merged flag, running counter.
_TASK_SHIFT = 33
_MERGED_FLAG = 1 << 32

# Special tokens matching this pattern are never split and never occur inside a run of letters.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][^\s.,]+")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
    for n in range(256)
]

_PACKED_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "token_ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


class _TextEncoder:
    """Tokenizer wrapper that caches per-word encodings when doing so yields the same token ids."""

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                _SPECIAL_TOKEN_PATTERN.fullmatch(token.content) and not token.rstrip
                for token in added_tokens
            )
        )
        self._model = tokenizer.model
        self._word_ids = BoundedCache(self._encode_word)

    def _encode(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        """Encode a word. Alphabetic words are one pre-token, so call the model directly for speed."""
        if not word.removeprefix(" ").isalpha():
            return self._encode(word)
        pre_token = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return pack_ids([token.id for token in self._model.tokenize(pre_token)])

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._encode(text) for text in texts.to_pylist()]
        words = Words.of(texts, between_bpe_pieces)
        return words.concatenate(
            map(self._word_ids.__getitem__, words.spellings())
        ).to_pylist()


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at index ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    token_ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.token_ids) // ID_BYTES

    def part(self, begin: int, end: int) -> "Piece":
        """Return the token slice ``[begin, end)``, with indices relative to this piece."""
        ids = self.token_ids[begin * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + begin, ids)


class _Window(NamedTuple):
    room: int
    pieces: list[Piece]


_BY_REMAINING_CAPACITY = attrgetter("room")


class SequencePacker:
    """Best-fit packer for one task. Keeps open windows fullest first and yields finished sequences."""

    def __init__(
        self, sequence_length: int, open_windows: int, max_padding: int
    ) -> None:
        self._length = sequence_length
        self._limit = open_windows
        self._max_padding = max_padding
        self.windows: list[_Window] = []

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document, splitting it into full sequences and a remainder if it is too long."""
        for begin in range(0, document.length, self._length):
            yield from self._place(document.part(begin, begin + self._length))

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all windows by repeatedly repacking the emptiest into the others."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self._limit = len(self.windows)
            for piece in emptiest.pieces:
                yield from self._place(piece)
        if self.windows:
            yield self.windows.pop().pieces

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if len(self.windows) >= self._limit and piece.length > self.windows[-1].room:
            capacity, pieces = self.windows.pop(0)
            if capacity > self._max_padding:
                pieces.append(piece.part(0, capacity))
                piece = piece.part(capacity, piece.length)
            yield pieces

        best_fit = bisect_left(self.windows, piece.length, key=_BY_REMAINING_CAPACITY)
        capacity, pieces = (
            self.windows.pop(best_fit)
            if best_fit < len(self.windows)
            else (self._length, [])
        )
        pieces.append(piece)
        if capacity == piece.length:
            yield pieces
        else:
            insort(
                self.windows,
                _Window(capacity - piece.length, pieces),
                key=_BY_REMAINING_CAPACITY,
            )


def _pieces(table: pa.Table) -> Iterator[Piece]:
    return map(Piece, *(table[name].to_pylist() for name in Piece._fields))


def _to_piece_batches(
    sequences: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    leftover: bool = False,
) -> Iterator[pa.RecordBatch]:
    sequences_with_ids = zip(sequences, sequence_ids)
    while batch := list(islice(sequences_with_ids, _SEQUENCES_PER_BATCH)):
        rows = [
            (*piece, piece.length, sequence_id, offset, leftover)
            for pieces, sequence_id in batch
            for piece, offset in zip(
                pieces, accumulate((p.length for p in pieces), initial=0)
            )
        ]
        yield pa.record_batch(list(zip(*rows)), schema=_PACKED_PIECES_SCHEMA)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    end_id: int = 0,
    open_windows: int = 128,
    max_padding: int = 8,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, and return one row per piece.

    If ``tokenizer_path`` names a ``tokenizers`` file, the full ``text`` is encoded without adding
    special tokens. Otherwise ids are read from the ``token_ids`` column produced by ``byte_bpe``.

    A piece holds ``length`` tokens from index ``start`` of a document with ``doc_tokens`` tokens.
    It is placed at ``offset`` in sequence ``sequence_id``, whose pieces are contiguous from 0. Every
    token is in exactly one piece. A document is split only if it is longer than a sequence, or to
    fill a window that would otherwise need more than ``max_padding`` padding tokens. At most one
    sequence per ``MERGE_FAN_IN`` tasks therefore exceeds that limit.

    Which documents share a sequence depends on input partitioning and order; ties between equally
    full windows go to the one that reached that level first. Null texts and token ids are treated
    as empty, leaving only ``end_id``. Each row is packed as a separate document, even if its
    ``doc_id`` is duplicated or null. Empty input returns no rows, and other columns are ignored.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be at least 1.")
    create_packer = partial(SequencePacker, sequence_length, open_windows, max_padding)
    spark = documents.sparkSession
    encoder = (
        spark.sparkContext.broadcast(_TextEncoder(tokenizer_path))
        if tokenizer_path
        else None
    )

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row_slice in slices(batch["content"]):
                contents = batch["content"][row_slice].fill_null("")
                encoded = (
                    encoder.value.encode_all(contents)
                    if encoder
                    else contents.to_pylist()
                )
                for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                    yield Piece(
                        doc_id, len(ids) // ID_BYTES + 1, 0, ids + pack_ids([end_id])
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = create_packer()
        sequence_ids = count(TaskContext.get().partitionId() << _TASK_SHIFT)
        yield from _to_piece_batches(
            chain.from_iterable(map(packer.add, iter_documents(batches))), sequence_ids
        )
        yield from _to_piece_batches(
            (window.pieces for window in packer.windows), sequence_ids, leftover=True
        )

    def merge_leftovers(key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        packer = create_packer()
        sequence_ids = count(key[0].as_py() << _TASK_SHIFT | _MERGED_FLAG)
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        sorted_pieces = _pieces(leftovers.sort_by(sort_keys))
        sequences = chain(
            chain.from_iterable(map(packer.add, sorted_pieces)), packer.drain()
        )
        return pa.Table.from_batches(
            _to_piece_batches(sequences, sequence_ids), _PACKED_PIECES_SCHEMA
        )

    ship_library(spark)
    content = F.col("text" if encoder else "token_ids").alias("content")
    contents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), content)
    schema = from_arrow_schema(_PACKED_PIECES_SCHEMA)
    # Materialize so that emitted and leftover windows come from the same attempt of each task.
    packed = materialize(contents.mapInArrow(pack_partition, schema), "packed")
    merge_group = F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / MERGE_FAN_IN)
    leftovers = packed.where("leftover").withColumn("merger", merge_group)
    merged = leftovers.groupBy("merger").applyInArrow(merge_leftovers, schema)
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the output of ``pack_sequences`` into one row per ``sequence_id``.

    Each row has ``n_tokens`` and ``token_ids``. Sequences are padded to ``sequence_length`` unless
    their token count is a power of two, which accelerators accept as is.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "token_ids"
        ),
    )
    padded = F.rpad("token_ids", sequence_length * ID_BYTES, F.lit(pack_ids([pad_id])))
    token_ids = F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(
        padded
    )
    return sequences.withColumn("token_ids", token_ids)
