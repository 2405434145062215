"""Byte-level BPE as a tree reduction: encode each half, then re-encode around the boundary.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes: the first merge to cross a boundary in the full sequence would also cross it in
that pair alone. Two encodings can therefore be joined by re-encoding a window around their
boundary. Once the window's outermost tokens are unchanged, all adjacent pairs are valid and no
token outside it can change. This join is associative, with the empty encoding as its identity.

Token ids are stored in a binary column as 4-byte little-endian unsigned integers, which avoids
per-element overhead in Spark. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import struct
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from creditloom.llm.words import Words, between_bpe_pieces
from creditloom.llm.workers import BoundedCache, with_computed_columns

# Pre-tokenization: contractions, letters, digits, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

_LEAF_BYTES = 8
_LEAF_IDS = 512
_MISSING_RANK = 2 ** (8 * ID_BYTES)
_SINGLE_BYTES = [bytes([value]) for value in range(256)]

Tokens = tuple[bytes, ...]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> tuple[int, ...]:
    """Deserialize token ids written by ``pack_ids``."""
    return struct.unpack(f"<{len(packed) // ID_BYTES}I", packed)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank (token id) per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def _stand_ins() -> dict[int, str]:
    """Map characters that ``regex`` and tiktoken classify differently to ASCII placeholders.

    The two libraries may use different Unicode versions. Rank files are built for tiktoken, so its
    classification of letters and digits determines the piece boundaries.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_vocab = {
        "mergeable_ranks": dict(zip(_SINGLE_BYTES, range(256))),
        "special_tokens": {},
    }
    regex_only, tiktoken_only = {}, {}
    for pattern, placeholder in ((r"\p{L}", "x"), (r"\p{N}", "0")):
        matched = tiktoken.Encoding(
            pattern, pat_str=pattern, **byte_vocab
        ).encode_ordinary(characters)
        expected = set(bytes(matched).decode())
        actual = set(regex.findall(pattern, characters))
        regex_only |= dict.fromkeys(actual - expected, "?")
        tiktoken_only |= dict.fromkeys(expected - actual, placeholder)
    return str.maketrans(regex_only | tiktoken_only)


class BpeCodec:
    """BPE encoder and decoder backed by a rank table. The lowest-ranked pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        self._ranks = dict(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._stand_ins = _stand_ins()
        self._word_ids = BoundedCache(self.encode)
        self._merged = BoundedCache(self._merge)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into pieces. Tokens never cross a piece boundary."""
        normalized = text if text.isascii() else text.translate(self._stand_ins)
        if normalized == text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(normalized)
        ]

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        return b"".join(map(self._encode_piece, self.split(text)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts as packed token ids, encoding each distinct word once."""
        words = Words.of(texts, between_bpe_pieces)
        return words.concatenate(map(self._word_ids.__getitem__, words.spellings()))

    def decode(self, packed: bytes) -> bytes | None:
        """Decode packed token ids to bytes, or return None if an id is unknown or truncated."""
        try:
            return self._concatenate(unpack_ids(packed))
        except (KeyError, struct.error):
            return None

    def reduce(self, data: bytes) -> Tokens:
        """Tokenize bytes by recursively tokenizing each half and joining the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two adjacent token sequences, re-encoding a window around their boundary.

        The window expands to the right one token at a time, and to the left by doubling.
        """
        joined = list(left)
        for num_consumed, next_token in enumerate(right, start=1):
            lookback = 1
            window = self._merged[b"".join(joined[-lookback:]) + next_token]
            while lookback < len(joined) and window[0] != joined[-lookback]:
                lookback *= 2
                window = self._merged[b"".join(joined[-lookback:]) + next_token]
            joined[-lookback:] = window
            if window[-1] == next_token:
                return (*joined, *right[num_consumed:])
        return tuple(joined)

    def _concatenate(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return pack_ids([self._ranks[token] for token in tokens])

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window. On rank ties, the leftmost pair merges first."""
        get_rank = self._ranks.get
        tokens = [_SINGLE_BYTES[value] for value in data]
        ranks = [
            get_rank(data[start : start + 2], _MISSING_RANK)
            for start in range(len(data) - 1)
        ]
        while ranks and (min_rank := min(ranks)) != _MISSING_RANK:
            index = ranks.index(min_rank)
            del ranks[index], tokens[index]
            tokens[index] = merged = self._tokens[min_rank]
            if index:
                ranks[index - 1] = get_rank(tokens[index - 1] + merged, _MISSING_RANK)
            if index < len(ranks):
                ranks[index] = get_rank(merged + tokens[index + 1], _MISSING_RANK)
        return tuple(tokens)


def encode_texts(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``token_ids`` column by BPE-encoding each match of ``SPLIT_PATTERN`` in ``text``.

    No special tokens are used. Null text is treated as empty, and texts are never truncated. Each
    input row produces one output row, including duplicates. Other columns pass through, and an
    existing ``token_ids`` column is replaced.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BpeCodec(ranks))
    return with_computed_columns(
        documents,
        "text",
        lambda texts: [codec.value.encode_all(texts)],
        "token_ids binary",
    )


def decode_ids(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may not be valid UTF-8.

    Null ids are treated as empty. ``decoded`` is null if an id is unknown or truncated. Rows and
    other columns are handled as in ``encode_texts``.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(BpeCodec(ranks))

    def decode_batch(ids: pa.Array) -> list[list]:
        return [list(map(codec.value.decode, ids.to_pylist()))]

    return with_computed_columns(
        encoded_df, "token_ids", decode_batch, "decoded binary"
    )


def encode_and_decode(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` to use one Python worker per task instead of two."""
    codec = documents.sparkSession.sparkContext.broadcast(BpeCodec(ranks))

    def round_trip(texts: pa.Array) -> list[Sequence]:
        ids = codec.value.encode_all(texts)
        return [ids, list(map(codec.value.decode, ids.to_pylist()))]

    return with_computed_columns(
        documents, "text", round_trip, "token_ids binary, decoded binary"
    )
