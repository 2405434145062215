"""Split batches of texts into words so that expensive operations run once per distinct word."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SplitRule = Callable[[np.ndarray], np.ndarray]
"""Returns a mask indicating whether each UTF-8 byte after the first starts a new word."""

# Possible second-to-last bytes in the UTF-8 encoding of non-ASCII whitespace
# (U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000).
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def is_white_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def before_white_space(data: np.ndarray) -> np.ndarray:
    """Mark a boundary at the start of each run of ASCII whitespace."""
    is_space = is_white_space(data)
    return is_space[1:] & ~is_space[:-1]


def between_bpe_pieces(data: np.ndarray) -> np.ndarray:
    """Mark only the boundaries where the byte-level BPE pre-tokenization pattern always splits.

    These are at whitespace following non-whitespace, and at a comma or period following a-z.
    """
    is_boundary = before_white_space(data)
    for byte in _MULTIBYTE_SPACE_BYTES:
        is_boundary[1:] &= data[:-2] != byte
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    return is_boundary | after_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, keeping leading whitespace to stay lossless.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_rule: SplitRule = before_white_space) -> "Words":
        """Split texts into words using ``split_rule``. The input must not contain nulls."""
        data, offsets = _to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_rule(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = _from_buffers(
            pa.large_string(), data, word_offsets
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def spellings(self) -> np.ndarray:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False)

    def add_up(self, values: Iterable[int]) -> np.ndarray:
        """Sum ``values`` (one per distinct word) over the words of each text."""
        prefix_sums = np.cumsum(np.fromiter(values, np.int64)[self.codes])
        return np.diff(np.append(0, prefix_sums)[self.bounds])

    def concatenate(self, parts: Iterable[bytes] | pa.Array) -> pa.Array:
        """Concatenate ``parts`` (one per distinct word) in the word order of each text."""
        if not isinstance(parts, pa.Array):
            parts = pa.array(list(parts), pa.large_binary())
        data, offsets = _to_buffers(parts.take(self.codes))
        return _from_buffers(pa.large_binary(), data, offsets[self.bounds])


def word_hashes(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per normalized word, and each text's offsets into the hash array.

    Here a word is a run of characters other than ASCII whitespace.
    """
    words = Words.of(texts)
    trimmed = pc.ascii_ltrim_whitespace(words.distinct)
    normalized = (
        normalize(trimmed).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(normalized)
    )
    nonempty_indices = np.flatnonzero(
        (pc.binary_length(trimmed).to_numpy() > 0)[words.codes]
    )
    return hashes[words.codes[nonempty_indices]], np.searchsorted(
        nonempty_indices, words.bounds
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        windows += hashes[offset : offset + n_windows]
        # 2**64 divided by the golden ratio, the usual odd multiplier for mixing bits.
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    return windows
