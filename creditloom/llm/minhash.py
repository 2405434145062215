"""Shingling, MinHash signatures, and per-cell candidate generation and verification.

A cell is either one tile of a posting list, compared with itself, or two tiles, compared with each
other. ``minhash_dedup`` builds the cells and bounds their size.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditloom.llm.components import union_components
from creditloom.llm.words import window_hashes, word_hashes

# The matching coordinates of two signatures are stored as a single 64-bit mask.
NUM_PERMUTATIONS = 64

# Probability that a pair exactly at the threshold has too few matches to become a candidate.
FALSE_NEGATIVE_RATE = 1e-6

_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([seed])) | 1 for seed in range(NUM_PERMUTATIONS)],
    np.uint64,
)[:, None]
_SHINGLES_PER_STEP = 1024


def required_matches(threshold: float) -> int:
    """Return the minimum number of matching coordinates for a candidate pair.

    All but ``FALSE_NEGATIVE_RATE`` of the pairs at the threshold reach this number.
    """
    probabilities = (
        comb(NUM_PERMUTATIONS, k)
        * threshold**k
        * (1 - threshold) ** (NUM_PERMUTATIONS - k)
        for k in range(NUM_PERMUTATIONS)
    )
    return max(1, sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(probabilities)))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    hashes, offsets = word_hashes(texts, pc.ascii_lower)
    shingle_hashes = window_hashes(hashes, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            yield window_hashes(hashes[start:end], max(end - start, 1))
        else:
            shingles = np.sort(shingle_hashes[start : end - shingle_words + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the minimum hash under each permutation, dropping the mostly zero high bits."""
    min_hashes = np.full(NUM_PERMUTATIONS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        permuted = _MULTIPLIERS * shingles[start : start + _SHINGLES_PER_STEP]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(np.int32)


def sketch(shingle_words: int, texts: pa.Array) -> list[list]:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    sets = list(shingle_sets(texts, shingle_words))
    return [list(map(func, sets)) for func in (len, xxhash.xxh3_128_digest, signature)]


def count_collisions(cell: pa.Table, threshold: Fraction, min_matches: int) -> pa.Table:
    """Return the documents in candidate pairs, each with a ``slot`` and a ``partners`` bitmap.

    Pairs that also match on a ``rarer`` coordinate are skipped, because that coordinate's posting
    list covers them. So are pairs in the same ``component``, and pairs whose set sizes differ too
    much to reach the threshold.
    """
    signatures = (
        pc.list_flatten(cell["signature"]).to_numpy().reshape(-1, NUM_PERMUTATIONS)
    )
    tiles, rarer_masks, sizes, components = (
        cell[name].to_numpy() for name in ("tile", "rarer", "n_shingles", "component")
    )
    low_tile, high_tile = (cell[name][0].as_py() for name in ("low_tile", "high_tile"))
    left = np.flatnonzero(tiles == low_tile)[:, None]
    right = np.flatnonzero(tiles == high_tile)

    is_match = signatures[left] == signatures[right]
    match_masks = np.packbits(is_match, axis=2, bitorder="little").view("<u8")[..., 0]
    min_sizes = np.minimum(sizes[left], sizes[right])
    max_sizes = np.maximum(sizes[left], sizes[right])
    is_candidate = np.zeros((len(cell), len(cell)), bool)
    is_candidate[left, right] = (
        (np.bitwise_count(match_masks) >= min_matches)
        & (match_masks & rarer_masks.view(np.uint64)[left] == 0)
        & (components[left] != components[right])
        & (min_sizes * threshold.denominator >= max_sizes * threshold.numerator)
    )
    is_candidate |= is_candidate.T
    candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
    partner_bitmaps = np.packbits(
        np.triu(is_candidate[np.ix_(candidate_rows, candidate_rows)]), axis=1
    )
    candidates = cell.select(
        ["key", "low_tile", "high_tile", "node", "component"]
    ).take(candidate_rows)
    candidates = candidates.append_column(
        "slot", pa.array(range(len(candidate_rows)), pa.int32())
    )
    return candidates.append_column(
        "partners", pa.array(map(bytes, partner_bitmaps), pa.binary())
    )


def verify_candidate_pairs(
    cell: pa.Table, threshold: Fraction, shingle_words: int
) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return a spanning forest's edges.

    Pairs that are already connected are skipped, so a clique costs one comparison per member.
    """
    cell = cell.sort_by("slot")
    sets = list(shingle_sets(cell["text"].combine_chunks(), shingle_words))
    sizes = np.array([len(shingles) for shingles in sets])
    components, component_idx = np.unique(
        cell["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    for slot, bitmap in enumerate(cell["partners"].to_pylist()):
        partners = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        partners = partners[
            roots[component_idx[partners]] != roots[component_idx[slot]]
        ]
        if not len(partners):
            continue
        hashes = sets[slot]
        partner_hashes = np.concatenate([sets[partner] for partner in partners])
        is_shared = (
            hashes.take(np.searchsorted(hashes, partner_hashes), mode="clip")
            == partner_hashes
        )
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[partners]) - sizes[partners], dtype=np.int64
        )
        union_sizes = sizes[partners] + len(hashes) - overlaps
        verified = partners[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]
        union_components(
            roots, np.full(len(verified), component_idx[slot]), component_idx[verified]
        )
    is_merged = roots != np.arange(len(roots))
    return pa.table(
        {"node": components[is_merged], "other": components[roots[is_merged]]}
    )
