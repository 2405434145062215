"""Test MinHash deduplication against brute-force pairwise Jaccard similarity."""

import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import minhash, minhash_dedup
from creditloom.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from creditloom.sources.tables import create_small_df
from tests.comparison import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
    reference_connected_components,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, 1))
    return {tuple(words[start : start + width]) for start in starts if words}


def assert_matches_brute_force(spark, texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]
    components = reference_connected_components(len(texts), edges)
    expected = [
        (n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(components)
    ]
    assert (
        collect_sorted_by_id(near_duplicates(documents(spark, texts), width, threshold))
        == expected
    )
    return components


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_components_match_brute_force_for_duplicates_chains_and_edge_cases(
    spark, width, threshold
):
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(30_000, 0),
        replace_random_words(generate_text(30_000, 0), 200, 1),
    ]
    for seed in range(1, 12):
        texts += [
            replace_random_words(generate_text(150, seed), edits, edits)
            for edits in (0, 0, 1, 3, 5, 9)
        ]
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 2, 100 + step))
    components = assert_matches_brute_force(spark, texts, width, threshold)
    assert (
        len(set(components[-13:])) == 1
    ), "a chain is one group though its ends differ"


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(22, 1).split()
    other_words = generate_text(22, 2).split()
    texts = [
        " ".join(part) for part in (words, words[:19], other_words, other_words[:18])
    ]
    assert assert_matches_brute_force(spark, texts, 3, 0.85) == [0, 0, 2, 3]


def test_finds_near_duplicates_across_tiles(spark, monkeypatch, setting):
    monkeypatch.setattr(minhash_dedup, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(minhash_dedup, "PAIRED_TILE_DOCUMENTS", 24)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        replace_random_words(generate_text(120, 0), 2 + seed % 2, seed)
        for seed in range(130)
    ]
    assert 10 < len(set(assert_matches_brute_force(spark, texts, 3, 0.85))) < 120


def test_large_near_duplicate_cluster_skips_cross_tile_comparison(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_across_tiles", None)
    texts = [f"{generate_text(200, 0)} visitor{number}" for number in range(2000)]
    result_df = near_duplicates(documents(spark, texts))
    assert result_df.groupBy("component_id").count().collect() == [(0, 2000)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_one_row_per_component_with_duplicate_and_null_ids(
    spark, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    a, b, c = (generate_text(60, seed) for seed in range(3))
    rows = [
        (5, a, "y"),
        (5, a, "x"),
        (5, a, "x"),
        (9, a, "x"),
        (None, a, "x"),
        (5, b, "x"),
    ]
    rows += [
        (None, c, "x"),
        (None, replace_random_words(c, 0, 0).upper(), "x"),
        (7, None, "x"),
        (8, None, "x"),
    ]
    df = create_small_df(spark, rows, "doc_id bigint, text string, row string")
    actual = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()]
    expected = [(5, 5, True)] * 4 + [
        (9, 5, False),
        (None, 5, False),
        (7, 7, True),
        (8, 8, True),
    ]
    assert sorted(actual, key=str) == sorted(
        expected + [(None, None, True)] * 2, key=str
    )
    deduplicated = drop_near_duplicates(df).collect()
    normalized = [
        (doc_id, text and text.lower(), extra) for doc_id, text, extra in deduplicated
    ]
    assert sorted(normalized, key=str) == sorted(
        [rows[1], *rows[5:7], *rows[8:]], key=str
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    texts = [
        generate_text(200, 0),
        generate_text(200, 1),
        generate_text(200, 0),
        replace_random_words(generate_text(200, 1), 1, 0),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert "hashpartitioning" not in physical_plan(deduplicated_df)
    assert collect_sorted_by_id(deduplicated_df) == list(enumerate(texts[:2]))


def test_signature_match_counts_follow_binomial_distribution():
    base_texts = [generate_text(200, seed) for seed in range(300)]
    texts = pa.array(
        [
            text
            for base in base_texts
            for text in (base, replace_random_words(base, 5, 0))
        ]
    )
    shingle_sets = list(minhash.shingle_sets(texts, 3))
    similarity = len(np.intersect1d(*shingle_sets[:2])) / len(
        np.union1d(*shingle_sets[:2])
    )
    signatures = np.array([minhash.signature(shingles) for shingles in shingle_sets])
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(64 * similarity, abs=0.6)
    assert matches.std() == pytest.approx(
        (64 * similarity * (1 - similarity)) ** 0.5, rel=0.15
    )
    assert (
        minhash.required_matches(0.85) < matches.min()
        and minhash.required_matches(1.0) == 64
    )
