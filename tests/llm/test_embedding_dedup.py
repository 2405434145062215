"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import embedding_dedup
from creditloom.llm.embedding_dedup import near_duplicate_vectors, principal_axes
from creditloom.llm.workers import ship_library
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import collect_sorted_by_id, reference_connected_components


def embeddings(spark, rows, element_type="float"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(2)


@pytest.mark.parametrize("dimensions, tile_vectors", [(3, 25), (70, 300)])
def test_neighbour_counts_and_clusters_match_brute_force(
    spark, monkeypatch, dimensions, tile_vectors
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", tile_vectors)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(120, dimensions))[
        np.maximum(rng.integers(-60, 120, 700), 0)
    ]
    noise = rng.normal(size=centres.shape) * rng.choice([0, 0.1, 0.22, 0.3], (700, 1))
    vectors = (centres + noise).astype(np.float32).astype(float)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(700, zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in enumerate(components)
    ]
    result_df = near_duplicate_vectors(embeddings(spark, enumerate(vectors.tolist())))
    assert collect_sorted_by_id(result_df) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    rows += [
        (20, [-3.0, -4.0]),
        (22, [3.0, 4.0, 0.0]),
        (23, [3.0, 4.0, 0.1]),
        (None, [7.0]),
    ]
    input_df = embeddings(spark, [*enumerate(invalid_vectors), *rows], "double")
    result_df = near_duplicate_vectors(
        input_df.withColumns({"digest": F.lit(1), "kept": F.lit("no")})
    )
    expected = [(n, 0, n, True) for n in range(12)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [
        (20, 0, 20, True),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (None, 0, None, True),
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_prunes_tile_pairs_far_apart_along_principal_axes(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 10)
    angles = np.linspace(-1.5, 1.5, 400)
    arc_rows = [
        (n, [0.0] * 6 + [math.cos(a), math.sin(a)]) for n, a in enumerate(angles)
    ]
    nodes_df = embeddings(spark, arc_rows).selectExpr(
        "vec_id AS node", "1L AS copies", "embedding"
    )
    ship_library(spark)
    axes = principal_axes(nodes_df)
    assert abs(axes[7, 0]) == pytest.approx(1)
    tile_pairs = embedding_dedup._tile_pairs(
        nodes_df, spark.sparkContext.broadcast(axes), radius=0.32
    )
    assert 40 <= tile_pairs.count() < 40 * 41 / 2 / 3
