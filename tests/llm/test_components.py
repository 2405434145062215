"""Tests for connected components, using naive relabelling as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.components import (
    connected_components,
    union_components,
    with_component_minimum,
)
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import collect_sorted_by_id, reference_connected_components


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_sets_root_to_minimum_node_in_component(edges):
    roots = np.arange(30)
    for edge_batch in (edges[::2], edges[1::2]):
        union_components(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert roots.tolist() == reference_connected_components(30, edges)


@pytest.mark.parametrize("one_task_bytes", [2**20, -1])
def test_matches_reference_for_path_star_and_random_graphs(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr("creditloom.operators.sizing.ONE_TASK_BYTES", one_task_bytes)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(40)] + [(99, n) for n in range(50, 99)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)]
    components_df = connected_components(
        create_small_df(spark, edges, "node bigint, other bigint")
    )
    nodes_df = spark.range(170).selectExpr("id AS node", "id AS smallest")
    rows = collect_sorted_by_id(
        with_component_minimum(nodes_df, components_df, "smallest")
    )
    assert [row.smallest for row in rows] == reference_connected_components(170, edges)
