"""Connected components over a graph of duplicate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.workers import ship_library
from creditloom.operators.lookup import lookup
from creditloom.operators.sizing import SizedTable, materialize_and_measure


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` with ``right[i]``, updating ``roots`` to each component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> SizedTable:
    """Map each ``node`` in the (``node``, ``other``) edges to its ``component``, a member node id.

    Each iteration merges every node into its minimum neighbour under a new pseudo-random ordering,
    which shrinks any graph, even a long chain, by a constant fraction. Dense clusters collapse in
    one iteration. Once the remaining edges fit in a single task, that task resolves them locally.
    """
    remaining = materialize_and_measure(edges.select("node", "other"), "links")
    merges: list[SizedTable] = []
    while not merges or (remaining.rows and not remaining.fits_one_task()):
        merges.append(
            materialize_and_measure(
                _min_neighbours(remaining.frame, seed=len(merges)), "merges"
            )
        )
        remaining = materialize_and_measure(
            _contract_edges(remaining.frame, merges[-1]), "links"
        )
    if remaining.rows:
        ship_library(edges.sparkSession)
        local_components_df = remaining.frame.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
        merges.append(materialize_and_measure(local_components_df, "merges"))

    components = merges.pop()
    for merge in reversed(merges):
        resolved_df = with_component(
            merge.frame.toDF("member", "node"), components, "member"
        )
        components = materialize_and_measure(
            resolved_df.selectExpr("member AS node", "component"), "components"
        )
    return components


def with_component(
    df: DataFrame, components: SizedTable, salt_column: str = "node"
) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined_df = lookup(df, components, ["node"], salt_column, "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_component_minimum(
    nodes: DataFrame, components: SizedTable, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum value within each node's component."""
    connected_df = lookup(nodes.select("node", column), components, ["node"], "node")
    minima = materialize_and_measure(
        connected_df.groupBy("component").agg(F.min(column).alias("minimum")), "minima"
    )
    joined_df = lookup(
        with_component(nodes, components), minima, ["component"], "node", "left"
    )
    return joined_df.withColumn(column, F.coalesce("minimum", column)).select(
        nodes.columns
    )


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = [F.col("node"), F.col("other")]
    node_hash, other_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in endpoints
    )
    candidates_df = edges.select(
        F.explode(F.array(*endpoints)).alias("node"),
        F.when(node_hash < other_hash, endpoints[0])
        .otherwise(endpoints[1])
        .alias("first"),
        F.least(node_hash, other_hash).alias("place"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("first", "place").alias("component")
    )


def _contract_edges(edges: DataFrame, merge: SizedTable) -> DataFrame:
    """Map both endpoints to their merged nodes, dropping self-loops and duplicate edges."""
    half_mapped_df = with_component(edges, merge, "other").selectExpr(
        "other AS node", "component AS other"
    )
    mapped_df = with_component(half_mapped_df, merge, "other").filter(
        "component != other"
    )
    endpoints = ["component", "other"]
    return mapped_df.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
    ).distinct()


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(node_indices, 2))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
