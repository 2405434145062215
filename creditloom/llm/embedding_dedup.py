"""Exact near-duplicate detection for embeddings, using a tiled similarity join on principal axes.

Rotating all vectors onto their principal axes preserves cosine similarity and concentrates variance
in the leading dimensions. Given the dot product over that prefix, the remaining dimensions can add
at most the product of the two suffix norms, so most pairs are pruned after a few dimensions.

Identical vectors are deduplicated first. The rest are sorted along the leading axes and split into
tiles of bounded size, and two tiles are compared only if their bounding boxes are close enough for
a link. Each task returns link counts and a spanning forest, never the pairs themselves. Pruning
depends on the data: if variance is spread evenly over all axes, nearly all tile pairs are compared
and the cost is quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import add_up
from creditloom.llm.components import (
    connected_components,
    union_components,
    with_component_minimum,
)
from creditloom.llm.workers import ship_library
from creditloom.operators.lookup import lookup
from creditloom.operators.ordering import with_rank
from creditloom.operators.sizing import materialize_and_measure
from creditloom.workspace import materialize_and_clean_up, materialize

# Default number of vectors per tile. Inputs above _SMALL_INPUT_TILES tiles use larger tiles to
# reduce replication across tile pairs, capped at VALUES_PER_TILE values.
TILE_VECTORS = 4096
_SMALL_INPUT_TILES = 256
VALUES_PER_TILE = 2**21

# Maximum number of candidate tiles that one tile is grouped with for a task.
_TILE_PAIRS_PER_TASK = 8

_BOUNDING_BOX_AXES = 4
_BLOCK_VECTORS = 256
_PREFIX_DIMENSIONS = 16

# Slack for the pruning bounds, well above their rounding error. The final cosine check has none.
_TOLERANCE = 1e-9


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``threshold``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the row's connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null, NaN or infinite value, have no links.
    Vectors of different lengths are never linked. Duplicate rows link to each other, and rows that
    share an id are each evaluated on their own vector. A row with a null id is kept only if every
    id in its component is null. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1.")
    spark = embeddings.sparkSession
    ship_library(spark)
    vector = F.col("embedding")
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), vector).alias(salt) for salt in ("head", "tail"))
    )
    hashed = embeddings.select(
        "vec_id",
        vector.alias("embedding"),
        F.when(_is_valid_embedding(vector), digest).alias("digest"),
    )

    def build_result() -> DataFrame:
        distinct = (
            hashed.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        nodes = materialize(
            distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
        )
        axes = spark.sparkContext.broadcast(principal_axes(nodes))
        pairs = _tile_pairs(nodes, axes, radius=(2 - 2 * threshold + _TOLERANCE) ** 0.5)
        compare = partial(_compare_tiles, axes, threshold)
        schema = "node bigint, other bigint, n_links bigint"
        links = materialize(pairs.mapInArrow(compare, schema), "vector-links")

        components = connected_components(links.filter("node != other"))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labelled = with_component_minimum(
            nodes.drop("embedding"), components, "first_id"
        )
        digest_stats = materialize_and_measure(
            labelled.join(degrees, "node", "left").drop("node"), "vector-classes"
        )
        component_id = F.coalesce("first_id", "vec_id")
        return lookup(
            hashed.drop("embedding"), digest_stats, ["digest"], "vec_id", "left"
        ).select(
            "vec_id",
            (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return materialize_and_clean_up(spark, build_result, "near-duplicate-vectors")


def _is_valid_embedding(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled losslessly so its squares can't overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(rows: np.ndarray, axes: np.ndarray | None) -> np.ndarray:
    """L2-normalize rows and rotate them if they match the axes' length. Either way is exact."""
    normalized = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return (
        normalized @ axes
        if axes is not None and len(axes) == rows.shape[1]
        else normalized
    )


def principal_axes(vectors: DataFrame) -> np.ndarray | None:
    """Fit PCA on all normalized vectors of the most common length.

    The axes are returned as columns, in descending order of variance.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulate the Gram matrix. An appended column of ones provides the sums and count."""
        gram_matrix = np.zeros((length + 1, length + 1))
        for batch in batches:
            rows = np.insert(
                _normalize_and_rotate(_to_scaled_matrix(batch["embedding"]), None),
                length,
                1,
                axis=1,
            )
            gram_matrix += rows.T @ rows
        yield pa.record_batch({"row": range(length + 1), "products": list(gram_matrix)})

    length = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    if length is None:
        return None
    same_length = vectors.select("embedding").filter(F.size("embedding") == length)
    partial_moments = same_length.mapInArrow(
        compute_moments, "row bigint, products array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("products")))
    gram_matrix = np.array(
        [row for _, row in sorted(partial_moments.groupBy("row").agg(total).collect())]
    )
    means = gram_matrix[-1, :-1] / gram_matrix[-1, -1]
    covariance = gram_matrix[:-1, :-1] / gram_matrix[-1, -1] - np.outer(means, means)
    return np.linalg.eigh(covariance)[1][:, ::-1].copy()


def _leading_coordinates(axes: Broadcast, vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    coordinates = np.zeros((len(vectors), _BOUNDING_BOX_AXES))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        coordinates[rows, :length] = _normalize_and_rotate(
            _to_scaled_matrix(vectors.take(rows)), axes.value
        )[:, :_BOUNDING_BOX_AXES]
    return pa.array(list(coordinates))


def _band(coordinate: Column, radius: float) -> Column:
    return F.floor(coordinate / (radius / 2))


def _assign_tiles(nodes: DataFrame, axes: Broadcast, radius: float) -> DataFrame:
    """Add each node's vector ``length``, leading-axis coordinates (``at``) and ``tile`` id."""
    coordinates_udf = F.arrow_udf(
        lambda vectors: _leading_coordinates(axes, vectors), "array<double>"
    )
    projected = nodes.select("node", "copies", "embedding").withColumns(
        {"length": F.size("embedding"), "at": coordinates_udf("embedding")}
    )
    *band_coords, last_coord = (F.col("at")[axis] for axis in range(_BOUNDING_BOX_AXES))
    ranked = with_rank(
        projected,
        [
            "length",
            *(_band(coord, radius) for coord in band_coords),
            last_coord,
            "node",
        ],
        "n",
    )
    target_size = max(TILE_VECTORS, nodes.count() // _SMALL_INPUT_TILES)
    tile_size = F.least(F.lit(target_size), F.ceil(VALUES_PER_TILE / F.col("length")))
    return ranked.withColumn("tile", F.floor((F.col("n") - 1) / tile_size))


def _find_nearby_tiles(tiled: DataFrame, radius: float) -> DataFrame:
    """Pair each ``tile`` with itself and every later ``other`` whose box is within ``radius``."""
    coords = [F.col("at")[axis] for axis in range(_BOUNDING_BOX_AXES)]
    corners = [
        F.array(*map(F.min, coords)).alias("low"),
        F.array(*map(F.max, coords)).alias("high"),
    ]
    boxes = materialize(tiled.groupBy("length", "tile").agg(*corners), "tile-boxes")

    low, high, other_low, other_high = map(
        F.col, ("low", "high", "other_low", "other_high")
    )
    candidate_bands = F.sequence(_band(low[0], radius), _band(high[0] + radius, radius))
    other_boxes = boxes.toDF("length", "other", "other_low", "other_high")
    candidates = boxes.withColumn("band", F.explode(candidate_bands)).join(
        other_boxes.withColumn("band", _band(other_low[0], radius)), ["length", "band"]
    )
    gaps = [
        F.greatest(low[axis] - other_high[axis], other_low[axis] - high[axis], F.lit(0))
        for axis in range(_BOUNDING_BOX_AXES)
    ]
    nearby = candidates.filter("tile <= other").filter(
        add_up(gap * gap for gap in gaps) <= radius**2
    )
    return nearby.select("length", "tile", "other")


def _tile_pairs(nodes: DataFrame, axes: Broadcast, radius: float) -> DataFrame:
    """Return ``members`` and ``others`` per nearby tile pair. ``others`` is null in self-pairs."""
    tiled = _assign_tiles(nodes, axes, radius)
    members = F.collect_list(F.struct("node", "copies", "embedding")).alias("members")
    tiles = tiled.groupBy("length", "tile").agg(members).hint("merge")
    nearby = _find_nearby_tiles(tiled, radius).withColumn(
        "lot", F.floor(F.col("tile") / _TILE_PAIRS_PER_TASK)
    )
    task_keys = ["length", "other", "lot"]
    other_tiles = (
        nearby.select(task_keys)
        .distinct()
        .join(tiles.toDF("length", "other", "others"), task_keys[:2])
    )
    pairs = nearby.join(tiles, ["length", "tile"]).join(
        other_tiles.hint("merge"), task_keys
    )
    return pairs.select(
        "members", F.when(F.expr("tile != other"), F.col("others")).alias("others")
    )


@dataclass(frozen=True)
class _Block:
    """A slice of a tile's vectors. ``suffix_norms[:, d]`` is their norm from dimension ``d`` on."""

    places: np.ndarray
    original: np.ndarray
    rotated: np.ndarray
    suffix_norms: np.ndarray


def _split_into_blocks(
    tile: pa.StructArray, offset: int, axes: np.ndarray | None
) -> list[_Block]:
    original = _to_scaled_matrix(tile.field("embedding"))
    rotated = _normalize_and_rotate(original, axes)
    suffix_norms = np.sqrt(np.cumsum(rotated[:, ::-1] ** 2, axis=1))[:, ::-1]
    columns = (offset + np.arange(len(tile)), original, rotated, suffix_norms)
    starts = range(0, len(tile), _BLOCK_VECTORS)
    return [
        _Block(*(column[start : start + _BLOCK_VECTORS] for column in columns))
        for start in starts
    ]


def _links(
    left: _Block, right: _Block, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of linked pairs, pruning a vector once none of its pairs can link."""
    rows = np.arange(len(left.places))
    columns = np.arange(len(right.places))
    prefix_dot = 0.0
    start = 0
    end = _PREFIX_DIMENSIONS
    while end < left.rotated.shape[1] and len(rows):
        prefix_dot += (
            left.rotated[rows, start:end] @ right.rotated[columns, start:end].T
        )
        bound = np.outer(left.suffix_norms[rows, end], right.suffix_norms[columns, end])
        is_candidate = np.add(bound, prefix_dot, out=bound) >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        prefix_dot = prefix_dot[np.ix_(row_mask, column_mask)]
        start = end
        end = 2 * end

    left_vectors = left.original[rows]
    right_vectors = right.original[columns]
    norms = np.outer(
        np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
    )
    linked_rows, linked_columns = np.nonzero(
        left_vectors @ right_vectors.T / norms >= threshold
    )
    return left.places[rows[linked_rows]], right.places[columns[linked_columns]]


def _compare_tiles(
    axes: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the linked nodes of each tile pair with their link count and local component root."""
    for batch in batches:
        for pair in zip(batch["members"], batch["others"]):
            tiles = [tile.values for tile in pair if tile.is_valid]
            left_blocks = _split_into_blocks(tiles[0], 0, axes.value)
            if len(tiles) == 1:
                block_pairs = combinations_with_replacement(left_blocks, 2)
            else:
                block_pairs = product(
                    left_blocks, _split_into_blocks(tiles[1], len(tiles[0]), axes.value)
                )
            nodes, copies = (
                np.concatenate([tile.field(name) for tile in tiles])
                for name in ("node", "copies")
            )
            roots = np.arange(len(nodes))
            n_links = np.zeros(len(nodes), np.int64)
            for blocks in block_pairs:
                left, right = _links(*blocks, threshold)
                left, right = left[left < right], right[left < right]
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
                union_components(roots, left, right)
            result = pa.record_batch(
                {"node": nodes, "other": nodes[roots], "n_links": n_links}
            )
            yield result.filter(n_links > 0)
