"""Fit tree models on large datasets.

MLlib caches several objects per row, with a value for every feature and every tree, and iterates
over them one at a time. Here rows are cached in binned blocks. Each tree level is a single job that
aggregates block statistics per tree, and no rows are collected to the driver. Training follows the
learner's algorithm and parameters, and the result converts to the corresponding MLlib model.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from math import ceil, exp, factorial, sqrt
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from creditloom.models import tree_nodes
from creditloom.models.tree_nodes import Block, Level, Paths, Rows, Splits, chunk_slices
from creditloom.sources import folders
from creditloom.sources.tables import create_small_df
from creditloom.workspace import cached, new_folder, scratch_scope

_MODEL_CLASSES = {
    DecisionTreeRegressor: DecisionTreeRegressionModel,
    RandomForestRegressor: RandomForestRegressionModel,
    GBTClassifier: GBTClassificationModel,
}

# Params that are implemented here or don't affect the model, apart from column name params.
_SUPPORTED_PARAMS = {
    "seed",
    "maxDepth",
    "numTrees",
    "maxIter",
    "cacheNodeIds",
    "checkpointInterval",
}

# Statistics for up to this many splits (120 KB per task) are aggregated without a second stage.
_SMALL_SPLIT_COUNT = 5000

# Maximum number of histograms (512 bytes per node and column) that a forest retains for a level.
_MAX_KEPT_TALLIES = 2**14

# Up to this many boosted trees, recomputing gradients at each level is cheaper than caching them.
_FEW_TREES = 10

# Maps 16 random bits to a row's bootstrap sample count, drawn from a Poisson with mean 1.
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class GrownTrees(NamedTuple):
    """A fitted decision tree, random forest or boosted model in its internal training format."""

    trees: Sequence[np.ndarray]
    weights: Sequence[float]
    splits: Splits
    is_boosted: bool

    def ways(self) -> list[tuple[Paths, np.ndarray]]:
        """Return each tree's decision paths and their weighted leaf predictions."""
        paths = [Paths(tree, self.splits) for tree in self.trees]
        return [
            (tree_paths, weight * tree_nodes.means(tree)[tree_paths.leaf])
            for tree_paths, tree, weight in zip(paths, self.trees, self.weights)
        ]

    def as_model(self, spark: SparkSession, learner: Estimator) -> Model:
        """Convert to the built-in MLlib model that corresponds to the learner."""
        return _to_mllib_model(spark, learner, self)


def weighted_sum(
    tree_paths: Iterable[tuple[Paths, np.ndarray]], rows: Rows
) -> np.ndarray:
    """Sum each row's weighted predictions in tree order."""
    total = np.zeros(rows.count)
    for paths, predictions in tree_paths:
        path_ids = paths.taken(rows)
        for chunk in chunk_slices(rows.count):
            total[chunk] += predictions.take(path_ids[chunk])
    return total


def _is_supported(learner: Estimator) -> bool:
    if type(learner) not in _MODEL_CLASSES:
        return False
    extra_names = {
        p.name for p in learner.params if learner.isSet(p)
    } - _SUPPORTED_PARAMS
    extras = {
        name: learner.getOrDefault(name)
        for name in extra_names
        if not name.endswith("Col")
    }
    is_forest = isinstance(learner, RandomForestRegressor)
    return extras == ({"featureSubsetStrategy": "sqrt"} if is_forest else {})


def tree_families(learners: Mapping[str, Estimator]) -> list[dict[str, Estimator]]:
    """Group learners supported by ``fit_family`` that differ only in tree count and depth."""
    families = defaultdict(dict)
    for name, learner in learners.items():
        if _is_supported(learner):
            # A boosted tree depends on the depth of earlier trees; a single tree isn't bagged.
            depth = (
                learner.getMaxDepth() if isinstance(learner, GBTClassifier) else None
            )
            families[type(learner), learner.getSeed(), depth, _size(learner) > 1][
                name
            ] = learner
    return list(families.values())


def _size(learner: Estimator) -> int:
    if isinstance(learner, GBTClassifier):
        return learner.getMaxIter()
    return learner.getNumTrees() if isinstance(learner, RandomForestRegressor) else 1


def _grow_trees(
    blocks: RDD,
    splits: Splits,
    count: int,
    max_depth: int,
    slots_per_node: int,
    seed: int,
) -> list[np.ndarray]:
    """Grow trees together, level by level. With multiple trees, each has its own bootstrap sample.

    The upper levels of a forest retain their histograms, so the next level can derive each larger
    sibling's histogram by subtraction.
    """
    column_count = int(splits.column.max(initial=0)) + 1
    hist_depths = [
        d
        for d in range(max_depth)
        if count > 1 and count * column_count * 2**d <= _MAX_KEPT_TALLIES
    ]

    def build_level(tree_id: int, tree: np.ndarray) -> Level:
        rng = np.random.default_rng([seed % 2**64, 0, tree_id, tree["depth"][-1]])
        return Level(tree, splits, slots_per_node, rng)

    def draw_bootstrap_weights(tree_id: int, block: Block) -> np.ndarray:
        rng = np.random.default_rng([seed % 2**64, 1, tree_id, block.number])
        bits = rng.bit_generator.random_raw(ceil(len(block.targets) / 4)).view(
            np.uint16
        )
        return _POISSON_LOOKUP.take(bits[: len(block.targets)])

    def compute_stats(
        active_trees: dict, depth: int, block: Block
    ) -> Iterator[tuple[int, np.ndarray]]:
        rows = Rows(splits, block.codes, block.targets)
        for tree_id, tree in active_trees.items():
            weights = draw_bootstrap_weights(tree_id, block) if count > 1 else None
            if depth in hist_depths:
                yield tree_id, build_level(tree_id, tree).smaller_tallies(rows, weights)
            else:
                yield tree_id, build_level(tree_id, tree).sums(
                    rows, weights, depth >= max_depth - 1
                )

    def split_nodes(
        active_trees: dict, depth: int, parent_hists: dict, item: tuple[int, np.ndarray]
    ) -> tuple:
        tree_id, stats = item
        level = build_level(tree_id, active_trees[tree_id])
        hists = None
        if depth in hist_depths:
            hists = level.all_tallies(stats, parent_hists.get(tree_id))
            stats = level.offered_sums(hists)
        return tree_id, level.grown(stats), hists if depth + 1 in hist_depths else None

    trees, parent_hists = dict.fromkeys(range(count), tree_nodes.leaves(1, 0)), {}
    task_count = min(count, blocks.getNumPartitions())
    for depth in range(max(max_depth, 1)):
        active_trees = {
            i: tree for i, tree in trees.items() if tree["depth"][-1] == depth
        }
        if not active_trees:
            break
        stats_rdd = blocks.flatMap(partial(compute_stats, active_trees, depth))
        if count == 1 and len(splits.slot) * 2**depth <= _SMALL_SPLIT_COUNT:
            trees[0] = build_level(0, trees[0]).grown(stats_rdd.values().reduce(add))
        else:
            updates = stats_rdd.reduceByKey(add, task_count).map(
                partial(split_nodes, active_trees, depth, parent_hists)
            )
            tree_ids, new_trees, hists = zip(*updates.collect())
            trees, parent_hists = trees | dict(zip(tree_ids, new_trees)), dict(
                zip(tree_ids, hists)
            )
    return [tree_nodes.prune_to_depth(tree, max_depth) for tree in trees.values()]


def _with_gradients(earlier: GrownTrees, block: Block) -> Block:
    """Set boosting targets: -1/+1 labels for the first tree, then negative log loss gradients."""
    if not earlier.trees:
        return block._replace(targets=2.0 * block.targets - 1)
    margins = weighted_sum(earlier.ways(), Rows(earlier.splits, block.codes))
    gradients = np.empty(len(margins))
    for chunk in chunk_slices(len(margins)):
        signs = 2.0 * block.targets[chunk] - 1
        gradients[chunk] = 4 * signs / (1 + np.exp(2 * signs * margins[chunk]))
    return block._replace(targets=gradients)


def _fit_boosted_trees(
    blocks: RDD, splits: Splits, weights: Sequence[float], max_depth: int
) -> list[np.ndarray]:
    trees = []
    for _ in weights:
        ensemble = GrownTrees(tuple(trees), weights, splits, is_boosted=True)
        gradient_blocks = blocks.map(partial(_with_gradients, ensemble))
        with cached(gradient_blocks) if len(trees) > _FEW_TREES else nullcontext():
            trees += _grow_trees(
                gradient_blocks, splits, 1, max_depth, splits.slot_count, seed=0
            )
    return trees


def _to_mllib_nodes(tree: np.ndarray, splits: Splits) -> pa.StructArray:
    """Convert a tree's nodes to MLlib's persisted node schema."""
    is_internal = tree["split"] >= 0
    stats = tree["sums"]
    split = {
        "featureIndex": np.append(splits.slot, -1)[tree["split"]].astype(np.int32),
        "leftCategoriesOrThreshold": pa.ListArray.from_arrays(
            np.append(0, is_internal.cumsum()),
            splits.threshold[tree["split"][is_internal]],
        ),
        "numCategories": np.full(len(tree), -1, np.int32),
    }
    node = {
        "id": np.arange(len(tree), dtype=np.int32),
        "prediction": tree_nodes.means(tree),
        "impurity": tree_nodes.variances(tree),
        "impurityStats": pa.ListArray.from_arrays(
            np.arange(len(tree) + 1) * 3, stats.ravel()
        ),
        "rawCount": stats[:, 0].astype(np.int64),
        "gain": tree["gain"].copy(),
        "leftChild": tree["left"].copy(),
        "rightChild": tree["left"] + is_internal,
        "split": pa.record_batch(split).to_struct_array(),
    }
    return pa.record_batch(node).to_struct_array()


def _build_metadata_json(
    spark: SparkSession, kind: type, uid: str, **fields: object
) -> str:
    header = {
        "class": f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": {},
        "defaultParamMap": {},
    }
    return json.dumps(header | fields)


def save_metadata(
    spark: SparkSession, location: str, kind: type, learner: Estimator, **fields: object
) -> None:
    """Write MLlib metadata for the model class ``kind``, using the learner's params."""
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    metadata = [
        (_build_metadata_json(spark, kind, learner.uid, paramMap=params, **fields),)
    ]
    create_small_df(spark, metadata, "value string").write.text(
        folders.join(location, "metadata")
    )


def _to_mllib_model(
    spark: SparkSession, learner: Estimator, grown: GrownTrees
) -> Model:
    """Convert to an MLlib model via save and load, the only way to supply fitted trees."""
    model_class, (trees, weights, splits, _) = _MODEL_CLASSES[type(learner)], grown
    sizes = {"numFeatures": splits.slot_count, "numTrees": len(trees)}
    tree_ids = np.arange(len(trees), dtype=np.int32).repeat(
        [len(tree) for tree in trees]
    )
    node_data = pa.concat_arrays([_to_mllib_nodes(tree, splits) for tree in trees])
    nodes_df = spark.createDataFrame(
        pa.table({"treeID": tree_ids, "nodeData": node_data})
    )
    with scratch_scope(spark):
        location = new_folder(spark, "trees")
        save_metadata(spark, location, model_class, learner, **sizes)
        if model_class is DecisionTreeRegressionModel:
            nodes_df = nodes_df.select("nodeData.*")
        else:
            tree_metadata = _build_metadata_json(
                spark, DecisionTreeRegressionModel, learner.uid
            )
            rows = [(i, tree_metadata, weights[i]) for i in range(len(trees))]
            trees_df = create_small_df(
                spark, rows, "treeID int, metadata string, weights double"
            )
            trees_df.coalesce(1).write.parquet(folders.join(location, "treesMetadata"))
        nodes_df.write.parquet(folders.join(location, "data"))
        return model_class.load(location)


def fit_family(
    blocks: RDD, splits: Splits, family: Mapping[str, Estimator]
) -> dict[str, GrownTrees]:
    """Fit every learner in one group returned by ``tree_families``.

    Random sampling doesn't depend on the final tree count or depth. A smaller model therefore
    equals the first trees of a larger one pruned to its depth, so shared trees are grown only once.
    """
    first, *_ = learners = family.values()
    tree_count = max(map(_size, learners))
    max_depth = max(est.getMaxDepth() for est in learners)
    if isinstance(first, GBTClassifier):
        weights = [1.0] + [first.getStepSize()] * (tree_count - 1)
        trees = _fit_boosted_trees(blocks, splits, weights, max_depth)
    else:
        weights, slot_count = [1.0] * tree_count, splits.slot_count
        slots_per_node = (
            ceil(sqrt(slot_count))
            if isinstance(first, RandomForestRegressor)
            else slot_count
        )
        trees = _grow_trees(
            blocks, splits, tree_count, max_depth, slots_per_node, first.getSeed()
        )

    def extract_model(learner: Estimator) -> GrownTrees:
        pruned = [
            tree_nodes.prune_to_depth(tree, learner.getMaxDepth())
            for tree in trees[: _size(learner)]
        ]
        return GrownTrees(pruned, weights, splits, isinstance(learner, GBTClassifier))

    return {name: extract_model(learner) for name, learner in family.items()}
