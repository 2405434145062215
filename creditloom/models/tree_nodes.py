"""Level-wise decision tree training: per-block split statistics and best-split selection."""

from functools import cached_property, partial
from math import prod
from typing import NamedTuple

import numpy as np

_CODE_BITS = 5
BINS = 2**_CODE_BITS

# Batch size in rows that keeps the working arrays in the CPU cache.
_ROWS_PER_BATCH = 16_384

# Batch size in bytes that keeps the bitmaps of all nodes in the CPU cache.
_BYTES_PER_BATCH = 2**20

# Up to this depth, a row bitmap per node is cheaper than looking up each row's node.
_BITWISE_DEPTH = 8

# Limits on bundling columns into a joint histogram: bin code combinations per bundle, and
# histogram cells across all nodes.
_MAX_COMBINATIONS = 1024
_MAX_CELLS = 2**17

# Variances below this are floating-point noise.
_EPSILON = 1e-15


class Block(NamedTuple):
    """One partition of training data: an array of bin codes per column, and the targets."""

    number: int
    codes: np.ndarray
    targets: np.ndarray


class Splits(NamedTuple):
    """All possible splits, ordered by slot. Bin codes in ``[first, last]`` go to the right child."""

    slot_count: int
    slot: np.ndarray
    column: np.ndarray
    first: np.ndarray
    last: np.ndarray
    threshold: np.ndarray


# ``sums`` holds the row count, sum of targets and sum of squared targets. The right child is at
# index ``left + 1``. Leaves have -1 for both ``split`` and ``left``.
NODE_DTYPE = np.dtype(
    [
        ("depth", "i4"),
        ("split", "i4"),
        ("left", "i4"),
        ("gain", "f8"),
        ("sums", "f8", 3),
    ]
)


def leaves(count: int, depth: int) -> np.ndarray:
    """Create empty leaf nodes. A tree is an array of nodes in level order."""
    return np.array([(depth, -1, -1, -1.0, (0, 0, 0))], NODE_DTYPE).repeat(count)


def means(tree: np.ndarray) -> np.ndarray:
    """Return each node's prediction (mean target)."""
    return tree["sums"][:, 1] / tree["sums"][:, 0].clip(1)


def variances(tree: np.ndarray) -> np.ndarray:
    """Return each node's impurity (target variance)."""
    return (tree["sums"][:, 2] / tree["sums"][:, 0].clip(1) - means(tree) ** 2).clip(0)


def prune_to_depth(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return a copy of the tree truncated at ``depth``."""
    pruned = tree[tree["depth"] <= depth]
    for field in ("split", "left", "gain"):
        pruned[field][pruned["depth"] == depth] = -1
    return pruned


def chunk_slices(count: int, chunk_size: int = _ROWS_PER_BATCH) -> list[slice]:
    """Split ``range(count)`` into consecutive slices of at most ``chunk_size`` elements."""
    return [slice(i, min(i + chunk_size, count)) for i in range(0, count, chunk_size)]


def _is_in(array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a membership mask. Direct comparison is faster than a lookup for few ``values``."""
    mask = np.zeros(len(array), bool)
    for value in values.tolist():
        mask |= array == value
    return mask


def _group_columns(bin_counts: list[int], limit: int) -> list[list[int]]:
    """Greedily pack columns into few groups whose bin counts multiply to at most ``limit``."""

    def count_combinations(group: list[int]) -> int:
        return prod(bin_counts[column] for column in group)

    sorted_columns = sorted(
        range(len(bin_counts)), key=lambda column: -bin_counts[column]
    )
    for num_groups in range(
        max(int(np.log2(bin_counts).sum() / np.log2(limit)), 1), len(bin_counts)
    ):
        groups = [[column] for column in sorted_columns[:num_groups]]
        for column in sorted_columns[num_groups:]:
            min(groups, key=count_combinations).append(column)
        if max(map(count_combinations, groups)) <= limit:
            return groups
    return [[column] for column in sorted_columns]


class FeatureBundle(NamedTuple):
    """Several columns combined into one joint bin code.

    ``columns`` holds a one-hot matrix per column that maps joint codes to that column's bin codes.
    """

    classes: int
    combinations: int
    codes: np.ndarray
    columns: dict[int, np.ndarray]

    def tally(
        self, path_ids: np.ndarray, num_paths: int, weights: np.ndarray
    ) -> np.ndarray:
        """Sum row weights by decision path, class and bin code combination."""
        cells_per_path = self.classes * self.combinations
        totals = np.zeros(num_paths * cells_per_path, weights.dtype)
        offsets = (
            path_ids.astype(np.min_scalar_type(len(totals)), copy=False)
            * cells_per_path
        )
        for batch in chunk_slices(len(path_ids), _ROWS_PER_BATCH):
            np.add.at(
                totals,
                (offsets[batch] + self.codes[batch]).astype(np.intp),
                weights[batch],
            )
        return totals.reshape(num_paths, self.classes, self.combinations)


class Rows:
    """Binned rows, with derived arrays that are computed lazily and shared across trees."""

    def __init__(
        self, splits: Splits, codes: np.ndarray, targets: np.ndarray | None = None
    ):
        self.splits = splits
        self.codes = codes
        self.targets = targets
        self.count = codes.shape[1]
        self.is_binary = targets is not None and targets.dtype == np.uint8
        # The last bitmap is an all-zero sentinel for leaves (split -1), where no row goes right.
        self._sides = np.zeros((len(splits.slot) + 1, (self.count + 7) // 8), np.uint8)
        self._known = {-1}
        self._bundles = {}

    @cached_property
    def powers(self) -> tuple[np.ndarray, np.ndarray]:
        """``1 + target * 1j``, so one addition accumulates both count and sum, and ``target**2``."""
        count_and_target = np.ones(self.count, np.complex128)
        count_and_target.imag = self.targets
        return count_and_target, self.targets**2

    def sides(self, split_ids: set[int]) -> np.ndarray:
        """Return per-split bitmaps of the rows that go right, populating those in ``split_ids``."""
        for split in split_ids - self._known:
            column_codes = self.codes[self.splits.column[split]]
            first = int(self.splits.first[split])
            last = int(self.splits.last[split])
            self._sides[split] = np.packbits(
                (first <= column_codes) & (column_codes <= last)
            )
        self._known |= split_ids
        return self._sides

    def bundles(self, depth: int) -> list[FeatureBundle]:
        """Bundle all columns for a tree level. Binary targets are encoded in each bundle's code."""
        limit = max(min(_MAX_CELLS >> depth, _MAX_COMBINATIONS), BINS)
        if limit not in self._bundles:
            bin_counts = (self.codes.max(axis=1) + 1).tolist()
            groups = _group_columns(bin_counts, limit)
            self._bundles[limit] = [
                self._bundle({i: bin_counts[i] for i in g}) for g in groups
            ]
        return self._bundles[limit]

    def _bundle(self, bin_counts: dict[int, int]) -> FeatureBundle:
        codes = np.full(self.count, self.targets if self.is_binary else 0, np.uint16)
        for column, num_bins in bin_counts.items():
            codes *= num_bins
            codes += self.codes[column]
        joint_codes = np.arange(prod(bin_counts.values()))
        columns = {}
        for column, num_bins in reversed(bin_counts.items()):
            joint_codes, column_codes = divmod(joint_codes, num_bins)
            columns[column] = np.eye(num_bins)[column_codes]
        return FeatureBundle(
            2 if self.is_binary else 1, len(joint_codes), codes, columns
        )


class Paths:
    """The root-to-leaf paths of a tree. ``leaf`` maps each path ID to the node where it ends."""

    def __init__(self, tree: np.ndarray, splits: Splits):
        is_internal = tree["split"] >= 0
        left = np.where(is_internal, tree["left"], np.arange(len(tree)))
        self._top, nodes = [], np.zeros(1, np.intp)
        for _ in range(min(tree["depth"][-1], _BITWISE_DEPTH)):
            self._top.append(tree["split"][nodes])
            nodes = np.concatenate([left[nodes], left[nodes] + is_internal[nodes]])
        self._top_splits = {split for level in self._top for split in level.tolist()}
        self._lower_levels = tree["depth"][-1] - len(self._top)
        self.leaf = self._below_top = nodes
        if self._lower_levels:
            split = tree["split"][is_internal, None]
            code = np.arange(BINS)
            self._onward = left.repeat(BINS).reshape(-1, BINS)
            self._onward[is_internal] += (splits.first[split] <= code) & (
                code <= splits.last[split]
            )
            self._column = splits.column[tree["split"]]
            self.leaf = np.arange(len(tree))

    def taken(self, rows: Rows) -> np.ndarray:
        """Return each row's path ID."""
        path_ids = self._through_top(rows)
        if not self._lower_levels:
            return path_ids
        leaf_ids = np.empty(rows.count, np.uint32)
        column_offsets = self._column * rows.count
        for batch in chunk_slices(rows.count, _ROWS_PER_BATCH):
            node = self._below_top.take(path_ids[batch])
            row = np.arange(batch.start, batch.stop)
            for _ in range(self._lower_levels):
                code = rows.codes.take(column_offsets.take(node) + row)
                node = self._onward.take((node << _CODE_BITS) + code)
            leaf_ids[batch] = node
        return leaf_ids

    def _through_top(self, rows: Rows) -> np.ndarray:
        """Return path IDs for the top levels. Bit n is set if the row goes right at depth n."""
        split_masks = rows.sides(self._top_splits)
        level_masks = np.empty((len(self._top), split_masks.shape[1]), np.uint8)
        for batch in chunk_slices(
            split_masks.shape[1], _BYTES_PER_BATCH // len(self._below_top)
        ):
            node_masks = np.empty(
                (len(self._below_top), batch.stop - batch.start), np.uint8
            )
            node_masks[0] = 0xFF
            for level_mask, level in zip(level_masks, self._top):
                left = node_masks[: len(level)]
                right = node_masks[len(level) : 2 * len(level)]
                left ^= np.bitwise_and(left, split_masks[level, batch], out=right)
                np.bitwise_or.reduce(right, out=level_mask[batch])
        path_ids = np.zeros(rows.count, np.uint8)
        for level_mask in level_masks[::-1]:
            path_ids += path_ids
            path_ids += np.unpackbits(level_mask, count=rows.count)
        return path_ids


class Level:
    """The candidate splits for the nodes in a tree's deepest level.

    Each node considers the splits of ``slots_per_node`` randomly sampled feature slots. The sample
    depends only on ``rng``, so all tasks get the same candidates.
    """

    def __init__(
        self,
        tree: np.ndarray,
        splits: Splits,
        slots_per_node: int,
        rng: np.random.Generator,
    ):
        self.tree, self.splits = tree, splits
        self.first_node = np.searchsorted(tree["depth"], tree["depth"][-1])
        self.nodes = len(tree) - self.first_node
        shuffled = rng.random((self.nodes, splits.slot_count)).argsort()
        slots = np.sort(shuffled[:, :slots_per_node]).ravel()
        starts = np.searchsorted(splits.slot, slots)
        sizes = np.searchsorted(splits.slot, slots, "right") - starts
        self.offered = np.arange(sizes.sum()) + np.repeat(
            starts - sizes.cumsum() + sizes, sizes
        )
        self.node = np.arange(len(slots)).repeat(sizes) // slots_per_node

    def sums(
        self, rows: Rows, bag_counts: np.ndarray | None, is_last: bool = True
    ) -> np.ndarray:
        """Return count, sum and sum of squares per node, then per candidate split's right child.

        ``bag_counts`` is the number of times each row was sampled, and requires binary targets.
        Sums of squares don't affect split selection, so those of the children are deferred to the
        next level unless ``is_last`` is set.
        """
        paths = Paths(self.tree, self.splits)
        frontier_paths = paths.leaf.argsort()[-self.nodes :]
        return self.offered_sums(
            self._tallies(rows, paths, frontier_paths, bag_counts, is_last)
        )

    def offered_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Compute the same statistics as ``sums`` from the histograms of all nodes in the level."""
        cumulative = histograms.cumsum(axis=3)
        column = self.splits.column[self.offered]
        through_last = cumulative[column, :, self.node, self.splits.last[self.offered]]
        before_first = cumulative[
            column, :, self.node, self.splits.first[self.offered] - 1
        ]
        sums = np.vstack([cumulative[0, :, :, -1].T, through_last - before_first])
        return sums @ [[1, 0, 0], [1, 1, 1]] if sums.shape[1] == 2 else sums

    @cached_property
    def _smaller(self) -> np.ndarray:
        """Index of the node with fewer rows in each sibling pair, or of the root at depth 0."""
        sizes = self.tree["sums"][self.first_node :, 0].reshape(-1, min(self.nodes, 2))
        return 2 * np.arange(len(sizes)) + sizes.argmin(axis=1)

    def smaller_tallies(self, rows: Rows, bag_counts: np.ndarray) -> np.ndarray:
        """Build histograms for the smaller node of each sibling pair. Targets must be 0 or 1."""
        paths = Paths(self.tree, self.splits)
        selected_paths = paths.leaf.argsort()[-self.nodes :][self._smaller]
        return self._tallies(rows, paths, selected_paths, bag_counts, is_last=False)

    def all_tallies(
        self, smaller_hists: np.ndarray, parent_hists: np.ndarray | None
    ) -> np.ndarray:
        """Return all node histograms, deriving each larger sibling's as parent minus smaller."""
        if not self.first_node:
            return smaller_hists
        prev_level = self.tree[self.tree["depth"] == self.tree["depth"][-1] - 1]
        histograms = (
            parent_hists[:, :, prev_level["split"] >= 0] - smaller_hists
        ).repeat(2, axis=2)
        histograms[:, :, self._smaller] = smaller_hists
        return histograms

    def _tallies(
        self,
        rows: Rows,
        paths: Paths,
        selected_paths: np.ndarray,
        bag_counts: np.ndarray | None,
        is_last: bool,
    ) -> np.ndarray:
        """Build histograms indexed by column, statistic, selected path and bin code.

        For binary targets, the statistics are the two class counts.
        """
        path_ids, bundles = paths.taken(rows), rows.bundles(int(self.tree["depth"][-1]))
        if len(selected_paths) < self.nodes:
            row_indices = np.flatnonzero(
                _is_in(path_ids, selected_paths) & (bag_counts > 0)
            )
            path_ids = path_ids.take(row_indices)
            bag_counts = bag_counts.take(row_indices)
            bundles = [
                bundle._replace(codes=bundle.codes.take(row_indices))
                for bundle in bundles
            ]
        if rows.is_binary:
            weights = (
                np.ones(rows.count, np.int32)
                if bag_counts is None
                else bag_counts.astype(np.int32)
            )
        histograms = np.zeros(
            (len(rows.codes), 2 if rows.is_binary else 3, len(selected_paths), BINS)
        )
        for bundle in bundles:
            aggregate = partial(bundle.tally, path_ids, len(paths.leaf))
            if rows.is_binary:
                sums = (
                    aggregate(weights)[selected_paths]
                    .swapaxes(0, 1)
                    .astype(np.float64, order="C")
                )
            else:
                count_and_sum = aggregate(rows.powers[0])[selected_paths, 0]
                sums = np.array(
                    [
                        count_and_sum.real,
                        count_and_sum.imag,
                        np.zeros(count_and_sum.shape),
                    ]
                )
                if is_last or 0 in bundle.columns:
                    sums[2] = aggregate(rows.powers[1])[selected_paths, 0]
            for column, projection in bundle.columns.items():
                histograms[column, :, :, : projection.shape[1]] = sums @ projection
        return histograms

    def grown(self, sums: np.ndarray) -> np.ndarray:
        """Return the tree grown one level, using each node's best variance-reducing split, if any."""
        tree = self.tree.copy()
        totals = sums[: self.nodes]
        right = sums[self.nodes :]
        frontier = tree[self.first_node :]
        left = totals[self.node] - right
        frontier["sums"] = totals
        mean_diff = left[:, 1] / left[:, 0].clip(1) - right[:, 1] / right[:, 0].clip(1)
        gain = (
            mean_diff**2
            * (left[:, 0] * right[:, 0])
            / totals[self.node, 0].clip(1) ** 2
        )
        ranked = np.lexsort((-gain, self.node))
        best = ranked[np.unique(self.node[ranked], return_index=True)[1]]
        best = best[gain[best] > _EPSILON]

        parents = self.node[best]
        frontier["split"][parents], frontier["gain"][parents] = (
            self.offered[best],
            gain[best],
        )
        frontier["left"][parents] = len(tree) + 2 * np.arange(len(best))
        children = leaves(2 * len(best), tree["depth"][-1] + 1)
        children["sums"][::2], children["sums"][1::2] = left[best], right[best]
        return np.concatenate([tree, children])
