"""A common table format for tree models, with inference on Arrow batches.

A model is a table with one row per node, so it is stored as Parquet and can be queried. Nodes are
numbered from 0 within their tree, parents before children. A row goes left if its feature is at
most ``threshold`` or, for a categorical split, is in ``categories``. Leaves have ``left`` = -1.

Model size depends on tree count and depth rather than data volume, so models are shipped to tasks.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from peerlens.models.batches import make_batch_udf

MAX_NODES_TO_SWEEP = 127
# Decision paths up to this depth fit in one byte.
MAX_PACKED_DEPTH = 8
# Deeper paths take two bytes. Each level doubles the size of a tree's leaf value lookup table.
MAX_PATH_DEPTH = 10
_TREES_PER_BATCH = 32
_ROWS_PER_BATCH = 2**14
_MAX_PACKED_CODES = 256
# Maximum number of split bitmaps cached per row batch (up to 32 MB) for reuse across forests.
MAX_SHARED_TESTS = 2**14

NODE_SCHEMA = (
    "tree int, node int, value double, cover double, "
    "feature int, threshold double, categories array<int>, left int, right int"
)
_NODE_TYPES = (
    pa.float64(),
    pa.float64(),
    pa.int32(),
    pa.float64(),
    pa.list_(pa.int32()),
    pa.int32(),
    pa.int32(),
)


class Node(NamedTuple):
    """A tree node. ``value`` is the leaf output and ``cover`` is the node's training row count."""

    value: float
    cover: float
    feature: int = -1
    threshold: float = 0.0
    categories: Sequence[int] | None = None
    left: int = -1
    right: int = -1


def build_node_table(trees: Sequence[Sequence[Node]], first_tree: int = 0) -> pa.Table:
    """Convert trees to an Arrow table that matches ``NODE_SCHEMA``."""
    sizes = [len(tree) for tree in trees]
    tree_ids = np.repeat(
        np.arange(first_tree, first_tree + len(trees), dtype=np.int32), sizes
    )
    node_ids = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
    fields = zip(*(node for tree in trees for node in tree))
    columns = [pa.array(values, dtype) for values, dtype in zip(fields, _NODE_TYPES)]
    return pa.table(
        [tree_ids, node_ids, *columns], names=["tree", "node", *Node._fields]
    )


def serialize_nodes(nodes: pa.Table) -> bytes:
    """Serialize a node table to compressed Arrow IPC bytes, so a model fits in a single row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, nodes.schema, options=options) as writer:
        writer.write_table(nodes)
    return sink.getvalue().to_pybytes()


def deserialize_nodes(blob: bytes) -> pa.Table:
    return pa.ipc.open_stream(blob).read_all()


def with_constant(table: pa.Table, name: str, value: pa.Scalar | str) -> pa.Table:
    return table.append_column(name, pa.repeat(value, len(table)))


class Forest:
    """A tree ensemble stored as flat arrays. Inputs have shape ``(n_features, n_rows)``."""

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes.select(["tree", "node", *Node._fields]).sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        self.roots = np.flatnonzero(self.nodes["node"].to_numpy() == 0).tolist()
        self.value, self.cover, self.feature, self.threshold, self.left, self.right = (
            self.nodes[name].to_numpy() for name in Node._fields if name != "categories"
        )
        self.categories = self.nodes["categories"].to_numpy()

    def __reduce__(self) -> tuple:
        return Forest, (self.nodes,)

    def first(self, n_trees: int) -> "Forest":
        return Forest(self.nodes.filter(pc.field("tree") < n_trees))

    def goes_left(
        self, node: int, inputs: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        values = inputs[self.feature[node]][rows]
        codes = self.categories[node]
        return (
            values <= self.threshold[node] if codes is None else _is_in(values, codes)
        )

    def outputs(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's output for every row."""
        for root, end in zip(self.roots, [*self.roots[1:], len(self.value)]):
            is_small = 1 < end - root <= MAX_NODES_TO_SWEEP
            leaves = (
                self._sweep(root, end, inputs) if is_small else self._walk(root, inputs)
            )
            yield self.value[root:end].take(leaves)

    def total(self, inputs: np.ndarray) -> np.ndarray:
        """Sum the tree outputs for each row, in tree order."""
        total = np.zeros(inputs.shape[1])
        for rows, row_tests in RowTests.in_steps(inputs):
            total[rows] = self.total_by(row_tests)
        return total

    def total_by(self, row_tests: "RowTests") -> np.ndarray:
        """Sum the tree outputs for one row batch. ``row_tests`` can be shared across forests."""
        if self._paths.are_short:
            return self._paths.total(row_tests)
        return sum(self.outputs(row_tests.inputs))

    @cached_property
    def _paths(self) -> "_PackedPaths":
        return _PackedPaths(self)

    def _walk(self, root: int, inputs: np.ndarray) -> np.ndarray:
        """Find each row's leaf top-down, evaluating each split only on the rows that reach it."""
        leaves = np.empty(inputs.shape[1], np.intp)
        stack = [(0, np.arange(inputs.shape[1]))]
        while stack:
            node, rows = stack.pop()
            if self.left[root + node] < 0:
                leaves[rows] = node
            elif len(rows):
                left_mask = self.goes_left(root + node, inputs, rows)
                stack.append((self.left[root + node], rows.compress(left_mask)))
                stack.append((self.right[root + node], rows.compress(~left_mask)))
        return leaves

    def _sweep(self, root: int, end: int, inputs: np.ndarray) -> np.ndarray:
        """Find each row's leaf in a small tree, bottom-up.

        Comparing whole columns and selecting between bytes is many times cheaper per comparison
        than gathering rows, which offsets the cost of evaluating splits a row never reaches.
        """
        left_ids = self.left[root:end].tolist()
        right_ids = self.right[root:end].tolist()
        subtree_leaves: dict[int, np.ndarray] = {}
        for node in reversed(range(end - root)):
            if left_ids[node] >= 0:
                left = subtree_leaves.pop(left_ids[node], left_ids[node])
                right = subtree_leaves.pop(right_ids[node], right_ids[node])
                mask = self.goes_left(root + node, inputs).view(np.uint8)
                subtree_leaves[node] = right ^ (mask * (left ^ right))
        return subtree_leaves[0]


class RowTests:
    """Split evaluator for a row batch. Results are word-aligned bitmaps of the rows that go left.

    Forests trained on similar data share many thresholds, so threshold bitmaps are cached.
    Categorical bitmaps are built from subset lookup tables, one per group of eight codes.
    """

    def __init__(self, inputs: np.ndarray):
        self.inputs = inputs
        self._padded = np.pad(inputs, ((0, 0), (0, -inputs.shape[1] % 64)))
        self.n_words = self._padded.shape[1] // 64
        self._known: list[dict[float, bytes]] = [{} for _ in inputs]
        self._room = MAX_SHARED_TESTS
        self._subsets: dict[tuple[int, int], np.ndarray] = {}

    @classmethod
    def in_steps(cls, inputs: np.ndarray) -> Iterator[tuple[slice, "RowTests"]]:
        for start in range(0, inputs.shape[1], _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            yield rows, cls(inputs[:, rows])

    def at_most(self, feature: int, thresholds: Sequence[float]) -> list[bytes]:
        cache = self._known[feature]
        bitmaps = list(map(cache.get, thresholds))
        if cache_misses := [i for i, bits in enumerate(bitmaps) if bits is None]:
            uncached = [thresholds[i] for i in cache_misses]
            new_bitmaps = np.packbits(
                self._padded[feature] <= np.array(uncached)[:, None], axis=1
            )
            for i, bits in zip(cache_misses, new_bitmaps):
                bitmaps[i] = bits.tobytes()
            if len(uncached) <= self._room:
                self._room -= len(uncached)
                cache.update((thresholds[i], bitmaps[i]) for i in cache_misses)
        return bitmaps

    def among(
        self, feature: int, sets: Sequence[np.ndarray], packed: np.ndarray | None
    ) -> bytes:
        if packed is None:
            return b"".join(
                np.packbits(_is_in(self._padded[feature], codes)) for codes in sets
            )
        bitmaps = np.zeros((len(sets), self.n_words), np.uint64)
        for byte_idx, subsets in enumerate(packed):
            bitmaps |= self._by_subset(feature, 8 * byte_idx).take(subsets, axis=0)
        return bitmaps.tobytes()

    def _by_subset(self, feature: int, first_code: int) -> np.ndarray:
        if (feature, first_code) not in self._subsets:
            codes = self._padded[feature].astype(np.intp)
            table = self._subsets[feature, first_code] = np.zeros(
                (256, self.n_words), np.uint64
            )
            for bit in range(8):
                code_bitmap = np.packbits(codes == first_code + bit).view(np.uint64)
                np.bitwise_or(
                    table[: 2**bit], code_bitmap, out=table[2**bit : 2 ** (bit + 1)]
                )
        return self._subsets[feature, first_code]


class _PackedPaths:
    """Bit-parallel evaluator for batches of shallow trees, using one bit per row.

    Each distinct split test is evaluated once. The row bitmaps for a level are derived from the
    parent level with bitwise operations, and a row's right branches form the bits of its leaf index.
    """

    def __init__(self, forest: Forest):
        is_categorical = forest.nodes["categories"].is_valid().to_numpy()
        self._test_of = np.zeros(len(is_categorical), np.intp)
        self._thresholds, self._sets, n_tests = {}, {}, 0
        for feature in np.unique(forest.feature[(forest.left >= 0) & ~is_categorical]):
            idx = np.flatnonzero((forest.feature == feature) & ~is_categorical)
            distinct, inverse = np.unique(forest.threshold[idx], return_inverse=True)
            self._thresholds[feature], self._test_of[idx] = (
                distinct.tolist(),
                n_tests + inverse,
            )
            n_tests += len(distinct)
        for feature in np.unique(forest.feature[is_categorical]):
            idx = np.flatnonzero((forest.feature == feature) & is_categorical)
            self._sets[feature] = forest.categories[idx], _pack_category_sets(
                forest.categories[idx]
            )
            self._test_of[idx] = n_tests + np.arange(len(idx))
            n_tests += len(idx)
        self._steps = [
            self._plan(forest, roots)
            for roots in batched(forest.roots, _TREES_PER_BATCH)
        ]
        self.are_short = all(self._steps)

    def total(self, batch: RowTests) -> np.ndarray:
        bitmaps = self._passed(batch)
        total = np.zeros((8, 8 * batch.n_words))
        leaf_indices = np.empty(total.shape, np.intp)
        outputs = np.empty(total.shape)
        for levels, values in self._steps:
            n_bytes = 1 if len(levels) <= MAX_PACKED_DEPTH else 2
            path_bits = np.zeros((8 * n_bytes, len(values), batch.n_words), np.uint64)
            masks = np.full((len(values), batch.n_words), ~np.uint64(0))
            for level_bits, (splits, test_ids, trees, ends) in zip(path_bits, levels):
                parent_masks = masks
                masks = np.empty((2 * len(splits), batch.n_words), np.uint64)
                left = bitmaps.take(test_ids, 0, masks[: len(splits)], "clip")
                right = parent_masks.take(splits, 0, masks[len(splits) :], "clip")
                left &= right
                right ^= left
                goes_right = right[: len(trees)].copy()
                for start, end in pairwise(ends):
                    prefix = goes_right[: end - start]
                    prefix |= right[start:end]
                level_bits[trees] = goes_right
            paths = _transpose_bits(path_bits[:8])
            if n_bytes > 1:
                paths = paths + _transpose_bits(path_bits[8:]) * np.uint16(256)
            for leaf_values, tree_paths in zip(values, paths.swapaxes(0, 1)):
                leaf_indices[...] = tree_paths
                total += leaf_values.take(leaf_indices, None, outputs, "wrap")
        return total[::-1].T.ravel()[: batch.inputs.shape[1]]

    def _plan(
        self, forest: Forest, roots: Sequence[int]
    ) -> tuple[list, np.ndarray] | None:
        """Return the trees' splits by level and leaf values by path, or None if any is too deep.

        Each level lists every tree's first split, then every second split, and so on. Trees are
        sorted by descending split count, so each run aligns with a prefix of the first run.
        """
        nodes = roots = np.array(roots)
        trees = np.arange(len(roots))
        paths = np.zeros(len(roots), np.intp)
        levels = []
        values = np.zeros((len(roots), 2**MAX_PATH_DEPTH))
        for depth in range(MAX_PATH_DEPTH + 1):
            values[trees, paths] = forest.value[nodes]
            splits = np.flatnonzero(forest.left[nodes] >= 0)
            if not len(splits):
                return levels, values[:, : 2**depth].copy()
            splits, counts = splits[trees[splits].argsort()], np.bincount(trees[splits])
            ranks = np.arange(len(splits)) - (counts.cumsum() - counts)[trees[splits]]
            splits = splits[np.lexsort([-counts[trees[splits]], ranks])]
            nodes = nodes[splits]
            trees = trees[splits]
            paths = paths[splits]
            ends = np.bincount(ranks).cumsum().tolist()
            levels.append((splits, self._test_of[nodes], trees[: ends[0]], ends))
            nodes = (roots[trees] + [forest.left[nodes], forest.right[nodes]]).ravel()
            trees = np.concatenate([trees, trees])
            paths = np.concatenate([paths, paths + 2**depth])
        return None

    def _passed(self, batch: RowTests) -> np.ndarray:
        """Return a bitmap of the rows that go left for each split test."""
        bitmaps = []
        for feature, thresholds in self._thresholds.items():
            bitmaps += batch.at_most(feature, thresholds)
        bitmaps += (batch.among(feature, *sets) for feature, sets in self._sets.items())
        return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, batch.n_words)


def _transpose_bits(levels: np.ndarray) -> np.ndarray:
    """Transpose eight levels of row bitmaps in place, so that each byte holds one row's bits.

    Bit ``k`` of a byte of level ``d`` becomes bit ``d`` of the same byte of level ``k``.
    """
    for shift, mask in (1, 0x55), (2, 0x33), (4, 0x0F):
        low, high = levels.reshape(4 // shift, 2, -1).swapaxes(0, 1)
        delta = low >> shift
        delta ^= high
        delta &= mask * 0x0101010101010101
        high ^= delta
        delta <<= shift
        low ^= delta
    return levels.view(np.uint8)


def _pack_category_sets(sets: Sequence[np.ndarray]) -> np.ndarray | None:
    """Pack category sets into bitmasks, eight codes per byte. Return None if codes don't fit."""
    codes = np.concatenate(sets)
    if (n_codes := codes.max(initial=0) + 1) > _MAX_PACKED_CODES:
        return None
    is_member = np.zeros((n_codes, len(sets)), bool)
    is_member[codes, np.arange(len(sets)).repeat(list(map(len, sets)))] = True
    return np.packbits(is_member, axis=0, bitorder="little")


def _is_in(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    # Index 0 is reserved for unseen categories, and the last index for codes above the set's max.
    is_member = np.zeros(codes.max(initial=0) + 3, bool)
    is_member[codes + 1] = True
    return is_member.take(values.astype(np.intp) + 1, mode="clip")


def sum_tree_outputs(forest: Forest, features: Column) -> Column:
    """Return a column with the sum of all tree outputs."""
    return make_batch_udf(forest.total)(features)
