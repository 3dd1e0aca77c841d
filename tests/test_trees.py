"""Compare batched forest evaluation to per-tree evaluation."""

import numpy as np
import pytest

from peerlens.models.trees import (
    MAX_PACKED_DEPTH,
    MAX_PATH_DEPTH,
    Forest,
    Node,
    build_node_table,
)

N_CODES = {2: 6, 3: 400}


def random_tree(rng, max_depth):
    nodes, depths = [], [0]
    for depth in depths:
        if depth == max_depth or rng.random() < 0.3:
            nodes.append(Node(rng.normal(), 1))
            continue
        feature = int(rng.integers(4))
        threshold = rng.integers(-4, 5) / 4
        left_child = len(depths)
        sampled_codes = np.flatnonzero(
            rng.random(N_CODES.get(feature, 0)) < 0.4
        ).tolist()
        codes = sampled_codes if feature in N_CODES else None
        nodes.append(
            Node(0.0, 1, feature, threshold, codes, left_child, left_child + 1)
        )
        depths += [depth + 1] * 2
    return nodes


@pytest.mark.parametrize("depth", [0, 3, MAX_PACKED_DEPTH, MAX_PACKED_DEPTH + 1])
@pytest.mark.parametrize("n_rows", [0, 1, 17_001])
def test_shallow_trees_are_summed_without_per_node_evaluation(
    monkeypatch, depth, n_rows
):
    rng = np.random.default_rng(0)
    forest = Forest(build_node_table([random_tree(rng, depth) for _ in range(40)]))
    numeric_features = rng.choice(
        [np.nan, -np.inf, np.inf, *np.arange(-9, 9) / 8], (2, n_rows)
    )
    inputs = np.vstack(
        [numeric_features, *(rng.integers(-1, n + 2, n_rows) for n in N_CODES.values())]
    )
    expected = sum(forest.outputs(inputs))
    if depth <= MAX_PACKED_DEPTH:
        monkeypatch.delattr(Forest, "goes_left")
    assert np.array_equal(forest.total(inputs), expected)


@pytest.mark.parametrize("depth", [9, MAX_PATH_DEPTH, MAX_PATH_DEPTH + 1])
def test_trees_at_isolation_forest_depth_are_summed_without_per_node_evaluation(
    monkeypatch, depth
):
    rng, skewed_tree = np.random.default_rng(1), []
    for level in range(depth):
        skewed_tree += [
            Node(0.0, 1, 0, level / 8, None, 2 * level + 1, 2 * level + 2),
            Node(level, 1),
        ]
    trees = [random_tree(rng, depth) for _ in range(40)]
    forest = Forest(build_node_table([*trees, [*skewed_tree, Node(depth, 1)]]))
    codes = (rng.integers(-1, n + 2, 3000) for n in N_CODES.values())
    inputs = np.vstack([rng.normal(size=(2, 3000)), *codes])
    expected = sum(forest.outputs(inputs))
    if depth <= MAX_PATH_DEPTH:
        monkeypatch.delattr(Forest, "goes_left")
    assert np.array_equal(forest.total(inputs), expected)
