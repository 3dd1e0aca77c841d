"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Spark samples rows for each tree and builds the trees in parallel, one bounded-size group per tree.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.models.trees import (
    NODE_SCHEMA,
    Forest,
    Node,
    sum_tree_outputs,
    build_node_table,
    with_constant,
)
from peerlens.operators.sampling import draw_repeated_samples
from peerlens.operators.scaling import as_array
from peerlens.schema import KEY, SEED
from peerlens.sources import files
from peerlens.sources.tables import read_table, write_table

N_TREES = 200
SAMPLE_SIZE = 512


@dataclass(frozen=True)
class IsolationForests:
    """One isolation forest per entry in ``views``, which maps score names to feature columns."""

    views: Mapping[str, Sequence[str]]
    nodes: pa.Table
    usual_total: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        views: Mapping[str, Sequence[str]],
        n_trees: int = N_TREES,
        sample_size: int = SAMPLE_SIZE,
        seed: int = SEED,
    ) -> "IsolationForests":
        """Fit one forest per view. Samples are shared, so extra views need no additional scans."""
        n_rows = rows.count()

        def build_trees(sample: pa.Table) -> pa.Table:
            tree_no = sample["tree"][0].as_py()
            sample = sample.sort_by(KEY)
            node_tables = []
            for view in views:
                points = (
                    pc.list_flatten(sample[view]).to_numpy().reshape(len(sample), -1)
                )
                tree = _build_isolation_tree(
                    points, np.random.default_rng([seed, tree_no])
                )
                node_tables.append(
                    with_constant(build_node_table([tree], tree_no), "view", view)
                )
            return pa.concat_tables(node_tables)

        vectors_df = rows.select(
            KEY, *(as_array(columns).alias(view) for view, columns in views.items())
        )
        samples_df = draw_repeated_samples(
            vectors_df, n_rows, n_trees, sample_size, seed, "tree"
        )
        nodes = (
            samples_df.groupBy("tree")
            .applyInArrow(build_trees, f"{NODE_SCHEMA}, view string")
            .toArrow()
        )
        return cls(
            views,
            nodes,
            n_trees * max(average_path_length(min(sample_size, n_rows)), 1.0),
        )

    def scores(self) -> dict[str, Column]:
        """Return each view's anomaly score in (0, 1]. Higher is more anomalous."""
        scores = {}
        for view, columns in self.views.items():
            forest = Forest(self.nodes.filter(pc.field("view") == view))
            scores[view] = F.pow(
                2.0, sum_tree_outputs(forest, as_array(columns)) / -self.usual_total
            )
        return scores

    def save(self, spark: SparkSession, path: str) -> None:
        nodes_df = spark.createDataFrame(self.nodes, f"{NODE_SCHEMA}, view string")
        write_table(nodes_df, f"{path}/trees")
        settings = {"views": dict(self.views), "usual_total": self.usual_total}
        files.write_json(spark, f"{path}/model.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForests":
        nodes = read_table(spark, f"{path}/trees", "isolation forests").toArrow()
        settings = files.require_json(spark, f"{path}/model.json", "isolation forests")
        return cls(nodes=nodes, **settings)


def with_isolation_scores(
    rows: DataFrame,
    views: Mapping[str, Sequence[str]],
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Fit isolation forests on ``rows`` and add their anomaly scores to the same rows."""
    return rows.withColumns(
        IsolationForests.fit(rows, views, n_trees, sample_size, seed).scores()
    )


def average_path_length(n_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _build_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> list[Node]:
    """Build an isolation tree whose leaves store path lengths."""
    max_depth = math.ceil(math.log2(len(sample)))
    nodes: list[Node] = []

    def build_subtree(points: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(Node(depth + average_path_length(len(points)), len(points)))
        if depth < max_depth and len(points) > 1:
            low, high = points.min(axis=0), points.max(axis=0)
            if len(splittable_features := np.flatnonzero(low < high)):
                feature = splittable_features[
                    int(rng.random() * len(splittable_features))
                ]
                threshold = low[feature] + rng.random() * (high[feature] - low[feature])
                left_mask = points[:, feature] <= threshold
                children = build_subtree(points[left_mask], depth + 1), build_subtree(
                    points[~left_mask], depth + 1
                )
                nodes[node_id] = Node(
                    0.0, len(points), feature, threshold, None, *children
                )
        return node_id

    build_subtree(sample, 0)
    return nodes
