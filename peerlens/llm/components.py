"""Connected components of an edge list, computed by iterative graph contraction.

Every intermediate table is checkpointed, so both sides of each join are plain shuffles and Spark
can split the skewed partitions of high-degree nodes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from peerlens.runtime import RollingCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable via ``a``-``b`` edges.

    The smallest node of a component has no row. Each iteration attaches every node to its smallest
    neighbour and contracts the resulting trees, so the number of iterations is logarithmic.
    """
    forests, checkpoint = [], RollingCheckpoint()
    while True:
        canonical_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges = checkpoint.store(canonical_edges.filter("a < b").distinct())
        if edges.isEmpty():
            break
        parents = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("component")
        )
        forests.append(flatten(parents))
        edges = relabel(relabel(edges, forests[-1], "a"), forests[-1], "b")
    if len(forests) > 1:
        return flatten(reduce(DataFrame.union, forests))
    return forests[0] if forests else edges.toDF("node", "component")


def relabel(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    labelled = df.join(labels, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return labelled.select(*df.columns)


def flatten(parents: DataFrame) -> DataFrame:
    """Map each ``node`` of a forest to its root by pointer jumping, halving the depth per join."""
    checkpoint = RollingCheckpoint()
    parents = checkpoint.store(parents)
    while True:
        previous = parents.withColumn("parent", col("component"))
        updated = checkpoint.store(relabel(previous, parents, "component"))
        parents = updated.drop("parent")
        if updated.filter("component != parent").isEmpty():
            return parents
