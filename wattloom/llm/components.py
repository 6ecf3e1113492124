"""Connected components: a local version that reduces a task's edges, and a distributed one for the final result."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from wattloom.llm.frames import StageFn, skew_safe_join


def find_min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest ID in each ID's connected component. ``left`` and ``right`` are edges as indices into ``ids``.

    This lets a task emit one edge per ID instead of every edge it found.
    """
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return unique_ids[root[node_indices]]


def connected_components(edges: DataFrame, stage: StageFn) -> DataFrame:
    """Return ``(node, parent)`` for every non-root node, where ``parent`` is the smallest ID in its component.

    ``edges`` has two ID columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph
    is a star forest, which takes a logarithmic number of iterations. Neighbours are reduced to their minimum before
    any shuffle, and are never collected into a list.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    while True:
        edges = stage(edges.where("node != parent").distinct()).rows
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparents = skew_safe_join(edges, grandparents, "parent", "left")
    return with_grandparents.select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    with_min_parents = skew_safe_join(edges, _get_min_parents(edges), "node")
    return with_min_parents.select(
        relinked_node.alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, is_child, is_parent)"
    )
    return (
        roles.groupBy("id")
        .agg(expr("sum(is_child) + max(is_parent) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )
