"""In-memory and distributed union-find. The root of a component is its smallest node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from roadflow.folders import Folder, save


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given node pairs and return the root of each of the `n_nodes` nodes."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def find_roots(edges: DataFrame, folder: Folder) -> DataFrame:
    """Reduce edges from `node` to a smaller `parent` to one edge per node, pointing to its root.

    Each iteration reparents both endpoints of an edge to the minimum grandparent of its node, which
    merges trees and halves their paths in one step. Only one minimum per node is aggregated, so a
    component is never collected in one place. Roots have no output row.
    """
    edges = save(edges, folder)
    while True:
        parents = save(
            edges.groupBy("node").agg(F.min("parent").alias("least")), folder
        )
        grandparents = parents.join(
            parents.toDF("least", "above"), "least", "left"
        ).select("node", coalesce("above", "least").alias("top"))
        endpoints = explode(array("node", "parent"))
        changed = col("parent") != col("top")
        reparented = save(
            edges.join(grandparents, "node")
            .select(
                endpoints.alias("node"),
                col("top").alias("parent"),
                changed.alias("moved"),
            )
            .filter(col("node") != col("parent"))
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved")),
            folder,
        )
        edges = reparented.drop("moved")
        if reparented.filter("moved").isEmpty():
            return edges
