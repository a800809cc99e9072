"""Connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from funnelmart.session import write_scratch


class UnionFind:
    """Task-local union-find that stores one root per node, regardless of the number of edges."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while True:
            left, right = self.roots[left], self.roots[right]
            if not (disjoint := left != right).any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def _replace(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(col("node").alias("child"), col("parent").alias("above"))
    joined = df.join(lookup, col(column) == col("child"), "left")
    return joined.withColumn(column, coalesce("above", column)).drop("child", "above")


def _roots(edges: DataFrame) -> DataFrame:
    """Attach each node to its smallest lower neighbour, then find its root by pointer jumping."""
    parents = write_scratch(edges.groupBy("node").agg(F.min("other").alias("parent")))
    while True:
        next_parents = _replace(
            parents.withColumn("before", col("parent")), "parent", parents
        )
        parents = write_scratch(next_parents)
        if parents.filter(col("parent") != col("before")).isEmpty():
            return parents.drop("before")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return write_scratch(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its connected component.

    ``edges`` has columns ``node`` and ``other``. Edges with a null endpoint are ignored, and the
    smallest node of each component gets no output row.

    Each iteration contracts every node into a local minimum, which at least halves the node count
    every two iterations. High-degree nodes only pass through aggregations, which combine rows
    before the shuffle, and joins of two materialized tables, where Spark splits skewed partitions.
    """
    edges = _canonicalize_edges(edges)
    components = edges.limit(0).toDF("node", "parent")
    while not edges.isEmpty():
        roots = _roots(edges)
        components = _replace(components, "parent", roots).unionByName(roots)
        edges = _canonicalize_edges(
            _replace(_replace(edges, "node", roots), "other", roots)
        )
    return components.toDF("node", "smallest")
