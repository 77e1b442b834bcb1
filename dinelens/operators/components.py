"""Connected components of a graph given as an edge table.

The edges are rewritten in rounds until every component is a star around its
smallest node.  One round joins each node to the smallest neighbour of its
parent (which halves the length of a chain) and then ties all parents of a node
together, so the number of rounds follows the logarithm of the longest chain.
Each step is a min() with partial aggregation and an equi-join that Spark can
split when one node has very many edges; no component is ever gathered in one
task.  Every round is written to the session's shared checkpoint folder, so a
lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.session import stage


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) for each node with an edge to another node.

    `component` is the smallest node reachable from `node`.  Self loops, NULL
    ends and repeated edges are ignored; nodes without any other edge give no row.
    """
    child, parent = F.greatest(left, right), F.least(left, right)
    current = stage(
        edges.where(F.col(left) != F.col(right)).select(child.alias("child"), parent.alias("parent")).distinct(),
        "components")
    while True:
        jumped = _follow_parents(current)
        tied = stage(_tie_parents(jumped), "components")
        if _same_edges(current, tied):
            break
        current = tied
    roots = current.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)


def _smallest_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("child").alias("_node")).agg(F.min("parent").alias("_smallest"))


def _follow_parents(edges: DataFrame) -> DataFrame:
    """Moves every edge from its parent to that parent's own smallest parent."""
    smallest = _smallest_parent(edges)
    return (edges.join(smallest, F.col("parent") == F.col("_node"), "left")
            .select("child", F.coalesce("_smallest", "parent").alias("parent")).distinct())


def _tie_parents(edges: DataFrame) -> DataFrame:
    """Leaves each child one edge, to its smallest parent, and links its other parents to that one."""
    joined = edges.join(_smallest_parent(edges), F.col("child") == F.col("_node"))
    ends = F.when(F.col("parent") == F.col("_smallest"), F.col("child")).otherwise(F.col("parent"))
    return joined.select(ends.alias("child"), F.col("_smallest").alias("parent")).unionByName(
        _smallest_parent(edges).select(F.col("_node").alias("child"), F.col("_smallest").alias("parent"))).distinct()


def _same_edges(before: DataFrame, after: DataFrame) -> bool:
    def summary(edges: DataFrame) -> tuple:
        mixed = F.xxhash64("child", "parent")
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())
    return summary(before) == summary(after)
