"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickband.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Returns ``node, component`` for every node that has a link to another one. An
    empty table gives an empty table.

    In each round every node joins the neighbour (or itself) whose hashed number is smallest,
    and links are redrawn between the joined nodes. Hashing keeps chains from shrinking one
    node at a time, so few rounds are needed. Neighbours are reduced by a minimum, never
    gathered, so a node with very many links is no burden to one task.
    """
    edges = saved(_between(links, F.col("a"), F.col("b")))
    steps = []
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
        chosen = ends.groupBy("a").agg(F.min(order("b")).alias("best"))
        parent = F.least("best", order("a"))["node"]
        step = saved(chosen.select(F.col("a").alias("node"), parent.alias("parent")))
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = step.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = saved(_between(edges.join(left, "a").join(right, "b"), F.col("pa"), F.col("pb")))
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        above = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = steps.pop().join(above, "parent", "left")
        roots = roots.select("node", F.coalesce("root", "parent").alias("parent"))
    roots = saved(roots)
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest, "parent").select("node", "component")


def _between(df: DataFrame, a, b) -> DataFrame:
    """Distinct links between different nodes, the smaller node first."""
    return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a <> b").distinct()
