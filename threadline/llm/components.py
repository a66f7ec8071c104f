"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.group_joins import join_groups
from threadline.llm.staging import stage


def _star(pairs: DataFrame, both_ways: bool, count: int) -> DataFrame:
    """Links each node's neighbours to the smallest id among the node and its neighbours.

    With ``both_ways`` only the neighbours above the node move; else a node has only the
    neighbours below it, and moves with them.  ``count`` is about the number of pairs.
    """
    around = pairs.union(pairs.select("low", "high")).toDF("node", "near") if both_ways else pairs.toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least"), F.count("*").alias("n"))
    near, node = F.col("near"), F.col("node")
    if both_ways:
        around, low = around.where(near > node), F.least("least", node)
    else:
        low = F.col("least")
        near = F.when(near == low, node).otherwise(near)
    moved = join_groups(around, least, "node", "n", count).select(near.alias("high"), low.alias("low"))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable id) for every node of ``links``.

    The first two columns of ``links`` hold ids; links to itself or to null say nothing.  The
    graph is rewritten until every node is linked to the smallest id of its component alone,
    which takes few rounds even for long chains; each round's links are staged.
    """
    a, b = map(F.col, links.columns[:2])
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = stage(pairs.where("high != low").where(a.isNotNull() & b.isNotNull()).distinct(), "links")
    mark, before = [F.count("*"), F.expr("bit_xor(xxhash64(high, low))")], None
    while (now := pairs.select(*mark).first()) != before:
        before = now
        pairs = stage(_star(_star(pairs, True, now[0]), False, now[0]), "links")
    leaves = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = leaves.select("component").distinct().select(F.col("component").alias("node"), "component")
    return leaves.union(roots)
