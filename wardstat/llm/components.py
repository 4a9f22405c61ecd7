"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.joins import crowded_join
from wardstat.llm.storage import saved


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Every node keeps a pointer to its smallest smaller neighbour; its other
    smaller neighbours are linked to that one instead.  Then each pointer is
    replaced by its target's pointer, which halves the paths.  This repeats
    until all pointers lead to nodes without one.  Each round is a written
    table; no round gathers a node's neighbours in one place.  Links with a
    null end or to the node itself are ignored.
    """
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    while True:
        pointers = edges.groupBy("node").agg(F.min("to").alias("up"))
        others = (edges.join(pointers, "node").where("to != up")
                  .select(F.col("to").alias("node"), F.col("up").alias("to"), F.lit(True).alias("moved")))
        above = pointers.select(F.col("node").alias("up"), F.col("up").alias("top"))
        halved = (crowded_join(pointers, above, "up", by="node", how="left")
                  .select("node", F.coalesce("top", "up").alias("to"), F.col("top").isNotNull().alias("moved")))
        step = saved(halved.unionByName(others).groupBy("node", "to").agg(F.max("moved").alias("moved")))
        edges = step.select("node", "to")
        if step.where("moved").isEmpty():
            break
    return (edges.select("node", F.col("to").alias("component"))
            .unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()))
