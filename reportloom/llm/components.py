"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stages


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Label every node of `edges` (a, b) with the smallest node of its component: (node, component).

    Each step maps a node to its lowest neighbour and contracts the graph along that map. The order alternates
    between node ids, which resolves stars around their smallest member at once, and a hash of the ids, which
    shortens chains by a constant share whatever their numbering. All steps are aggregates that combine before the
    shuffle, and equi-joins; self-loops, nulls and repeated edges are ignored.
    """
    current = stages.write(edges.select("a", "b").filter("a <> b").distinct())
    maps: list[DataFrame] = []
    while current.take(1):
        order = (lambda c: F.col(c)) if len(maps) % 2 == 0 else (lambda c, k=len(maps): F.xxhash64(F.col(c), F.lit(k)))
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("id"))).alias("low"))
        step = stages.write(
            low.select(
                F.col("a").alias("node"),
                F.when(F.col("low.o") < order("a"), F.col("low.id")).otherwise(F.col("a")).alias("up"),
            )
        )
        contracted = (
            current.join(step.select(F.col("node").alias("a"), F.col("up").alias("ua")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("up").alias("ub")), "b")
            .filter("ua <> ub")
            .select(F.least("ua", "ub").alias("a"), F.greatest("ua", "ub").alias("b"))
            .distinct()
        )
        maps.append(step)
        following = stages.write(contracted)
        stages.drop(current)
        current = following
    if not maps:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = maps[0]
    for step in maps[1:]:
        nxt = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        labels = labels.join(nxt, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
    labels = stages.write(labels)
    stages.drop(*maps)
    smallest = labels.groupBy("up").agg(F.min("node").alias("component"))
    return labels.join(smallest, "up").select("node", "component")
