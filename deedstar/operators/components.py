"""Connected components of large graphs in a logarithmic number of rounds.

Each round every node points to the neighbor that comes first in a random
order, or to itself if it comes before all of them.  Pointers are followed a
few steps, nodes are merged into the ones they reach, and the edges between
merged nodes are kept.  The order is drawn anew each round, so a constant share
of the nodes disappears per round whatever the graph looks like, long chains
included.  Every node has one pointer, so no group is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.session import written_copy

_FOLLOWED = 3


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node that has an edge: ``node`` and ``component``, the smallest node it is connected to.

    Edges may repeat, run in either direction, and join a node to itself.
    Edges with a NULL end are ignored.
    """
    a, b = F.col(src), F.col(dst)
    given = edges.where(a.isNotNull() & b.isNotNull())
    rest = written_copy(_both_ways(given.select(a.alias("a"), b.alias("b")).where(a != b)), "edges")
    rounds: list[DataFrame] = []
    while not rest.isEmpty():
        seed = F.lit(len(rounds))
        first = F.min(F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("n")))
        own = F.struct(F.xxhash64("a", seed).alias("h"), F.col("a").alias("n"))
        pointers = rest.groupBy("a").agg(first.alias("first")).select(
            F.col("a").alias("node"), F.least(F.col("first"), own)["n"].alias("into")
        )
        pointers = written_copy(pointers, "pointers")
        merged = pointers
        for _ in range(_FOLLOWED):
            step = pointers.select(F.col("node").alias("into"), F.col("into").alias("_next"))
            merged = merged.join(step, "into").select("node", F.col("_next").alias("into"))
        merged = written_copy(merged, "merged")
        rounds.append(merged)
        for end in ("a", "b"):
            rest = rest.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        rest = written_copy(rest.where(F.col("a") != F.col("b")).distinct(), "edges")
    alone = given.where(a == b).select(a.alias("node"), a.alias("into")).distinct()
    if not rounds:
        return alone.select("node", F.col("into").alias("component"))
    reached = rounds.pop()
    while rounds:
        later = reached.select(F.col("node").alias("into"), F.col("into").alias("_last"))
        reached = rounds.pop().join(later, "into", "left").select("node", F.coalesce("_last", "into").alias("into"))
    reached = written_copy(reached, "reached")
    alone = alone.join(reached, "node", "left_anti")
    smallest = reached.groupBy("into").agg(F.min("node").alias("component"))
    return reached.join(smallest, "into").select("node", "component").unionByName(
        alone.select("node", F.col("into").alias("component"))
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return edges.select(ends.alias("e")).select("e.a", "e.b").distinct()
