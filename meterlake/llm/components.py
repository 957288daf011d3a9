"""Connected components of a graph too large for one machine.

Alternating star operations hang every node on the smallest neighbour it knows until each
component is one star around its smallest node.  A round is a few joins and aggregations that
combine before they shuffle, so no component or neighbourhood ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import checkpointed


def _hung(edges: DataFrame) -> DataFrame:
    """Directed edges (node, hub) to the smaller end, each once, without loops."""
    return edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest of the node and its neighbours."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    return _hung(both.where("b > a").join(hubs, F.col("a") == F.col("n")).select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of these."""
    hubs = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    moved = edges.join(hubs, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _hung(moved.unionAll(hubs.toDF("a", "b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``edges`` holds pairs of longs in its first two columns, in any order and number; pairs
    with a null are ignored.  ``component`` is the smallest node that can be reached.
    """
    stars = checkpointed(_hung(edges.toDF("a", "b")))
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.toDF("node", "component")
        state = now
        stars = checkpointed(_small_star(_large_star(stars)))
