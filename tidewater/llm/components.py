"""Connected components of a graph given as an edge table.

Alternates two star operations: every node links its larger neighbours to
its smallest one, then its smaller neighbours.  Each round is one aggregate
and one join, stored in the checkpoint folder, until the edges stop changing;
what is left is one star around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir


def _star(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Links the larger (or smaller) neighbours of every node to its smallest neighbour or itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = edges.join(smallest, "a")
    if keep_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    ends = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ends.where("a <> b")


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.explode(ends).alias("e")).select("e.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge to another.

    ``edges`` has two columns of integers; their names, order, repeats and self
    edges do not matter.
    """
    checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    current = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b")
    current, before = current.distinct().checkpoint(), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = state
        current = _star(_star(_both_ways(current), True), False).distinct().checkpoint()
