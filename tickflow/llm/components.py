"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import materialize


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or larger ones only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) for every node a of the edges (a, b) but the smallest of its component, which is b.

    Alternates two steps until all are stars: every node ties its larger
    neighbours, then its smaller neighbours, to the smallest one it knows. The
    number of edges never grows and the number of rounds is logarithmic in
    practice. Each round is written to the checkpoint folder.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a")
        edges = materialize(tied.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
                            .select("edge.*").where("a != b").distinct())
    return edges
