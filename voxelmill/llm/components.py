"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelmill.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest connected node of every linked node: ``node``, ``component``, from links (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest one, then its smaller neighbours do.  Each pass keeps
    the number of links and is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)

    def star(edges: DataFrame, of_larger: bool) -> DataFrame:
        if of_larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = edges.join(smallest, "a")
        if of_larger:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest)
        return moved.filter("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = state(edges)
    while True:
        edges = star(star(edges, of_larger=True), of_larger=False).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
