"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize


def connect(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Alternates two steps that hang every node below the smallest one it
    knows, until each component is a star around its smallest node.  Minima
    are found with map-side aggregation, so a node with very many links is no
    single task's work.
    """

    def towards_smallest(edges: DataFrame, down: bool) -> DataFrame:
        # edges: high > low; ``down`` hangs a node's lower neighbours, else its higher ones.
        sides = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        if not down:
            sides = sides.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = sides.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
        met = sides.join(least, "node")
        moved = met.where(F.col("other") < F.col("node") if down else F.col("other") > F.col("node")).select("other", "least")
        if down:
            moved = moved.union(least.select("node", "least"))
        return moved.toDF("high", "low").where("high <> low").distinct()

    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct(), "links")
    while True:
        # In a forest of stars no node is both a centre and a leaf, and no leaf has two centres.
        centres = edges.select(F.col("low").alias("high")).distinct()
        mixed = edges.join(centres, "high", "left_semi").limit(1).count() or edges.groupBy("high").count().where("count > 1").limit(1).count()
        if not mixed:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        edges = materialize(towards_smallest(towards_smallest(edges, down=False), down=True), "links")
