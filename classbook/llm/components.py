"""Connected components of a graph given by its links, without holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from classbook.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, where root is the smallest node that it reaches.

    links has two columns a and b. Large-star and small-star steps alternate: each node's neighbours are joined to
    its smallest neighbour, until every component is a star. A node's neighbours are never gathered; only their
    minimum is, which Spark forms before it shuffles.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionAll(least.withColumnRenamed("low", "b")).distinct())
