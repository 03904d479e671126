"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.frames import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root) for every linked node, where root is the smallest node of its component.

    Each round hangs the larger neighbours of every node, then the smaller ones,
    on the smallest of them. The links shrink to one star per component
    in a number of rounds that grows with the logarithm of the longest path.
    Rounds are written to the shared folder; only their row counts and sums reach the driver.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    edges, seen = stored(edges, "component-links"), None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        # smaller neighbours, and the node itself, hang on the smallest
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = stored(small.where("node != root").distinct(), "component-links")
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")), F.count_distinct("node")
        ).first()
        if state == seen:
            return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())
        seen = state
