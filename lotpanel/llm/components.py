"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpanel.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Component of linked nodes: node, component (the smallest node reachable, itself left out).

    ``links`` has columns a and b. Every round hangs each node's neighbours under the smallest
    of them, first the larger neighbours, then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain.
    """
    pairs = stage(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
                  .distinct(), "components")
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return pairs.select("node", F.col("up").alias("component"))
        state = now
        both = pairs.unionByName(pairs.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.min("up").alias("least"))
        larger = (both.join(least, "node").where(F.col("up") > F.col("node"))
                  .select(F.col("up").alias("node"), F.least("node", "least").alias("up")).distinct())
        least = larger.groupBy("node").agg(F.min("up").alias("least"))
        smaller = larger.join(least, "node").where(F.col("up") > F.col("least")).select(
            F.col("up").alias("node"), F.col("least").alias("up"))
        pairs = stage(least.withColumnRenamed("least", "up").unionByName(smaller).distinct(), "components")
