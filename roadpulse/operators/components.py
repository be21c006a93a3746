"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (of any type that
    has an order): the smallest node that it is connected with.

    Each round hangs nodes under smaller neighbours of their neighbours, so long
    chains shrink fast. Links are only joined and grouped, never gathered.
    """
    pairs = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v <> u").distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("v").alias("node"), F.col("u").alias("component")).union(pairs.select("u", "u").distinct())
        seen = state
        both = pairs.union(pairs.select("u", "v"))
        least = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        larger = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("v <> u").distinct()
        least = larger.groupBy("v").agg(F.min("u").alias("m"))
        below = F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u"))
        pairs = larger.join(least, "v").select(below.alias("v"), F.col("m").alias("u")).where("v <> u").distinct().checkpoint()
