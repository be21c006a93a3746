"""Connected components of a set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest
    node it is connected with. Each round points nodes at smaller neighbours of
    their neighbours, so the number of rounds is logarithmic in a chain."""
    pairs = stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v <> u").distinct(), "links")
    state = None
    while True:
        facts = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if facts == state or not facts[0]:
            return pairs.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                pairs.select("u", "u").distinct())
        state = facts
        both = pairs.union(pairs.select("u", "v"))
        lowest = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        large = both.join(lowest, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("v <> u").distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").select(F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u")).alias("v"),
                                               F.col("m").alias("u"))
        pairs = stored(small.where("v <> u").distinct(), "links")
