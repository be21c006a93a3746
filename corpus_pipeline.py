"""From raw documents to training shards, one stage after the other.

Each stage takes the documents that the one before kept, as stored and read
again, and returns them with the same columns; the last adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import contamination, mixing, neardup, quality, sharding
from roadpulse.llm.common import stored
from roadpulse.llm.queries import table


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that fail the quality rules go."""
    return quality.reject_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return neardup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items go."""
    return contamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of small sources appear up to twice."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document gets a shard and a slot in it."""
    own = [f"row.`{c}`" for c in docs.columns if c not in ("shard", "slot")]
    return sharding.shard_documents(docs).select(*own, "shard", "slot")


STAGES = [("quality rules", reject_junk), ("near duplicates", keep_one_copy), ("benchmark decontamination", drop_benchmark_leaks),
          ("source mixture", mix), ("shards", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
