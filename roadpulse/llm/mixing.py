"""Temperature mixing of sources into one training set.

A source with token share ``p`` gets a weight proportional to ``p ** a``: at
``a = 1`` the sources keep their shares, smaller exponents raise small sources.
The exponent is found by bisection: the smallest one at which no source is
repeated more often than a limit, or the one whose weights have a wanted
entropy. The budget is the smallest that uses every document at least once.

Each source then spends its budget in epochs. An epoch is a fresh random
permutation of the source's documents, laid out in blocks; the last epoch ends
in the block, and there after the document, at which the budget is spent.
Whether and how often a document is used depends only on its source's plan
and its own key, so texts are never shuffled.

Defined cases: documents without a source form a source of their own; null and
blank texts have no tokens and count as one so that every document has a
place; equal rows share their places; an empty table stays empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, words

MAX_REPEATS = 2.0
SEED = 42
#: Tokens of a block of the permutation.
BLOCK_TOKENS = 1 << 22
KEY_SPAN = float(1 << 63)


def permutation_key(epoch: Column) -> Column:
    """A document's place in the epoch's permutation: 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), epoch.cast("int"), F.col("doc_id")), 1)


def block(key: Column) -> Column:
    return F.floor(key / F.lit(KEY_SPAN) * F.col("n_blocks")).cast("long")


def bisect(measure: Callable[[float], float], target: float, low: float = 0.0, high: float = 1.0) -> float:
    """The exponent at which a measure that falls with it meets the target."""
    if measure(low) <= target:
        return low
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if measure(mid) > target else (low, mid)
    return high


def exponent(shares: DataFrame, max_repeats: float, entropy: float | None) -> float:
    """Bisection over figures that Spark sums over the sources."""
    if entropy is None:
        row = shares.agg(F.min("share"), F.max("share")).first()
        return bisect(lambda a: (row[1] / row[0]) ** (1 - a), max_repeats) if row[0] else 1.0

    def measured(a: float) -> float:
        z, e = shares.agg(F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share"))).first()
        return math.log(z) - a * e / z if z else 0.0

    return bisect(measured, entropy)


def source_plan(sized: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """One row per source: its weight, whole epochs, and the last key that the
    partial epoch after them still takes."""
    totals = stored(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "mix-sources")
    everything = totals.agg(F.sum("tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("tokens") / F.lit(everything))
    a = exponent(shares, max_repeats, entropy)
    top = shares.agg(F.max("share").alias("top"), F.sum(F.pow("share", F.lit(a))).alias("norm")).first()
    repeats = F.pow(F.lit(top.top or 1.0) / F.col("share"), F.lit(1 - a))
    plan = stored(shares.select(
        "source", "tokens", (F.pow("share", F.lit(a)) / F.lit(top.norm or 1.0)).alias("weight"),
        repeats.alias("repeats"), F.floor(repeats + F.lit(1e-9)).cast("int").alias("epochs"),
        F.ceil(F.col("tokens") / F.lit(BLOCK_TOKENS)).alias("n_blocks")).withColumn(
        "left", F.floor((F.col("repeats") - F.col("epochs")) * F.col("tokens"))), "mix-plan")
    return plan.join(last_keys(sized, plan).withColumnRenamed("source", "source_"),
                     F.col("source").eqNullSafe(F.col("source_")), "left").drop("source_")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_"))).drop("source_")


def last_keys(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source, where in the partial epoch its budget is spent: first
    the block by the blocks' sums, then the document inside that one block."""
    placed = with_plan(sized.select("source", "doc_id", "n_tokens"), plan.where("left > 0")).withColumn(
        "key", permutation_key(F.col("epochs") + 1)).withColumn("block", block(F.col("key")))
    order = Window.partitionBy("source").orderBy("block")
    filled = (placed.groupBy("source", "block", "left").agg(F.sum("n_tokens").alias("n"))
              .withColumn("before", F.sum("n").over(order) - F.col("n"))
              .where("before < left").groupBy("source").agg(F.max_by(F.struct("block", "before"), "block").alias("cut")))
    inside = with_plan(placed, filled).where(F.col("block") == F.col("cut.block"))
    by_key = Window.partitionBy("source").orderBy("key")
    return (inside.withColumn("spent", F.col("cut.before") + F.sum("n_tokens").over(by_key))
            .groupBy("source").agg(F.max(F.when(F.col("spent") <= F.col("left"), F.col("key"))).alias("in_block"),
                                   F.min("key").alias("first"))
            .select("source", F.coalesce("in_block", F.col("first") - 1).alias("last_key")))


def sized_rows(docs: DataFrame) -> DataFrame:
    tokens = F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("long")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), tokens.alias("n_tokens"))


def uses() -> Column:
    """How often a planned row is used."""
    return F.col("epochs") + F.coalesce(permutation_key(F.col("epochs") + 1) <= F.col("last_key"), F.lit(False)).cast("int")


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """One row for each use of a document, with its epoch and its place there:
    reading by ``epoch, mix_key`` mixes the sources by their weights."""
    sized = stored(sized_rows(docs), "mix-sizes")
    planned = with_plan(sized, stored(source_plan(sized, max_repeats, entropy), "mix-plan"))
    return planned.withColumn("epoch", F.explode(F.sequence(F.lit(1), uses()))).withColumn(
        "mix_key", permutation_key(F.col("epoch"))).select(
        "doc_id", "source", "n_tokens", "weight", "repeats", "epoch", block(F.col("mix_key")).alias("block"), "mix_key")


def mixed_documents(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """The documents, each as often as the mixture uses it."""
    plan = stored(source_plan(stored(sized_rows(docs), "mix-sizes"), max_repeats, entropy), "mix-plan")
    rows = with_plan(docs.select(F.struct("*").alias("row"), "doc_id", F.col("source").cast("string").alias("source")), plan)
    return rows.select("row", F.explode(F.sequence(F.lit(1), uses()))).select("row.*")
