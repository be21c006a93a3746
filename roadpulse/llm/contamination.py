"""Benchmark decontamination: test items hidden inside training documents.

An item counts as leaked into a document when at least 80 % of its distinct
five-word shingles occur there, however long the document is. Shingles are
taken over lower-cased runs of letters and digits, so changed punctuation,
case or line breaks hide nothing. In scripts written without spaces every
character counts as a word. An item of fewer than five words is one shingle of
its own length, which a document must contain as it stands.

The search is a size-partitioned containment MinHash. Items fall into size
classes (powers of two); an item's signature is its smallest shingle hashes,
as many as its class could miss and still reach the threshold, plus one. So a
document that contains the item always contains at least one signature hash:
the search finds every leak, and only documents that hit a signature go on to
the exact comparison of the shingles' words.

Defined cases: items without letters or digits are never reported; an item of
one word leaks into every document that has the word; equal items are reported each; rows that share a ``doc_id``
count as one document; rows without a ``doc_id`` cannot be reported and stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import let, stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: Letters of scripts that put no spaces between words. All lie above U+0E00,
#: which is tested first, as looking up a letter's script is slow.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
BETWEEN = r"[^\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    return let(F.lower(F.coalesce(text, F.lit(""))), lambda t: F.filter(
        F.when(t.rlike(UNSPACED), F.split(t, rf"{BETWEEN}|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(t, BETWEEN)),
        lambda w: w != ""))


def windows(t: Column, n: int, joined: Callable[..., Column]) -> Column:
    """Every ``n`` consecutive entries of an array, joined."""
    return F.slice(F.transform(t, lambda x, i: joined(x, *[F.get(t, i + k) for k in range(1, n)])),
                   1, F.greatest(F.size(t) - (n - 1), F.lit(0)))


def shingles(t: Column, lengths: list[int] | None, joined: Callable[..., Column]) -> Column:
    """Distinct shingles of the given lengths; without any, those of an item,
    whose length is its own where it has fewer than ``SHINGLE_WORDS`` words."""
    if lengths:
        return F.array_distinct(F.flatten(F.array(*[windows(t, n, joined) for n in lengths])))
    own = windows(t, SHINGLE_WORDS, joined)
    for n in range(1, SHINGLE_WORDS):
        own = F.when(F.size(t) == n, windows(t, n, joined)).otherwise(own)
    return F.array_distinct(own)


def shingle_hashes(text: Column, lengths: list[int] | None = None) -> Column:
    """Distinct 64-bit hashes of a text's word shingles."""
    return let(F.transform(terms(text), lambda w: F.xxhash64(w)), lambda h: shingles(h, lengths, F.xxhash64))


def shingle_texts(text: Column, lengths: list[int] | None = None) -> Column:
    """Distinct word shingles of a text, spelled out."""
    return let(terms(text), lambda t: shingles(t, lengths, lambda *w: F.concat_ws(" ", *w)))


def shingle_lengths(items: DataFrame) -> list[int]:
    """The lengths of the items' shingles: ``SHINGLE_WORDS`` and those of shorter items."""
    n = F.least(F.size(terms(F.col("text"))), F.lit(SHINGLE_WORDS))
    return sorted({SHINGLE_WORDS} | {r.n for r in items.select(n.alias("n")).where("n > 0").distinct().collect()})


def signatures(items: DataFrame) -> DataFrame:
    """(hash, item_id): the smallest hashes of each item, by its size class."""
    sized = items.select("item_id", shingle_hashes(F.col("text")).alias("h")).where(F.size("h") > 0)
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("h"))) + 1) - 1
    length = F.floor(largest * (100 - THRESHOLD_PERCENT) / 100).cast("int") + 1
    return sized.select("item_id", F.explode(F.slice(F.sort_array("h"), F.lit(1), length)).alias("hash"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and leaked item: ``doc_id, item_id,
    n_shingles`` (of the item), ``n_found`` and ``containment``."""
    lengths = shingle_lengths(items)
    index = stored(signatures(items), "leak-signatures")
    found = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"), lengths)).alias("hash")).join(index, "hash")
    candidates = stored(found.select("doc_id", "item_id").distinct(), "leak-candidates")
    spelled = items.select("item_id", shingle_texts(F.col("text")).alias("s")).distinct()
    wanted = stored(spelled.select("item_id", F.size("s").cast("long").alias("n_shingles"), F.explode("s").alias("s")),
                    "leak-shingles")
    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    hits = suspects.select("doc_id", F.explode(shingle_texts(F.col("text"), lengths)).alias("s")).distinct().join(wanted, "s")
    return (hits.groupBy("doc_id", "item_id", "n_shingles").agg(F.count(F.lit(1)).alias("n_found"))
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .where(100 * F.col("n_found") >= THRESHOLD_PERCENT * F.col("n_shingles"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents into which no item leaked, with all their columns."""
    leaked = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
