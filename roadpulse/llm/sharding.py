"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text, then of their id, so equal texts
lie side by side. A size-weighted sample of those keys gives quantile
boundaries, which cut the order into many small ranges. Exact sums per range
show which are overfull, as when one text fills a third of the table; those are
subdivided. The ranges are then dealt to the shards, largest first, each to the
emptiest shard. Copies of a text thus share a shard unless there are so many
that they would unbalance it.

Only samples and range sums reach the driver: a fixed number per shard plus
one for each ``RANGE_ROWS`` rows. A row's slot is its range's offset plus its
rank inside the range, so no task ever sorts a whole shard.

Defined cases: a null text weighs ``ROW_BYTES`` and has the checksum of an
empty one; equal rows get slots of their own; an empty table stays empty.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored

SHARDS = 40
#: Bytes a record takes besides its text.
ROW_BYTES = 16
RANGES_PER_SHARD = 32
RANGE_ROWS = 200_000
DRAWS_PER_RANGE = 16
#: Part of a shard's size beyond which a range is subdivided.
OVERFULL = 0.25
LOWEST = -(1 << 63)


def keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.struct("*").alias("row"), F.col("doc_id"),
                       (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32"), F.xxhash64(text).alias("h"),
                       F.xxhash64("doc_id").alias("r"))


def splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Quantile boundaries of a sample in which each row is drawn in proportion
    to its size. A text's copies are cut apart only where they fill several
    ranges' worth of a shard."""
    rate = DRAWS_PER_RANGE * ranges / total
    chance = F.pmod(F.xxhash64(F.lit(7), "r", "h"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    draws = F.floor(F.col("size") * F.lit(rate) + chance).cast("int")
    sample = sorted((x.h, x.r, x.n) for x in rows.select("h", "r", draws.alias("n")).where("n > 0").toLocalIterator())
    bounds, seen = [], 0
    for h, r, n in sample:
        if seen // DRAWS_PER_RANGE != (seen + n) // DRAWS_PER_RANGE:
            bounds.append((h, r))
        seen += n
    copies: dict[int, int] = {}
    for h, _ in bounds:
        copies[h] = copies.get(h, 0) + 1
    return sorted({(h, r if copies[h] > OVERFULL * RANGES_PER_SHARD else LOWEST) for h, r in bounds})


def with_range(rows: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Adds ``range``: how many boundaries lie at or below the row's key. The
    boundaries are looked up by the key's leading bits."""
    by_start: dict[int, list[tuple[int, int]]] = {}
    for h, r in bounds:
        by_start.setdefault(h >> 52, []).append((h, r))
    table, below = [], 0
    for start in range(-2048, 2048):
        own = by_start.get(start, [])
        table.append((start, below, own))
        below += len(own)
    lookup = rows.sparkSession.createDataFrame(table, "start long, below int, own array<struct<h:long,r:long>>")
    key = F.struct(F.col("h").alias("h"), F.col("r").alias("r"))
    return rows.withColumn("start", F.shiftright("h", 52)).join(F.broadcast(lookup), "start").withColumn(
        "range", F.col("below") + F.size(F.filter("own", lambda s: s <= key))).drop("start", "below", "own")


def with_piece(rows: DataFrame, cuts: list[tuple[int, int, bool]]) -> DataFrame:
    """Adds ``piece``: the part of an overfull range, by the text's hash, or by
    the row's where the range holds one text."""
    table = rows.sparkSession.createDataFrame(cuts, "range int, parts int, one_text boolean")
    return rows.join(F.broadcast(table), "range", "left").withColumn(
        "piece", F.when(F.col("parts").isNull(), 0).otherwise(
            F.pmod(F.xxhash64(F.lit(3), F.when(F.col("one_text"), F.col("r")).otherwise(F.col("h"))),
                   F.col("parts"))).cast("int")).drop("parts", "one_text")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row whole in ``row``, with its size, checksum, shard and slot."""
    rows = keyed(docs)
    narrow = stored(rows.select("doc_id", "size", "h", "r"), "shard-keys")
    total, count = narrow.agg(F.sum("size"), F.count(F.lit(1))).first()
    ranges = shards * RANGES_PER_SHARD + (count or 0) // RANGE_ROWS
    bounds = splitters(narrow, total or 1, ranges)
    most = OVERFULL * (total or 1) / shards
    sums = with_range(narrow, bounds).groupBy("range").agg(F.sum("size").alias("size"), F.min("h") == F.max("h"))
    cuts = [(x[0], int(x[1] // (most / 4)) + 1, x[2]) for x in sums.where(F.col("size") > most).toLocalIterator()]
    dealt = with_piece(with_range(narrow, bounds), cuts).groupBy("range", "piece").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    loads = [(0, 0, k) for k in range(shards)]
    places = []
    for x in sorted(dealt.toLocalIterator(), key=lambda x: (-x[2], x[0], x[1])):
        size, n, shard = heapq.heappop(loads)
        places.append((x.range, x.piece, shard, n))
        heapq.heappush(loads, (size + x[2], n + x.n, shard))
    table = docs.sparkSession.createDataFrame(places, "range int, piece int, shard int, offset long")
    rank = F.row_number().over(Window.partitionBy("range", "piece").orderBy("h", "r"))
    return (with_piece(with_range(rows, bounds), cuts).withColumn("rank", rank)
            .join(F.broadcast(table), ["range", "piece"])
            .select("row", "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot")))
