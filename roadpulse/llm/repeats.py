"""Repeated passages: bytes that a document shares with an earlier one.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id is removed. A suffix array of the whole corpus would answer that,
but needs a row per byte; here only suffixes that can matter are sorted.

* Documents are dealt to chunks. Each 50-byte window has an anchor, its
  24-byte string of least hash, so equal windows have equal anchors and one
  anchor serves some fourteen windows. Chunks send their anchors' hashes to the
  part of the hash range they fall into, which tells which ones recur.
* For recurring anchors a chunk sends the text under their windows, once per
  different text, with its smallest document. Equal windows meet in one part.
* There, bucket-pointer refinement sorts the suffixes of those texts: buckets
  of equal 8-byte prefixes are refined by the bucket identifiers found 8, then
  16, then 18 bytes later, each time reusing the identifiers just refined,
  until a bucket holds equal 50-byte strings. Buckets with one suffix are done
  at once. The smallest document of each bucket answers the chunks.

A passage that a third of all documents share reaches a part once per chunk,
not once per document. All hash ranges and chunks grow in number with the input.

Defined cases: null texts stay null; empty texts and those under 50 bytes keep
all bytes; a span may begin or end inside a character, so what stays is bytes;
rows without a ``doc_id`` come after all others; rows with equal ids never
remove each other's bytes; equal texts lose everything but their first row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import pieces
from roadpulse.llm.textarrays import BASE, BYTE_CODES, INVERSE, SLICE_BYTES, mixed, powers, slices

WINDOW = 50
ANCHOR = 24
LAST = np.iinfo(np.int64).max
ALL = np.uint32(0xFFFFFFFF)
#: Offsets at which buckets of 8 bytes become buckets of 16, 32 and 50.
REFINEMENTS = ((8, 16), (16, 32), (18, 50))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last window start, the
    anchor's hash (spread anew, as anchors are the least of their kind), and
    the hash and row of the text under the run."""
    n = len(data) - WINDOW + 1
    sums = prefix_sums(data)
    grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(INVERSE, len(sums))[:len(sums) - ANCHOR])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, WINDOW - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, np.int8)
    long = np.diff(offsets) >= WINDOW
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
    valid = np.cumsum(inside[:n]) > 0
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new & valid)
    closes = np.append(new[1:] | ~valid[1:], True)
    last = np.flatnonzero(closes & valid)
    row = np.searchsorted(offsets, first, side="right") - 1
    return first, last, mixed(~grams[at[first]]), span_hashes(sums, first, last + WINDOW), row


class Chunk:
    """A chunk's documents, and what it asks and learns about their windows.
    Built anew from the same rows in each step, always in the same order."""

    def __init__(self, table: pa.Table, parts: int):
        order = table.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        self.ids, self.texts, self.parts = order["doc_id"], order["text"].combine_chunks(), parts
        self.number = table["chunk"][0].as_py()
        self.keys = self.ids.fill_null(LAST).to_numpy()
        self.slices = list(slices(self.texts))
        runs = [anchored(d, o) if len(d) >= WINDOW else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
                + (np.zeros(0, np.int64),) for _, d, o in self.slices]
        self.counts = [len(r[0]) for r in runs]
        self.first, self.last, anchor, self.text_hash = (np.concatenate([r[k] for r in runs]) for k in range(4))
        self.doc = self.keys[np.concatenate([r[4] + row for r, (row, _, _) in zip(runs, self.slices)]).astype(np.int64)]
        self.anchors, self.which = np.unique(anchor, return_inverse=True)
        self.part = ((self.anchors >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    def by_part(self, part: np.ndarray) -> Iterator[tuple[int, slice]]:
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=self.parts))
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(part[a]), slice(a, b)

    def ask_anchors(self) -> pa.Table:
        """Each anchor once, marked if different documents here have it."""
        low, high = np.full(len(self.anchors), LAST), np.full(len(self.anchors), -LAST)
        np.minimum.at(low, self.which, self.doc)
        np.maximum.at(high, self.which, self.doc)
        rows = [(p, self.number, self.anchors[s].astype(np.uint32).tobytes(), np.packbits(low[s] < high[s]).tobytes())
                for p, s in self.by_part(self.part)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((),) * 4, (
            pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["part", "chunk", "anchors", "several"])

    def learn_anchors(self, answers: pa.Table) -> None:
        """Keeps the runs whose anchor recurs, and their different texts."""
        bits = {p: a for p, a in zip(answers["part"].to_pylist(), answers["answer"].to_pylist())}
        recurs = np.zeros(len(self.anchors), bool)
        for p, s in self.by_part(self.part):
            recurs[s] = np.unpackbits(np.frombuffer(bits[p], np.uint8), count=s.stop - s.start)
        self.run = np.flatnonzero(recurs[self.which])
        part = self.part[self.which[self.run]]
        order = np.lexsort((self.doc[self.run], self.text_hash[self.run], part))
        self.run, part = self.run[order], part[order]
        h = self.text_hash[self.run]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (part[1:] != part[:-1])
        self.lead, self.of = np.flatnonzero(new), np.cumsum(new) - 1
        self.lead_part = part[self.lead]

    def ask_texts(self) -> pa.Table:
        """Each different text under a recurring anchor, with its smallest document."""
        run = self.run[self.lead]
        bases = np.cumsum(self.counts) - self.counts
        size = (self.last[run] - self.first[run] + WINDOW).astype(np.int64)
        ends = np.cumsum(size)
        text = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
        home = np.searchsorted(bases, run, side="right") - 1
        for k, (_, data, _) in enumerate(self.slices):
            own = np.flatnonzero(home == k)
            n = size[own]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text[np.repeat(ends[own] - n, n) + inner] = data[np.repeat(self.first[run[own]], n) + inner]
        rows = [(p, self.number, self.doc[run[s]].tobytes(), size[s].astype(np.uint8).tobytes(),
                 text[ends[s.start] - size[s.start]:ends[s.stop - 1]].tobytes()) for p, s in self.by_part(self.lead_part)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((),) * 5, (
            pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["part", "chunk", "docs", "sizes", "texts"])

    def remove(self, answers: pa.Table) -> pa.Table:
        """The documents without the bytes that earlier ones have."""
        masks = {p: a for p, a in zip(answers["part"].to_pylist(), answers["answer"].to_pylist())}
        told = np.zeros(len(self.lead), np.uint32)
        for p, s in self.by_part(self.lead_part):
            told[s] = np.frombuffer(masks[p], np.uint32)
        mask = np.where(self.doc[self.run] > self.doc[self.run[self.lead]][self.of], ALL, told[self.of])
        order = np.argsort(self.run)
        run, mask = self.run[order], mask[order]
        kept, edges, counts = [], [], [0]
        stop = 0
        for (_, data, offsets), count in zip(self.slices, self.counts):
            own = slice(*np.searchsorted(run, (stop, stop + count)))
            stop += count
            first, n = self.first[run[own]], self.last[run[own]] - self.first[run[own]] + 1
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            gone = (np.repeat(mask[own], n) >> inner.astype(np.uint32)) & 1 == 1
            starts = (np.repeat(first, n) + inner)[gone]
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + WINDOW, -1)
            keep = np.cumsum(edge[:-1]) == 0
            for a, b in zip(offsets[:-1], offsets[1:]):
                k = keep[a:b]
                kept.append(data[a:b][k].tobytes())
                edges.append(np.flatnonzero(np.diff(np.concatenate([[True], k, [True]]))))
                counts.append(len(edges[-1]) // 2)
        edges = np.concatenate(edges).astype(np.int64).reshape(-1, 2)
        spans = pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["start", "end"])
        return pa.table([self.ids, pa.array(kept, pa.binary(), mask=self.texts.is_null().to_numpy(zero_copy_only=False)),
                         pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), spans)], ["doc_id", "kept", "removed"])


def recurring(table: pa.Table) -> pa.Table:
    """For each chunk's anchors in this part, whether another document has them."""
    asked = [np.frombuffer(x, np.uint32) for x in table["anchors"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(a)) for x, a in zip(table["several"].to_pylist(), asked)]
    _, which, n = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
    again = n > 1
    again[which[np.concatenate(several) == 1]] = True
    answers = np.split(again[which], np.cumsum([len(a) for a in asked])[:-1])
    return pa.table([table["chunk"], table["part"], pa.array([np.packbits(a).tobytes() for a in answers], pa.binary())],
                    ["chunk", "part", "answer"])


def refined_buckets(text: np.ndarray, room: np.ndarray) -> np.ndarray:
    """An identifier per suffix, equal where the next 50 bytes are equal.
    ``room`` is how many bytes a suffix has before its own text ends."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    prefix = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(text)]
    _, bucket, size = np.unique(np.ascontiguousarray(prefix).view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    bucket, size = bucket.astype(np.int32), size.astype(np.int32)
    for offset, depth in REFINEMENTS:
        shared = np.flatnonzero((size[bucket] > 1) & (room >= depth))
        pointer = (bucket[shared].astype(np.uint64) << np.uint64(32)) | bucket[shared + offset].astype(np.uint64)
        _, finer, n = np.unique(pointer, return_inverse=True, return_counts=True)
        bucket[shared] = finer + len(size)
        size = np.concatenate([np.ones(len(size), np.int32), n.astype(np.int32)])
    return bucket


def text_hashes(text: np.ndarray, ends: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of texts that stand one after another, in blocks of bounded size."""
    out, i = np.empty(len(ends), np.uint64), 0
    while i < len(ends):
        start = ends[i] - size[i]
        j = max(i + 1, int(np.searchsorted(ends, start + SLICE_BYTES, side="right")))
        stops = ends[i:j] - start
        out[i:j] = span_hashes(prefix_sums(text[start:ends[j - 1]]), stops - size[i:j], stops)
        i = j
    return out


def earlier_owners(table: pa.Table) -> pa.Table:
    """For each text a chunk sent, a bit per window: whether a document smaller
    than the one it named has that window."""
    docs = np.concatenate([np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()])
    size = np.concatenate([np.frombuffer(x, np.uint8) for x in table["sizes"].to_pylist()]).astype(np.int64)
    text = np.concatenate([np.frombuffer(x, np.uint8) for x in table["texts"].to_pylist()])
    ends = np.cumsum(size)
    _, example, same = np.unique(text_hashes(text, ends, size), return_index=True, return_inverse=True)
    owner = np.full(len(example), LAST)
    np.minimum.at(owner, same, docs)
    n = size[example]
    inner = np.arange(n.sum(), dtype=np.int32) - np.repeat((np.cumsum(n) - n).astype(np.int32), n)
    room = np.repeat(n.astype(np.int32), n) - inner
    text = text[np.repeat(ends[example] - n, n) + inner]
    bucket = refined_buckets(text, room)
    window = np.flatnonzero(room >= WINDOW)
    of = np.repeat(np.arange(len(example), dtype=np.int32), n)[window]
    _, group = np.unique(bucket[window], return_inverse=True)
    least = np.full(group.max() + 1 if len(group) else 0, LAST)
    np.minimum.at(least, group, owner[of])
    smallest = np.full((len(example), WINDOW - ANCHOR + 1), LAST)
    smallest[of, inner[window]] = least[group]
    mask = np.zeros(len(docs), np.uint32)
    for k in range(smallest.shape[1]):
        mask |= (smallest[same, k] < docs).astype(np.uint32) << np.uint32(k)
    answers = np.split(mask, np.cumsum([len(x) // 8 for x in table["docs"].to_pylist()])[:-1])
    return pa.table([table["chunk"], table["part"], pa.array([a.tobytes() for a in answers], pa.binary())],
                    ["chunk", "part", "answer"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the bytes that stay (``kept``) and the
    ``removed`` spans, as ``start`` and ``end`` in bytes of the UTF-8 text."""
    parts = pieces(docs, 2)
    digest = F.xxhash64("doc_id", "text")
    chunks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", digest.alias("digest"),
                         F.pmod(digest, F.lit(parts)).cast("int").alias("chunk")).groupBy("chunk")

    def ask_anchors(table: pa.Table) -> pa.Table:
        return Chunk(table, parts).ask_anchors()

    def ask_texts(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, parts)
        chunk.learn_anchors(answers)
        return chunk.ask_texts()

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, parts)
        about_texts = pa.compute.greater_equal(answers["part"], parts)
        chunk.learn_anchors(answers.filter(pa.compute.invert(about_texts)))
        texts = answers.filter(about_texts)
        return chunk.remove(texts.set_column(1, "part", pa.compute.subtract(texts["part"], pa.scalar(parts, pa.int32()))))

    answer = "chunk int, part int, answer binary"
    recur = chunks.applyInArrow(ask_anchors, "part int, chunk int, anchors binary, several binary").groupBy("part").applyInArrow(
        recurring, answer)
    owners = chunks.cogroup(recur.groupBy("chunk")).applyInArrow(
        ask_texts, "part int, chunk int, docs binary, sizes binary, texts binary").groupBy("part").applyInArrow(earlier_owners, answer)
    both = recur.union(owners.withColumn("part", F.col("part") + F.lit(parts)).select("chunk", "part", "answer"))
    return chunks.cogroup(both.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")
