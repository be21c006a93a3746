"""The documents that fit a text best by their words, found through signatures.

Every document has a Bloom signature of its terms, as wide as it has terms.
Signatures of similar width are stored sideways, bit by bit: one slice per bit,
with a place for each document. A term is present at most where all slices of
its bits are set, which finds it in thousands of documents at once. A term that
occurs 2, 4, 8.. times has a key for each doubling, so slices bound its frequency too.

A search adds up the weights of the terms a document may hold, which is never
less than its score. The documents with the highest such bounds are scored
first, and the last score that would still be listed excludes all documents
with lower bounds. Every other document is scored exactly, from its text.

A term is a run of ASCII letters and digits and of any other characters beyond
ASCII; A-Z equal a-z. Rare terms weigh more, repeated ones less each time, and
long documents need more occurrences (see ``gain``); scores are integers.

Defined cases: null texts and items have no terms and are never listed; rows
without a ``doc_id`` count in the statistics only; rows that share one count
each, and are listed once with the best score; repeated items are one; equal
scores follow their ``doc_id``; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored
from roadpulse.llm.textarrays import mixed, slices, word_hashes, word_spans

LISTED = 10
#: Items searched at once: their terms and weights go to every task.
ITEMS_AT_ONCE = 500
#: Documents scored for each item before any is excluded.
FIRST_SCORED = 50
BITS_A_KEY = 10
PROBES = 3
#: Most bytes of one signature block, and most entries of a table of bounds.
BLOCK_BYTES, BOUND_ENTRIES = 32 << 20, 8 << 20

#: Bytes of terms, lower-cased; all others become spaces.
_TERM_BYTES = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_TERM_BYTES[65:91] += 32
_INDEX = "doc_ids array<long>, lengths array<long>, width long, bits binary"


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, sorted distinct term hashes, occurrences) for every text."""
    for row, data, offsets in slices(texts):
        data = _TERM_BYTES[data]
        starts, ends, firsts = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends, fold=False)
        for i in range(len(firsts) - 1):
            yield row + i, *np.unique(hashes[firsts[i]:firsts[i + 1]], return_counts=True)


def level_keys(terms: np.ndarray, level: int) -> np.ndarray:
    """The keys of terms that occur at least ``2 ** level`` times."""
    return mixed(terms + np.uint64(level)) if level else terms


def bit_places(keys: np.ndarray, width: int) -> np.ndarray:
    """Which bits of a signature the keys set, one row per probe."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([((keys + np.uint64(i) * step) & np.uint64(width - 1)).astype(np.int64) for i in range(PROBES)])


def signatures(docs: DataFrame) -> DataFrame:
    """The index: documents with terms, in blocks of equal signature width."""

    def blocks(ids: pa.Array, width: int, held: list) -> Iterator[pa.RecordBatch]:
        most = max(8, BLOCK_BYTES // width)
        for at in range(0, len(held), most):
            part = held[at:at + most]
            bits = np.zeros((width, len(part)), bool)
            for i, (_, _, keys) in enumerate(part):
                bits[bit_places(keys, width), i] = True
            yield pa.RecordBatch.from_arrays([
                pa.array([ids.take(pa.array([row for row, _, _ in part])).to_pylist()], pa.list_(pa.int64())),
                pa.array([[n for _, n, _ in part]], pa.list_(pa.int64())), pa.array([width], pa.int64()),
                pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["doc_ids", "lengths", "width", "bits"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_width: dict[int, list] = {}
            for row, terms, counts in term_counts(batch.column("text")):
                if len(terms):
                    keys = np.concatenate([level_keys(terms[counts >= 1 << k], k) for k in range(int(counts.max()).bit_length())])
                    width = 1 << (BITS_A_KEY * len(keys) - 1).bit_length()
                    by_width.setdefault(width, []).append((row, int(counts.sum()), keys))
            for width, held in by_width.items():
                yield from blocks(batch.column("doc_id"), width, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, _INDEX)


def holders(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of a sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, terms, _ in term_counts(batch.column("text")):
                found += frequencies(vocabulary, terms, np.ones(len(terms), np.int64))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["term", "n"])

    total = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row.term] = row.n
    return total


def frequencies(vocabulary: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of a document's terms, laid out as the vocabulary."""
    if not len(terms):
        return np.zeros(len(vocabulary), np.int64)
    at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
    return np.where(terms[at] == vocabulary, counts[at], 0)


class Search:
    """Items to search for, with what scoring needs to know of the corpus."""

    def __init__(self, texts: list[str | None], docs: DataFrame, n_docs: int, n_terms: int):
        found = [(terms, counts) for _, terms, counts in term_counts(pa.array(texts, pa.string()))]
        self.vocabulary = np.unique(np.concatenate([terms for terms, _ in found]))
        df = holders(docs, self.vocabulary)
        self.n_docs, self.n_terms, self.n_items = n_docs, n_terms, len(texts)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        # entry by entry: item, place of the term in the vocabulary, weight times repeats
        self.item = np.repeat(np.arange(len(texts)), [len(terms) for terms, _ in found])
        self.term = np.searchsorted(self.vocabulary, np.concatenate([terms for terms, _ in found]))
        self.weight = weight[self.term] * np.concatenate([counts for _, counts in found])

    def gain(self, tf: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """What occurrences of a term add in a document of ``n`` terms, before
        the term's weight: near 1,000,000 for many of them."""
        m = 25 + 75 * n * self.n_docs // self.n_terms
        return 1_000_000_000 * tf // (1000 * tf + 8 * m)

    def scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The exact score of a document for every item."""
        gains = self.gain(frequencies(self.vocabulary, terms, counts), int(counts.sum()))
        return np.array([0] * self.n_items) if not len(self.item) else self._sums(self.weight * gains[self.term])

    def _sums(self, entries: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(entries)])
        edges = np.searchsorted(self.item, np.arange(self.n_items + 1))
        return upto[edges[1:]] - upto[edges[:-1]]

    def bounds(self, index: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(doc_ids, bounds by item and document) for parts of the index."""
        weights = np.zeros((self.n_items, len(self.vocabulary)), np.float32)
        weights[self.item, self.term] = self.weight
        most = max(8, BOUND_ENTRIES // max(1, len(self.vocabulary)) // 8 * 8)
        for batch in index:
            for x in range(batch.num_rows):
                ids = np.array(batch.column("doc_ids")[x].as_py(), object)
                lengths = batch.column("lengths")[x].values.to_numpy()
                width = batch.column("width")[x].as_py()
                bits = np.frombuffer(batch.column("bits")[x].as_buffer(), np.uint8).reshape(width, -1)
                for at in range(0, len(ids), most):
                    n = lengths[at:at + most]
                    yield ids[at:at + most], weights @ self._most_gained(bits[:, at // 8:(at + most) // 8], n, width)

    def _most_gained(self, bits: np.ndarray, n: np.ndarray, width: int) -> np.ndarray:
        """The most that each term can add in each document."""
        gained = np.zeros((len(self.vocabulary), len(n)), np.float32)
        held, before, level = None, 0, 0
        while 1 << level <= n.max():
            probes = [bits[p] for p in bit_places(level_keys(self.vocabulary, level), width)]
            held = reduce(np.bitwise_and, probes if held is None else [held, *probes])
            if not held.any():
                break
            # rounding in the sums stays far below the added share
            most = self.gain(np.minimum((2 << level) - 1, n), n) * 1.0001 + 1
            gained += np.unpackbits(held, axis=1, count=len(n)) * (most - before).astype(np.float32)
            before, level = most, level + 1
        return gained


def most_promising(index: DataFrame, search: Search) -> DataFrame:
    """``doc_id`` of the documents with the highest bounds for any item."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, best = np.zeros((search.n_items, 0), object), np.zeros((search.n_items, 0), np.float32)
        for some, bounds in search.bounds(batches):
            ids = np.concatenate([ids, np.broadcast_to(some, bounds.shape)], axis=1)
            best = np.concatenate([best, bounds], axis=1)
            if best.shape[1] > FIRST_SCORED:
                top = np.argpartition(best, -FIRST_SCORED, axis=1)[:, -FIRST_SCORED:]
                ids, best = np.take_along_axis(ids, top, 1), np.take_along_axis(best, top, 1)
        items = np.repeat(np.arange(search.n_items), best.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids.ravel().tolist(), pa.int64()), pa.array(best.ravel())],
                                         ["item", "doc_id", "bound"])

    found = index.mapInArrow(pick, "item long, doc_id long, bound float").where("doc_id is not null and bound > 0")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id"))
    return found.withColumn("place", place).where(F.col("place") <= FIRST_SCORED).select("doc_id").distinct()


def not_excluded(index: DataFrame, search: Search, least: np.ndarray) -> DataFrame:
    """``doc_id`` of the documents whose bound for some item reaches the least
    score that could be listed for it."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in search.bounds(batches):
            open_to = (bounds >= least[:, None]).any(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[open_to].tolist(), pa.int64())], ["doc_id"])

    return index.mapInArrow(keep, "doc_id long").where("doc_id is not null").distinct()


def scored(docs: DataFrame, chosen: DataFrame, search: Search, least: np.ndarray) -> DataFrame:
    """``item, doc_id, score, rank`` of the chosen documents' highest scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, found = [], [], []
            for row, terms, counts in term_counts(batch.column("text")):
                scores = search.scores(terms, counts)
                good = np.flatnonzero(scores >= least)
                rows.append(np.full(len(good), row)), items.append(good), found.append(scores[good])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(items)), batch.column("doc_id").take(
                    pa.array(np.concatenate(rows))), pa.array(np.concatenate(found))], ["item", "doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id", "left_semi")
    best = texts.mapInArrow(score, "item long, doc_id long, score long").groupBy("item", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= LISTED)


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``LISTED`` best documents for every
    item, fewer if fewer share a term with it."""
    spark = docs.sparkSession
    index = stored(signatures(docs), "term-signatures")
    n_docs, n_terms = index.agg(F.coalesce(F.sum(F.size("lengths")), F.lit(0)), F.coalesce(F.sum(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = stored(items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct(), "search-items").toLocalIterator()
    while n_docs and (some := list(islice(asked, ITEMS_AT_ONCE))):
        search = Search([r.text for r in some], docs, n_docs, n_terms)
        least = np.ones(len(some), np.int64)
        first = scored(docs, stored(most_promising(index, search), "first-scored"), search, least)
        for row in first.where(F.col("rank") == LISTED).collect():
            least[row.item] = row.score
        found = scored(docs, stored(not_excluded(index, search, least), "not-excluded"), search, least)
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(some)], "item long, item_id long")
        results = results.union(stored(found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"), "best-documents"))
    return results
