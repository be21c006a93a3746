"""Token ids of a corpus in wavelet-matrix files.

Documents are tokenised in ascending id order and their ids, each document
closed by an end id, are stored as wavelet matrices: one bit-plane per binary
digit of the ids, each plane holding the ids stably sorted by the higher
digits. With counts of set bits at regular steps, a file answers without
unpacking: which id stands at a place, how often an id occurs before a place,
and where its k-th occurrence is.

A corpus is a Parquet dataset with one row per shard of at most about
``SHARD_TOKENS`` ids (more only for a single longer document): ``shard``,
``part``, ``n_tokens`` and the matrix in ``payload`` with the documents' ids
and lengths beside it. Spark writes it, so any storage works and a task that
runs twice leaves one copy.

The tokenizer must lower-case and never merge across white space, as word-level
BPE does; each different word is then tokenised once and its ids are kept.

Defined cases: a null or empty text is its end id alone; rows with equal
``doc_id`` follow each other; an empty table gives an empty corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import pieces, stored
from roadpulse.llm.textarrays import slices, take_words, word_hashes, word_spans

END_ID = 1
SHARD_TOKENS = 1 << 22
#: Different words that the tokenizer takes in one call.
WORDS_A_CALL = 2000
#: Words whose ids a process keeps.
MOST_KNOWN = 1 << 20
STEP = 512  # bits between two stored counts
#: ASCII bytes: 1 for letters, 2 for punctuation other than the apostrophe.
_KIND = np.array([1 if chr(c).isalpha() else 2 if 32 < c < 127 and not chr(c).isalnum() and c != 39 else 0
                  for c in range(128)] + [0] * 128, np.int8)
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


class WaveletMatrix:
    """A sequence of ids below ``2 ** depth`` as bit-planes, highest digit first."""

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes, self.depth = n, planes, len(planes)
        per_step = np.bitwise_count(planes.reshape(self.depth, -1, STEP // 8).view(np.uint64)).sum(axis=2, dtype=np.int64)
        self.ones = np.concatenate([np.zeros((self.depth, 1), np.int64), np.cumsum(per_step, axis=1)], axis=1)
        self.zeros = n - self.ones[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray, depth: int) -> WaveletMatrix:
        planes = np.zeros((depth, (len(ids) // STEP + 1) * STEP // 8), np.uint8)
        for level in range(depth):
            bits = (ids >> (depth - 1 - level)) & 1 == 1
            packed = np.packbits(bits)
            planes[level, :len(packed)] = packed
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.depth], np.int64).tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, depth = np.frombuffer(data, np.int64, 2)
        return cls(int(n), np.frombuffer(data, np.uint8, offset=16).reshape(int(depth), -1))

    def bit(self, level: int, i: int) -> int:
        return int(self.planes[level, i >> 3] >> (7 - (i & 7))) & 1

    def ones_before(self, level: int, i: int) -> int:
        step = i // STEP
        tail = np.unpackbits(self.planes[level, step * STEP // 8:(i + 7) // 8])[:i - step * STEP]
        return int(self.ones[level, step]) + int(tail.sum())

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level in range(self.depth):
            bit, ones = self.bit(level, i), self.ones_before(level, i)
            value = value << 1 | bit
            i = int(self.zeros[level]) + ones if bit else i - ones
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        low, high = 0, stop
        for level in range(self.depth):
            a, b = self.ones_before(level, low), self.ones_before(level, high)
            low, high = ((int(self.zeros[level]) + a, int(self.zeros[level]) + b)
                         if value >> (self.depth - 1 - level) & 1 else (low - a, high - b))
        return low, high

    def rank(self, value: int, stop: int) -> int:
        """How often the id occurs before place ``stop``."""
        low, high = self._range(value, stop)
        return high - low

    def select(self, value: int, k: int) -> int:
        """The place of the id's occurrence number ``k``, from 0."""
        low, high = self._range(value, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in reversed(range(self.depth)):
            one = value >> (self.depth - 1 - level) & 1
            i = self._find(level, i - int(self.zeros[level]) if one else i, one)
        return i

    def _find(self, level: int, k: int, one: int) -> int:
        """The place of the plane's set (or clear) bit number ``k``."""
        before = self.ones[level] if one else np.arange(len(self.ones[level])) * STEP - self.ones[level]
        step = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, step * STEP // 8:(step + 1) * STEP // 8])
        return step * STEP + int(np.flatnonzero(bits == one)[k - int(before[step])])

    def ids(self) -> np.ndarray:
        """The whole sequence: the last order, undone plane by plane."""
        values = np.zeros(self.n, np.uint32)
        for level in reversed(range(self.depth)):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            back = np.empty(self.n, np.uint32)
            zeros = int(self.zeros[level])
            back[~bits] = values[:zeros]
            back[bits] = values[zeros:] | np.uint32(1 << (self.depth - 1 - level))
            values = back
        return values


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, cut where ASCII letters and punctuation meet: the tokenizer never
    joins those either. Apostrophes stay, as it knows endings that have one."""
    starts, ends, _ = word_spans(data, offsets)
    letter, mark = _KIND[data] == 1, _KIND[data] == 2
    cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    cut = np.setdiff1d(cut, starts, assume_unique=True)
    starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, offsets)


def encode_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, and how many each has."""
    coded = tokenizer.encode_batch([words[k:k + WORDS_A_CALL] for k in range(0, len(words), WORDS_A_CALL)],
                                   is_pretokenized=True, add_special_tokens=False)
    of = [np.array(x.word_ids, np.int64) + k * WORDS_A_CALL for k, x in enumerate(coded)]
    return (np.array([i for x in coded for i in x.ids], np.uint32),
            np.bincount(np.concatenate(of), minlength=len(words)) if of else np.zeros(0, np.int64))


class KnownWords:
    """A tokenizer and the ids of the words it has met, so that a process
    tokenises a word once for all the texts it gets. Past ``MOST_KNOWN`` words
    it starts anew."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # the bare model is all that words of lower-case ASCII letters need
        self.plain = Tokenizer(self.tokenizer.model)
        self.depth = max(self.tokenizer.get_vocab_size() - 1, END_ID).bit_length()
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([END_ID], np.uint32)

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenise those of some different words, given in order of their
        hashes, that are not known yet."""
        if len(self.hashes) + len(hashes) > MOST_KNOWN:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        odd = np.concatenate([[0], np.cumsum(_KIND[data] != 1)])
        bare = odd[ends[new]] == odd[starts[new]]
        for tokenizer, chosen in ((self.plain, new[bare]), (self.tokenizer, new[~bare])):
            words = [w.decode("utf-8", "replace") for w in take_words(data, starts[chosen], ends[chosen]).to_pylist()]
            ids, sizes = encode_words(tokenizer, words)
            at = np.searchsorted(self.hashes, hashes[chosen])
            self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at, sizes)
            self.hashes = np.insert(self.hashes, at, hashes[chosen])
            self.ids = np.concatenate([self.ids, ids])


@lru_cache(1)
def known_words(tokenizer_file: str) -> KnownWords:
    """What this process knows of the tokenizer that it works with."""
    return KnownWords(tokenizer_file)


def encode_texts(known: KnownWords, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, ids per row) for slices of texts, end ids included."""
    for row, data, offsets in slices(texts, 8 << 20):
        data = _FOLD[data]
        starts, ends, firsts = word_pieces(data, offsets)
        hashes, example, which = np.unique(word_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        known.learn(hashes, data, starts[example], ends[example])
        at = np.searchsorted(known.hashes, hashes)
        # the end id stands first among the known ids
        begins, sizes = np.append(known.begins[at], 0), np.append(known.sizes[at], 1)
        which = np.insert(which, firsts[1:], len(hashes))
        lengths = sizes[which]
        stops = np.cumsum(lengths)
        ids = known.ids[np.repeat(begins[which] - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)]
        rows = stops[firsts[1:] + np.arange(len(firsts) - 1)]
        yield row, ids, np.diff(rows, prepend=0)


def write_corpus(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenises and writes all documents; returns the dataset as read back."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = known_words(tokenizer_file)
        shard, part, held = TaskContext.get().partitionId(), 0, []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([part], pa.int32()), pa.array([len(ids)], pa.int64()),
                pa.array([np.concatenate([x[0] for x in held]).tolist()], pa.list_(pa.int64())),
                pa.array([np.concatenate([x[2] for x in held]).tolist()], pa.list_(pa.int64())),
                pa.array([WaveletMatrix.build(ids, known.depth).to_bytes()], pa.binary())],
                ["shard", "part", "n_tokens", "doc_ids", "lengths", "payload"])

        for batch in batches:
            keys = np.array(batch.column("doc_id").to_pylist(), object)
            for row, ids, lengths in encode_texts(known, batch.column("text")):
                if held and sum(len(x[1]) for x in held) + len(ids) > SHARD_TOKENS:
                    yield closed()
                    part, held = part + 1, []
                held.append((keys[row:row + len(lengths)], ids.astype(np.uint32), lengths))
        if held:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(pieces(docs, 8), "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "shard int, part int, n_tokens long, doc_ids array<long>, "
                                            "lengths array<long>, payload binary"), "tokens")


def read_corpus(corpus: DataFrame) -> DataFrame:
    """One row per document, decoded from the files: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in range(batch.num_rows):
                keys, lengths = batch.column("doc_ids")[x].values, batch.column("lengths")[x].values.to_numpy()
                ids = WaveletMatrix.from_bytes(batch.column("payload")[x].as_buffer()).ids().astype("<u4")
                stops = np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(stops, lengths)]
                yield pa.RecordBatch.from_arrays([keys, pa.array(batch.column("before")[x].as_py() + stops - lengths),
                                                  pa.array(lengths), pa.array(sums, pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    sizes = corpus.select(F.col("shard"), F.col("part"), "n_tokens")
    before = sizes.select("shard", "part", (F.sum("n_tokens").over(Window.orderBy("shard", "part")) - F.col("n_tokens")).alias("before"))
    return corpus.join(F.broadcast(before), ["shard", "part"]).select("before", "doc_ids", "lengths", "payload").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    return read_corpus(write_corpus(docs, tokenizer_file))
