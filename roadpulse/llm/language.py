"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become lower-cased code points; their 1-, 2- and 3-grams are hashed into
a fixed number of buckets. Spark sums bucket counts per language over all
training rows, and the log-probability matrix is broadcast: 128 KB a language,
in blocks of ``BLOCK`` languages. Each block passes the texts on with the best
language so far. A text's score for a language is the sum of its n-grams'
log-probabilities, taken for a slice of texts at once.

Defined cases: a null text, or one without a letter, is ``und`` with score 0;
bytes that are not UTF-8 count as replacement characters; rows without a
language do not train; without any training row everything is
``und``; equal rows get equal answers; ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored
from roadpulse.llm.textarrays import slices

BUCKETS = 1 << 15
#: Languages scored, and counted by a task, at a time.
BLOCK = 128
UNDETERMINED = "und"
_LOWER = np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x590)], np.uint32)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1, 2, 3 the bucket of the n-gram at each code point (``BUCKETS``
    where it would cross into the next text), and the texts' offsets."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    ends = heads[offsets]
    codes = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes)
    grams, sums = [], np.zeros(len(codes), np.uint32)
    for n in range(3):
        sums[:len(codes) - n] += codes[n:] * np.uint32((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)[n])
        spread = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        bucket = (spread >> np.uint32(17)).astype(np.int32)
        for k in range(1, n + 1):
            over = ends[1:] - k
            bucket[over[over >= ends[:-1]]] = BUCKETS
        grams.append(bucket)
    return grams, ends


class Block(NamedTuple):
    """Some languages with their log-probabilities per bucket and their priors."""
    langs: list[str]
    logs: np.ndarray
    priors: np.ndarray


def train(labelled: DataFrame) -> list[Block]:
    """The model from rows ``text, lang``."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    documents = {x.lang: x["count"] for x in known.groupBy("lang").count().collect()}
    if not documents:
        return []

    def rows_of(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
        buckets = [np.flatnonzero(n[:BUCKETS]) for n in totals.values()]
        langs = np.repeat(np.array(list(totals), object), [len(x) for x in buckets])
        counts = [n[x] for n, x in zip(totals.values(), buckets)]
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([np.zeros(0, int), *buckets])),
                                           pa.array(np.concatenate([np.zeros(0, int), *counts]))], ["lang", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, lang = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for row, data, offsets in slices(batch.column("text")):
                grams, ends = gram_buckets(data, offsets)
                of = np.repeat(lang[row:row + len(ends) - 1], np.diff(ends))
                for k in np.unique(of):
                    own = of == k
                    if langs[k] not in totals:
                        if len(totals) == BLOCK:
                            yield rows_of(totals)
                            totals = {}
                        totals[langs[k]] = np.zeros(BUCKETS + 1, np.int64)
                    for g in grams:
                        totals[langs[k]] += np.bincount(g[own], minlength=BUCKETS + 1)
        yield rows_of(totals)

    summed = stored(known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "gram-counts")
    names, model = sorted(documents), []
    for i in range(0, len(names), BLOCK):
        langs = names[i:i + BLOCK]
        part = summed.where(F.col("lang").between(langs[0], langs[-1])).toArrow()
        counts = np.ones((BUCKETS, len(langs)))
        place = {x: k for k, x in enumerate(langs)}
        counts[part["bucket"].to_numpy(), [place[x] for x in part["lang"].to_pylist()]] += part["n"].to_numpy()
        logs = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        priors = np.log([documents[x] for x in langs]) - np.log(sum(documents.values()))
        model.append(Block(langs, np.vstack([logs, np.zeros((1, len(langs)), np.float32)]), priors))
    return model


def identify(docs: DataFrame, model: list[Block]) -> DataFrame:
    """``doc_id, held_out`` as given, with ``lang_pred`` and its posterior ``score``."""
    kind = dict(docs.dtypes)["doc_id"]
    # best: the log-probability of the best language so far; total: of all together
    rows = docs.select("doc_id", "held_out", "text", F.lit(UNDETERMINED).alias("lang_pred"),
                       *[F.lit(float("-inf")).alias(c) for c in ("best", "total")])
    for block in model:
        rows = rows.mapInArrow(scorer(docs.sparkSession.sparkContext.broadcast(block)),
                               f"doc_id {kind}, held_out boolean, text string, lang_pred string, best double, total double")
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model))
    return rows.select("doc_id", "held_out", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(known, F.exp(F.col("best") - F.col("total"))).otherwise(0.0).alias("score"))


def scorer(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix, priors = shared.value
        columns = [np.ascontiguousarray(matrix[:, k]) for k in range(len(langs))]
        names = np.array(langs, object)
        for batch in batches:
            totals = np.tile(priors, (batch.num_rows, 1))
            for row, data, offsets in slices(batch.column("text")):
                grams, ends = gram_buckets(data, offsets)
                full = np.flatnonzero(np.diff(ends))
                if len(full):
                    for k, column in enumerate(columns):
                        logs = column[grams[0]]
                        for g in grams[1:]:
                            logs += column[g]
                        totals[row + full, k] += np.add.reduceat(logs, ends[full], dtype=np.float64)
            own, before = totals.max(axis=1), batch.column("best").to_numpy()
            every = np.logaddexp(batch.column("total").to_numpy(), own + np.log(np.exp(totals - own[:, None]).sum(axis=1)))
            name = np.where(own > before, names[totals.argmax(axis=1)], np.array(batch.column("lang_pred").to_pylist(), object))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "held_out", "text")], pa.array(name, pa.string()),
                                              pa.array(np.maximum(own, before)), pa.array(every)], batch.schema.names)
    return score


def predict_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Learns from the rows outside one fold of ids and predicts every row."""
    place = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    # offsets of code points need valid UTF-8; other bytes become replacement characters
    rows = docs.select("doc_id", F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string").alias("lang"), (place == fold).alias("held_out"))
    return identify(rows, train(rows.where(~F.col("held_out")).select("text", "lang")))
