"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents link when their sets of distinct five-word shingles share at
least 80 % of their union. The join finds every linked group without comparing
all pairs:

1. Documents with equal sets form a class; its smallest id stands for it.
2. Shingles have one global order, rare before frequent. Linked documents must
   share a shingle in their prefixes, and at least ``k`` shingles if both
   prefixes are ``k - 1`` longer. Each document picks the ``k`` whose estimated
   candidates cost least: documents full of common passages take longer
   prefixes and so need more shared shingles before anyone compares them.
   The sizes of both sets fix how many shingles a link needs, so for each pair
   only the places in that order count from which so many can still follow.
3. Within the documents that share a prefix shingle, the smallest id is
   compared first. What links to it is one component and needs no comparison
   inside; only pairs that still lie in different components follow.
   Every set has a sketch that tells at least how many shingles two sets differ
   in; pairs that differ too much are never made.
4. Candidates are verified on their whole sets.

Defined cases: lower-cased A-Z; texts of one to four words have their whole
word sequence as the only shingle; null, empty and blank texts have no
shingles and stay alone; rows that share a ``doc_id`` count as one document;
rows without one get no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored
from roadpulse.llm.graph import components
from roadpulse.llm.textarrays import mixed, powers, slices, word_hashes, word_spans

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: Frequent shingles remembered per task and in all; they only guide the order.
FREQUENT = 1 << 14
#: Bits of a sketch at most; it then tells less of larger sets.
WIDEST_SKETCH = 1 << 14
#: Longest extension of a prefix.
MOST_SHARED = 6
#: Cost of comparing a candidate, in prefix entries written.
COMPARE_COST = 4.0


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every text."""
    steps = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS)[:SHINGLE_WORDS]
    for row, data, offsets in slices(texts):
        starts, ends, firsts = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        full = max(0, len(words) - SHINGLE_WORDS + 1)
        rolled = np.zeros(full, np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += words[k:k + full] * steps[k]
        rolled = mixed(rolled)
        for i in range(len(firsts) - 1):
            a, b = firsts[i], firsts[i + 1]
            if b - a >= SHINGLE_WORDS:
                yield row + i, np.unique(rolled[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield row + i, mixed((words[a:b] * steps[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield row + i, words[:0]


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set it links to."""
    return (THRESHOLD_PERCENT * n + 99) // 100


def signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def digest(s: np.ndarray) -> np.uint64:
    """The same value for equal sets only."""
    return mixed(s + np.uint64(len(s))).sum()


def sketch(s: np.ndarray) -> np.ndarray:
    """One bit for each value of the hashes' last digits, at least as many as
    there are shingles: whether an odd number of shingles has it. A shingle that
    only one of two sets has changes one bit at most."""
    width = min(max(64, 1 << (len(s) - 1).bit_length()), WIDEST_SKETCH)
    odd = np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def sketch_distance(x: Column, y: Column) -> Column:
    """In how many bits two sketches differ. The wider of two is folded: its
    halves together are the sketch of half the width."""
    width = F.least(F.size(x), F.size(y))
    x, y = (F.when(F.size(z) == width, z).otherwise(F.zip_with(
        F.slice(z, 1, width), F.slice(z, width + 1, width), lambda a, b: a.bitwiseXOR(b))) for z in (x, y))
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, k: n + k)


def summaries(docs: DataFrame) -> DataFrame:
    """One pass over the texts: per document its set's size, digest and sketch,
    and per task its most frequent shingles (rows with ``shingle``)."""

    names, sketches_of = ["doc_id", "n", "digest", "sketch", "shingle"], pa.list_(pa.int64())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            sizes, digests, held = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64), []
            sketches = []
            for row, s in shingle_sets(batch.column("text")):
                sizes[row], digests[row] = len(s), digest(s)
                held.append(s)
                sketches.append(sketch(s) if len(s) else s.view(np.int64))
            seen, n = np.unique(np.concatenate(held), return_counts=True)
            often = n > 2
            known, which = np.unique(np.concatenate([known, seen[often]]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, n[often]]), len(known)).astype(np.int64)
            if len(known) > FREQUENT:
                top = np.sort(np.argpartition(counts, -FREQUENT)[-FREQUENT:])
                known, counts = known[top], counts[top]
            ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            sketches = pa.ListArray.from_arrays(ends, np.concatenate([*sketches, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(signed(digests)), sketches,
                                              pa.nulls(batch.num_rows, pa.int64())], names)
        none = pa.nulls(len(known), pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.array(counts), none, pa.nulls(len(known), sketches_of), pa.array(signed(known))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        summarise, "doc_id long, n long, digest long, sketch array<long>, shingle long")


def chosen_prefix(s: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set in the global order, and how many shingles a
    candidate must share with it."""
    overlap = least_overlap(len(s))
    shortest = len(s) - overlap + 1
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
        often = np.where(frequent[at] == s, counts[at], 0)
        if often.any():
            order = np.lexsort((s, often))
            s, often = s[order], often[order]
            most = min(MOST_SHARED, overlap)
            others = np.cumsum(often)[shortest - 1:shortest - 1 + most]
            k = 1 + int(np.argmin(np.arange(most) + COMPARE_COST * others / np.arange(1, most + 1)))
            return s[:shortest - 1 + k], k
    return s[:shortest], 1


def prefixes(docs: DataFrame, frequent: pa.Table) -> DataFrame:
    """``shingle, doc_id, digest, n, shared, place``: the entries of all prefixes."""
    hashes = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[order], frequent["n"].to_numpy()[order]))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, sizes, needs, parts = [], [], [], [], []
            for row, s in shingle_sets(batch.column("text")):
                if len(s):
                    part, k = chosen_prefix(s, *shared.value)
                    rows.append(row), digests.append(digest(s)), sizes.append(len(s)), needs.append(k), parts.append(part)
            if parts:
                lengths = [len(p) for p in parts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(np.concatenate(parts))), batch.column("doc_id").take(pa.array(np.repeat(rows, lengths))),
                    pa.array(signed(np.repeat(digests, lengths))),
                    pa.array(np.repeat(sizes, lengths).astype(np.int32)), pa.array(np.repeat(needs, lengths).astype(np.int32)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))],
                    ["shingle", "doc_id", "digest", "n", "shared", "place"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(emit, "shingle long, doc_id long, digest long, n int, shared int, place int")


def packed_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: whole sets, eight bytes each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [s.tobytes() for _, s in shingle_sets(batch.column("text"))], pa.binary())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, "doc_id long, shingles binary")


def linked_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough for a link. Only the
    documents that occur in a pair have their sets shuffled, once for both sides;
    sets grow with the input, so neither join may broadcast them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                linked.append(100 * both >= THRESHOLD_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    named = stored(named, "compared-ids")
    sets = packed_sets(docs.select("doc_id", "text").join(named, "doc_id", "left_semi")).dropDuplicates(["doc_id"])
    left, right = (sets.withColumnsRenamed({"doc_id": k, "shingles": v}) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``."""
    facts = stored(summaries(docs), "shingle-facts")
    documents = facts.where("shingle is null").select("doc_id", "n", "digest")
    frequent = (facts.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow())
    classes = stored(documents.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("rep")), "shingle-classes")
    member = stored(documents.join(classes, ["digest", "n"], "left").select("doc_id", "n", "rep"), "shingle-members")

    classed = one_of_each_class(shared_by_several(prefixes(docs, frequent), "digest"))
    first = F.min(F.struct("doc_id", "n", "shared", "place")).over(Window.partitionBy("shingle"))
    met = stored(compared_again(shared_by_several(classed.withColumn("first", first), "doc_id")), "shared-prefixes")
    sketches = facts.where("n > 0").join(met.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sketches = stored(sketches.select("doc_id", "sketch", F.col("n").cast("int").alias("n")), "sketches")

    pairs = met.select(F.col("first").alias("x"), F.struct("doc_id", "n", "shared", "place").alias("y"))
    pairs = sharing_enough(pairs.where((F.col("x.doc_id") < F.col("y.doc_id")) & may_link()))
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.struct("sketch", "n").alias(f"of_{side}")), side)
    close = sketch_distance(F.col("of_a.sketch"), F.col("of_b.sketch")) <= most_differing(F.col("of_a.n"), F.col("of_b.n"))
    tried = stored(pairs.where(close).select("a", "b"), "first-candidates")
    links = stored(linked_pairs(tried, docs), "first-links")

    joined = components(links)
    placed = met.where("again").drop("first", "again").join(joined, met.doc_id == joined.node, "left")
    placed = placed.withColumn("c", F.coalesce("component", "doc_id")).drop("node", "component")
    placed = shared_by_several(placed, "c").join(sketches.drop("n"), "doc_id")
    close = sketch_distance(F.col("x.sketch"), F.col("y.sketch")) <= most_differing(F.col("x.n"), F.col("y.n"))
    across = sharing_enough(placed.alias("x").join(placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (
        F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.c") != F.col("y.c")) & may_link() & close))
    later = linked_pairs(stored(across.join(tried, ["a", "b"], "left_anti"), "later-candidates"), docs)
    final = components(links.union(later))
    return member.join(final, member.rep == final.node, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id"))


def shared_by_several(entries: DataFrame, what: str) -> DataFrame:
    """The prefix entries whose shingle occurs with different values of a column."""
    same = Window.partitionBy("shingle")
    return entries.withColumns({"low": F.min(what).over(same), "high": F.max(what).over(same)}).where(
        "low < high").drop("low", "high")


def one_of_each_class(entries: DataFrame) -> DataFrame:
    """Equal sets have equal prefixes: of their entries, those of the smallest
    document stay. They lie together already, dealt by shingle."""
    return entries.groupBy("shingle", "digest", "n", "shared", "place").agg(F.min("doc_id").alias("doc_id")).drop("digest")


def compared_again(met: DataFrame) -> DataFrame:
    """Adds ``again``: whether an entry can still bring a new pair once all others of
    its shingle were compared with the ``first``. Where the first needs only one
    common shingle, that settled all its pairs."""
    same = Window.partitionBy("shingle")
    settled = (F.struct("doc_id", "n", "shared", "place") == F.col("first")) & (F.col("shared") == 1)
    left = F.when(~settled, F.col("doc_id"))
    return met.withColumns({"low": F.min(left).over(same), "high": F.max(left).over(same)}).withColumn(
        "again", ~settled & (F.col("low") < F.col("high"))).drop("low", "high")


def least_common(n: Column, m: Column) -> Column:
    """Shingles that linked sets of these sizes share at least."""
    return F.ceil(THRESHOLD_PERCENT * (n + m) / (100 + THRESHOLD_PERCENT) - 1e-6)


def most_differing(n: Column, m: Column) -> Column:
    """Shingles that only one of two linked sets has, at most."""
    return n + m - 2 * least_common(n, m)


def may_link() -> Column:
    """Whether prefix entries ``x`` and ``y`` of one shingle count for a link. It
    needs ``least`` common shingles, so the k-th of them in the global order has
    ``least - k`` behind it in both sets: only earlier places count."""
    n, m, k = F.col("x.n"), F.col("y.n"), F.least("x.shared", "y.shared")
    least = least_common(n, m)
    early = (F.col("x.place") < n - least + k) & (F.col("y.place") < m - least + k)
    return (100 * F.least(n, m) >= THRESHOLD_PERCENT * F.greatest(n, m)) & early


def sharing_enough(met: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of documents with enough common entries ``x, y``."""
    return met.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(
        F.count(F.lit(1)).alias("common"), F.max(F.least("x.shared", "y.shared")).alias("k")).where("common >= k").select("a", "b")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    kept = stored(near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct(), "kept-ids")
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id is null")).select(*docs.columns)
