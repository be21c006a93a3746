"""A hierarchical Pitman-Yor language model over words, and its scores.

Each token sits in the restaurant of its context, the word right before it; a
text's first word follows the end of another. Previous words are hashed to
``CONTEXTS`` restaurants, enough that frequent words rarely share one. All of
them share one parent, whose own customers are the tables opened below it, and
the parent's base is a letter model (restaurants for the last two letters, the
last letter and none), so any word, seen or not, has a probability and all of
them sum to one.

Seating is sampled by Gibbs: given the parent's predictive probabilities, the
customers of each dish are seated anew, dish by dish, one at a time at first
and then in blocks of an eighth of those seated. Scores average the predictive
probabilities of several samples.

Nothing is held whole anywhere. Words are dealt to parts by hash; a chunk of
documents sends its distinct (word, context) pairs with counts to the parts,
which seat them and send probabilities back. What parts share is the number of
customers and tables per context and the letter counts (at most 2**24 cells).

Defined cases: A-Z is lower-cased; a null or blank text is its end token
alone; without training documents every word has its letters' probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import pieces, stored
from roadpulse.llm.textarrays import slices, take_words, word_hashes, word_spans

CONTEXT_BITS = 18
CONTEXTS = 1 << CONTEXT_BITS
BLOCK = 1 << 13  # sums that travel in one row
TRAINING_BYTES = 12 << 20  # text whose pairs are counted at once
STRENGTH = 1.0
LETTER_DISCOUNT = 0.5
SWEEPS = 2
SAMPLES = 3
END = 32  # closes a word's letters
LETTERS = 251  # bytes other than white space, and the end
END_WORD = np.uint64(0x5DEECE66D1234567)


def seat(rng: np.random.Generator, customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Tables that the customers of each dish take; ``opening`` is the weight
    of a new table, against the customers already seated less the discounts."""
    tables, seated = np.minimum(customers, 1), 1
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        block = np.minimum(max(1, seated // 8), customers[waiting] - seated)
        fresh, t = opening[waiting], tables[waiting]
        tables[waiting] = t + rng.binomial(block, fresh / (fresh + seated - discount * t))
        seated += max(1, seated // 8)
        waiting = waiting[customers[waiting] > seated]
    return tables


class LetterModel:
    """Averaged predictive probabilities of a letter after the last two."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        rng, d = np.random.default_rng(7), LETTER_DISCOUNT
        self.known, row = np.unique(cells >> 8, return_inverse=True)
        two = np.zeros((len(self.known), 256), np.int64)
        two[row, cells & 255] = counts
        last = self.known & 255
        p_two, p_one = np.zeros(two.shape), np.zeros((256, 256))
        parent = np.full((256, 256), 1 / LETTERS)
        tables = np.minimum(two, 1)
        for sweep in range(SWEEPS + SAMPLES):
            tables = seat(rng, two.ravel(), ((STRENGTH + d * tables.sum(1, keepdims=True)) * parent[last]).ravel(), d).reshape(two.shape)
            one = np.zeros((256, 256), np.int64)
            np.add.at(one, last, tables)
            t_one = np.minimum(one, 1)
            root = np.full(256, 1 / LETTERS)
            for _ in range(2):
                t_one = seat(rng, one.ravel(), ((STRENGTH + d * t_one.sum(1, keepdims=True)) * root).ravel(), d).reshape(one.shape)
                none = t_one.sum(0)
                t_none = seat(rng, none, np.full(256, (STRENGTH + d * np.count_nonzero(none)) / LETTERS), d)
                root = self.predict(none[None], t_none[None], np.full((1, 256), 1 / LETTERS), d)[0]
            parent = self.predict(one, t_one, root[None], d)
            if sweep >= SWEEPS:
                p_one += parent / SAMPLES
                p_two += self.predict(two, tables, parent[last], d) / SAMPLES
        self.logs = np.log(np.vstack([p_two, p_one])).astype(np.float32)

    @staticmethod
    def predict(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray, discount: float) -> np.ndarray:
        rest = STRENGTH + discount * tables.sum(1, keepdims=True)
        return (customers - discount * tables + rest * parent) / (STRENGTH + customers.sum(1, keepdims=True))

    def log_probabilities(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Of each word, its letters standing one after another in ``text``.
        Logarithms, as those of long words are too small for a float."""
        cells, ends = letter_cells(text, sizes)
        context, letter = cells >> 8, cells & 255
        row = np.minimum(np.searchsorted(self.known, context), max(len(self.known) - 1, 0))
        seen = self.known[row] == context if len(self.known) else np.zeros(len(cells), bool)
        row = np.where(seen, row, len(self.known) + (context & 255))
        return np.add.reduceat(self.logs[row, letter], ends - sizes - 1, dtype=np.float64)


def log_sum(seated: np.ndarray, log_rest: np.ndarray) -> np.ndarray:
    """log(seated + exp(log_rest)), where ``seated`` may be 0."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(seated), log_rest)


def letter_cells(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(two letters before, letter) as one number for every letter and word end."""
    ends = np.cumsum(sizes + 1)
    letters = np.full(ends[-1] if len(ends) else 0, END, np.int64)
    inside = np.ones(len(letters), bool)
    inside[ends - 1] = False
    letters[inside] = text
    before = np.concatenate([[END], letters[:-1]])
    second = np.concatenate([[END, END], letters[:-2]])[:len(letters)]
    second[before == END] = END
    return second << 16 | before << 8 | letters, ends


def planes(x: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on. Most numbers
    are small, so whole runs are zeros, which shuffles compress away."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Words:
    """The tokens of some documents: distinct words (``heads``) and distinct
    pairs of a word's place among them and its context."""

    def __init__(self, table: pa.Table, parts: int):
        self.table, self.parts = table, parts
        tokens, places, sizes, found = [], [], [], 1
        heads, texts = [np.array([END_WORD])], [pa.array([b""], pa.large_binary())]
        for _, data, offsets in slices(table["text"]):
            starts, ends, firsts = word_spans(data, offsets)
            h = word_hashes(data, starts, ends)
            tokens.append(np.insert(h, firsts[1:], END_WORD))
            sizes.append(np.diff(firsts) + 1)
            new, example, which = np.unique(h, return_index=True, return_inverse=True)
            places.append(np.insert(found + which, firsts[1:], 0))
            found += len(new)
            folded = data.copy()
            folded[(folded >= 65) & (folded <= 90)] += 32
            heads.append(new), texts.append(take_words(folded, starts[example], ends[example]))
        self.sizes, tokens = np.concatenate(sizes), np.concatenate(tokens)
        self.heads, first, which = np.unique(np.concatenate(heads), return_index=True, return_inverse=True)
        self.word = which[np.concatenate(places)]
        self.spelled = pa.concat_arrays(texts).take(pa.array(first))
        context = (np.concatenate([[END_WORD], tokens[:-1]]) & np.uint64(CONTEXTS - 1)).astype(np.int64)
        self.pairs, self.which = np.unique(self.word << CONTEXT_BITS | context, return_inverse=True)
        trains = np.repeat(~table["held_out"].to_numpy().astype(bool), self.sizes)
        self.counts = np.bincount(self.which[trains], minlength=len(self.pairs))
        self.part = self.of_part(self.heads)

    def of_part(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def of_each_part(self) -> Iterator[tuple[int, slice, slice]]:
        """(part, its words, its pairs)"""
        for p in np.unique(self.part):
            w = np.searchsorted(self.part, (p, p + 1))
            yield int(p), slice(*w), slice(*np.searchsorted(self.pairs, w << CONTEXT_BITS))

    def ask(self, chunk: int) -> pa.Table:
        rows = []
        for p, w, k in self.of_each_part():
            words = self.spelled[w].to_pylist()
            rows.append((p, chunk, *pair_columns(self.pairs[k] - (w.start << CONTEXT_BITS), self.counts[k], len(words)),
                         planes(self.heads[w]), planes(np.array([len(x) for x in words], np.uint32)), b"".join(words)))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), ASKED.types)], schema=ASKED)

    def scores(self, answers: pa.Table, tokens: int, words: int) -> pa.Table:
        logs, counts = np.zeros(len(self.pairs)), np.zeros(len(self.heads), np.int64)
        told = {p: (a, c) for p, a, c in zip(*(answers[x].to_pylist() for x in ("part", "logs", "counts")))}
        for p, w, k in self.of_each_part():
            logs[k], counts[w] = from_planes(told[p][0], np.float32), from_planes(told[p][1], np.uint32)
        starts = np.cumsum(self.sizes) - self.sizes
        base = np.log10((counts + 1) / (tokens + words + 1))
        sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64)[self.word], base[self.word], logs[self.which])]
        n = len(self.sizes)
        return pa.table([self.table["doc_id"], self.table["held_out"], pa.array(self.sizes), pa.array(sums[0]),
                         pa.array(np.full(n, tokens)), pa.array(sums[1]), pa.array(sums[2])],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def pair_columns(pairs: np.ndarray, counts: np.ndarray, words: int) -> tuple[bytes, bytes, bytes]:
    """Sorted pairs of so many words: pairs per word, their contexts and counts."""
    fans = np.bincount(pairs >> CONTEXT_BITS, minlength=words)
    return tuple(planes(x.astype(np.uint32)) for x in (fans, pairs & (CONTEXTS - 1), counts))


ASKED = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("fans", pa.binary()), ("contexts", pa.binary()),
                   ("counts", pa.binary()), ("heads", pa.binary()), ("sizes", pa.binary()), ("letters", pa.binary())])
ASKED_SQL = "part int, chunk int, fans binary, contexts binary, counts binary, heads binary, sizes binary, letters binary"


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([from_planes(x, kind) for x in table[column].to_pylist()])


class Seats:
    """All (word, context) pairs of one part and their seating."""

    def __init__(self, table: pa.Table):
        self.heads, first, self.asked = np.unique(joined(table, "heads", np.uint64), return_index=True, return_inverse=True)
        pairs = np.repeat(self.asked, joined(table, "fans", np.uint32)) << CONTEXT_BITS | joined(table, "contexts", np.uint32)
        self.pairs, self.which = np.unique(pairs, return_inverse=True)
        self.counts = np.bincount(self.which, joined(table, "counts", np.uint32), len(self.pairs)).astype(np.int64)
        sizes = joined(table, "sizes", np.uint32).astype(np.int64)
        text = joined(table, "letters", np.uint8)
        ends, self.sizes = np.cumsum(sizes)[first], sizes[first]
        inner = np.arange(self.sizes.sum()) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.text = text[np.repeat(ends - self.sizes, self.sizes) + inner]
        self.context, self.word = self.pairs & (CONTEXTS - 1), self.pairs >> CONTEXT_BITS
        self.seen = np.bincount(self.word, self.counts, len(self.heads)).astype(np.int64)
        self.part = table["part"][0].as_py()

    def packed(self) -> pa.Table:
        """The part's training pairs in one row, for the sweeps."""
        k, w = self.counts > 0, self.seen > 0
        place = np.cumsum(w) - 1
        pairs = place[self.word[k]] << CONTEXT_BITS | self.context[k]
        return pa.table([pa.array([x], t) for x, t in zip((
            self.part, 0, *pair_columns(pairs, self.counts[k], int(w.sum())), planes(self.heads[w]),
            planes(self.sizes[w].astype(np.uint32)), self.text[np.repeat(w, self.sizes)].tobytes()), ASKED.types)], schema=ASKED)

    def sweep(self, rng: np.random.Generator, shared: dict, spelled: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, ...]:
        """Seats every dish; returns tables per pair and word, and the logarithm
        of the parent's predictive probability of each word, given ``spelled``,
        that of its letters' probability."""
        d, below = shared["discount"], STRENGTH + shared["discount"] * shared["tables"]
        log_opening = np.log(STRENGTH + d * shared["root_tables"]) + spelled
        opening = np.exp(log_opening)
        total = STRENGTH + shared["tables"].sum()
        customers = np.bincount(self.word, self.counts > 0, len(self.heads)).astype(np.int64)
        for _ in range(rounds):
            root = seat(rng, customers, opening, d)
            parent = (customers - d * root + opening) / total
            tables = seat(rng, self.counts, below[self.context] * parent[self.word], d)
            customers = np.bincount(self.word, tables, len(self.heads)).astype(np.int64)
        root = seat(rng, customers, opening, d)
        return tables, root, log_sum(customers - d * root, log_opening) - np.log(total)

    def answers(self, table: pa.Table, shared: dict, letters: LetterModel) -> pa.Table:
        spelled = letters.log_probabilities(self.text, self.sizes)
        rng, p = np.random.default_rng(self.part), np.full(len(self.pairs), -np.inf)
        d = shared["discount"]
        for _ in range(SAMPLES):
            tables, _, parent = self.sweep(rng, shared, spelled)
            rest = np.log(STRENGTH + d * shared["tables"])[self.context] + parent[self.word]
            p = np.logaddexp(p, log_sum(self.counts - d * tables, rest)
                             - np.log(SAMPLES * (STRENGTH + shared["customers"]))[self.context])
        answers = []
        for x, column in (((p / np.log(10)).astype(np.float32)[self.which], "contexts"), (self.seen.astype(np.uint32)[self.asked], "heads")):
            width = 4 if column == "contexts" else 8
            cuts = np.cumsum([len(y) // width for y in table[column].to_pylist()])[:-1]
            answers.append(pa.array([planes(a) for a in np.split(x, cuts)], pa.binary()))
        return pa.table([table["chunk"], table["part"], *answers], ["chunk", "part", "logs", "counts"])


def totals(seats: DataFrame, shared: dict | None, letters: LetterModel | None, sweep: int) -> dict:
    """One sweep over all parts (none yet without ``shared``) and its sums."""
    sent = seats.sparkSession.sparkContext.broadcast((shared, letters))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = sent.value
        sums = np.zeros(2 * CONTEXTS + BLOCK, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                s = Seats(pa.Table.from_batches([batch.slice(i, 1)]))
                tables, root = np.minimum(s.counts, 1), np.minimum(s.seen, 1)
                if known:
                    tables, root, _ = s.sweep(np.random.default_rng((s.part, sweep)), known, model.log_probabilities(s.text, s.sizes))
                for k, x in enumerate((tables, s.counts)):
                    sums[k * CONTEXTS:(k + 1) * CONTEXTS] += np.bincount(s.context, x, CONTEXTS).astype(np.int64)
                sums[2 * CONTEXTS:][:4] += root.sum(), (s.seen > 0).sum(), (s.counts == 1).sum(), (s.counts == 2).sum()
        blocks = sums.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([planes(x) for x in blocks], pa.binary())], ["block", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(from_planes(x, np.int64) for x in table["sums"].to_pylist())
        return pa.table([table["block"][:1], pa.array([planes(total)], pa.binary())], ["block", "sums"])

    kind = "block long, sums binary"
    got = seats.mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind).toArrow()
    v = np.zeros((2 * CONTEXTS // BLOCK + 1, BLOCK), np.int64)
    for block, sums in zip(got["block"].to_pylist(), got["sums"].to_pylist()):
        v[block] = from_planes(sums, np.int64)
    v = v.ravel()[:2 * CONTEXTS + 4]
    once, twice = int(v[-2]), int(v[-1])
    return {"tables": v[:CONTEXTS], "customers": v[CONTEXTS:2 * CONTEXTS], "root_tables": int(v[-4]), "words": int(v[-3]),
            "discount": min(0.95, max(0.1, once / max(1, once + 2 * twice)))}


def letter_counts(seats: DataFrame) -> LetterModel:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                s = Seats(pa.Table.from_batches([batch.slice(i, 1)]))
                cells, n = np.unique(letter_cells(s.text, s.sizes)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    summed = seats.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
    return LetterModel(summed["cell"].to_numpy(), summed["n"].to_numpy())


def score_documents(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Learns from the rows outside one fold of ids and scores every row."""
    parts = pieces(docs, 6)
    place = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    rows = docs.select("doc_id", "text", (place == fold).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("chunk"))

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in slices(batch.column("text"), TRAINING_BYTES):
                yield from Words(pa.Table.from_batches([batch.slice(row, len(offsets) - 1)]), parts).ask(0).to_batches()

    seats = stored(rows.where(~F.col("held_out")).mapInArrow(ask_all, ASKED_SQL).groupBy("part").applyInArrow(
        lambda table: Seats(table).packed(), ASKED_SQL), "word-counts")
    letters, shared = letter_counts(seats), totals(seats, None, None, 0)
    for sweep in range(SWEEPS):
        shared = totals(seats, shared, letters, sweep + 1)
    tokens, words = int(shared["customers"].sum()), shared["words"]
    sent = docs.sparkSession.sparkContext.broadcast((shared, letters))
    chunks = rows.groupBy("chunk")
    answers = chunks.applyInArrow(lambda table: Words(table, parts).ask(table["chunk"][0].as_py()), ASKED_SQL).groupBy(
        "part").applyInArrow(lambda table: Seats(table).answers(table, *sent.value), "chunk int, part int, logs binary, counts binary")
    kind = dict(docs.dtypes)["doc_id"]
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda table, told: Words(table, parts).scores(told, tokens, words),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
