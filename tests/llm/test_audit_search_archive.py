"""Filter audit, lexical search and web archives against brute force and round
trips, over small tables with null, empty, equal, repeated and very long rows."""

import base64
import hashlib
import itertools
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import filteraudit, lexical, webarchive

WORDS = "river stone light under walking green paper window often silver morning quiet".split()


def prose(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i) % 12] + "s" * ((seed + i) % 5) for i in range(n))


TEXTS = [prose(1, 80), prose(1, 80), prose(2, 49), prose(3, 50), "", None, " \n ", "A B C " * 30, prose(4, 60) + " 5% & more",
         prose(5, 9000), "River STONE river", "été 中文 river-stone", "été 中文 river-stone", None]
ROWS = [(i + 1, t, [None, "a", "b"][i % 3], "x", 7) for i, t in enumerate(TEXTS)] + [(None, "river stone", "a", "x", 7),
                                                                                     (11, TEXTS[10], "b", "x", 7)]
DOCS = "doc_id long, text string, source string, part string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).cache()


def test_filter_audit_equals_running_every_order(spark, docs):
    labels = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (4, 0, 1), (8, None, 1), (11, 1, None), (None, 1, 1)]
    counts = filteraudit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filteraudit.audit_filters(counts).collect()}
    marks = {i: (q == 1, t == 1) for i, q, t in labels if i}
    parts = {}
    for i, text, source, *_ in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and any(o[0] and o[0] < i and (o[1] or "") == text for o in ROWS)}
        parts.setdefault(source or "", []).append(({f for f in fails if fails[f]}, *marks.get(i, (False, False))))
    want = {}
    for part, rows in parts.items():
        removed = Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                removed[f] += len(gone)
                want[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(removed[order[step - 1]])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_swaps_lead_through_every_order():
    order, seen = list("ABCDE"), {"ABCDE"}
    for place in filteraudit.swaps_through_all(5):
        order[place:place + 2] = order[place + 1], order[place]
        seen.add("".join(order))
    assert len(seen) == 120


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(rows, items):
    """Every document scored for every item."""
    held = [(i, terms(t)) for i, t, *_ in rows]
    held = [(i, c) for i, c in held if c]
    df, n_docs, total = Counter(t for _, c in held for t in c), len(held), sum(c.total() for _, c in held)
    for item, text in set(items):
        best = {}
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, k in terms(text).items())
            if i is not None and score > 0:
                best[i] = max(score, best.get(i, 0))
        for rank, (i, score) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:10]):
            yield item, rank + 1, i, score


def test_search_lists_the_best_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 2)
    monkeypatch.setattr(lexical, "FIRST_SCORED", 10)
    more = [(100 + i, prose(i, 20 + i % 37), "a", "x", 7) for i in range(150)]
    items = [(1, "Quiet rivers, quiet stones"), (2, None), (3, "中文"), (4, "unheard of"), (5, prose(9, 30)), (5, prose(9, 30)), (6, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical.best_documents(docs.union(spark.createDataFrame(more, DOCS)), table)
    assert sorted(tuple(r) for r in got.collect()) == sorted(ranked(ROWS + more, items))
    assert lexical.best_documents(docs.limit(0), table).count() == 0
    assert lexical.best_documents(docs, table.limit(0)).count() == 0


# Made-up pages: some hold blank lines or a whole archive record, as archived archives do.
PAGES = ["<p>one</p>", "<p>one</p>", "", None, "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "\r\n" * 700, "ü" * 3000, "<p>one</p>"]


@pytest.mark.parametrize("chunk_bytes", [7, 1000, 1 << 20])
def test_archive_gives_every_page_back(spark, scratch, chunk_bytes):
    rows = [(i, f"https://example.org/{i} x\r\n" if i % 2 else None, h, 1) for i, h in enumerate(PAGES)] + [(None, None, "no id", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, chunk int")
    webarchive.write_archive(pages, f"{scratch}/warc", min_bytes=1, chunk_bytes=chunk_bytes)
    got = {}
    for r in webarchive.read_archive(spark, f"{scratch}/warc", chunk_bytes=chunk_bytes).orderBy("record_id", "chunk").collect():
        assert len(r.payload or b"") <= chunk_bytes
        got.setdefault(r.record_id, []).append(r)
    assert len(got) == len(rows)
    for i, url, html, _ in rows:
        payload, chunks = (html or "").encode(), got[f"<urn:page:{i}>".replace("None", "")]
        last = chunks[-1]
        assert [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert last.url == (f"https://example.org/{i}x" if url else None)
        assert (last.payload_bytes, last.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        if i in (0, 1):
            assert (last.record_type, last.refers_to) == ("revisit", "<urn:page:7>")
        else:
            assert last.record_type == "response" and b"".join(c.payload for c in chunks) == payload


def test_empty_tables_give_no_rows(spark, docs, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.audit_filters(filteraudit.failure_counts(docs.limit(0), labels)).count() == 0
    webarchive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert webarchive.read_archive(spark, f"{scratch}/none").count() == 0
