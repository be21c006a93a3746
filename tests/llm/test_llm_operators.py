"""Every training-data operator over small tables with odd rows, against
brute force, exact round trips or known answers."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import (contamination, language, licenses, mixing, neardup, quality, queries, repeats, sharding,
                           tokenfiles, wordmodel)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n int, shard int, chunk string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n, words="river stone light under walking green paper window often silver morning quiet"):
    r = random.Random(seed)
    return " ".join(r.choice(words.split()) + r.choice(["", "s", "ed"]) for _ in range(n))


ITEM = "which planet of the solar system has the largest number of known moons today"
BASE = prose(1, 300)
TEXTS = [BASE, BASE, BASE.replace(" ", "  ", 1), BASE.rsplit(" ", 1)[0] + " changed", "", None, " \n\t ", "two words",
         prose(2, 120) + " " + ITEM.upper().replace(" ", ", ") + " " + prose(3, 90), prose(4, 6000),
         "Released under the MIT License.\n" + prose(5, 80), "été … ≠ 'tis x́ 中文", prose(6, 60) + " " + BASE[200:700]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 1, t, [None, "en", "fr"][i % 3], [None, "a", "b", "a"][i % 4], 0, "x", 1, 2, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, prose(99, 40))], "item_id long, text string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_language_model_counts_and_prefers_seen_text(docs):
    got = {r.doc_id: r for r in wordmodel.score_documents(docs).collect()}
    low = {i + 1: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [""] for i, t in enumerate(TEXTS)}
    held = {i for i in low if zlib.crc32(str(i).encode()) % 7 == 2}
    known = Counter(w for i, ws in low.items() if i not in held for w in ws)
    for i, ws in low.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(ws), sum(w in known for w in ws), known.total())
        assert r.base_score == pytest.approx(sum(np.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in ws))
        assert r.score < 0


def test_every_letter_of_a_long_word_counts(spark):
    r = random.Random(5)
    word = "".join(r.choice("abcdefghijklmnop") for _ in range(20000))
    held = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2]
    rows = [(i, prose(i, 50)) for i in range(20)] + [(held[0], word[:1000]), (held[1], word)]
    got = {r.doc_id: r.score for r in wordmodel.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[held[1]] / got[held[0]] == pytest.approx(20, rel=0.1)


def test_a_word_depends_on_the_word_right_before_it(spark):
    r, held = random.Random(3), [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2]
    rows = [(i, " ".join(r.choice(("morning coffee", "evening theatre")) for _ in range(30))) for i in range(40)]
    rows += [(held[0], "morning coffee evening theatre " * 10), (held[1], "morning theatre evening coffee " * 10)]
    got = {r.doc_id: r.score for r in wordmodel.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[held[0]] > got[held[1]] + 20


def test_sketches_tell_sets_apart_that_cannot_link():
    rng, apart = np.random.default_rng(4), 0
    for _ in range(20):  # 165 of 200 shingles in common; a link needs 178, so at most 44 may differ
        x = rng.integers(0, 1 << 63, 235, dtype=np.uint64)
        apart += int(np.bitwise_count(neardup.sketch(x[:200]) ^ neardup.sketch(x[35:])).sum()) > 44
    assert apart >= 18


def test_letter_model_sums_to_one():
    text = np.frombuffer(b"thethisthat", np.uint8)
    cells, n = np.unique(wordmodel.letter_cells(text, np.array([3, 4, 4]))[0], return_counts=True)
    rows = np.exp(wordmodel.LetterModel(cells, n).logs.astype(float))
    space = [9, 10, 11, 12, 13]
    assert np.allclose(rows.sum(axis=1) - rows[:, space].sum(axis=1), 1, atol=1e-3)


def test_languages_on_held_out_rows(spark):
    english, french = "the of and with this that house", "le la les avec cette maison été"
    rows = [(i, prose(i, 40, (english, french)[i % 2]), ("en", "fr")[i % 2]) for i in range(60)] + [(97, None, "en"), (98, "12 !", None)]
    got = {r.doc_id: r for r in language.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == ("en", "fr")[i % 2] for i in range(60)) and any(r.held_out for r in got.values())
    assert {(got[i].lang_pred, got[i].score) for i in (97, 98)} == {("und", 0.0)}


def test_license_statements(docs):
    assert [(r.doc_id, r.license, r.coverage, r.first_word, r.end_word) for r in licenses.find_licenses(docs).collect()] == [
        (11, "MIT", 1.0, 0, 5)]
    pairs = licenses.aligned("a b c d e".split(), "x b c y e a".split())
    assert pairs == [(1, 1), (2, 2), (4, 4)]


def test_names_and_versions_of_licenses_decide(spark):
    texts = {"GNU General Public License, version 2": "GPL-2.0", "the GNU Lesser General Public License, version 3 applies": "LGPL-3.0",
             "Released under the BSD License": "BSD", "Released under the ISC License": "ISC", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
             "This form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "Released under the Foo License": None,
             "source and binary forms, with or without modification, are permitted provided that the following conditions are met": "BSD",
             "Licensed under CC BY 3.0": None, "Released under the MIT License. Released under the MIT License": "MIT"}
    table = spark.createDataFrame([(i, prose(i, 30) + ". " + t + ". " + prose(-i, 30)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in licenses.find_licenses(table).collect()]
    want = [(i, name) for i, (t, name) in enumerate(texts.items()) if name for _ in range(t.count("MIT") or 1)]
    assert sorted(got) == want
    own = {"House": ("all rights stay with the house of writers",)}
    odd = spark.createDataFrame([(1, "rights stay with the house of writers"), (2, "no rights")], "doc_id long, text string")
    assert [(r.doc_id, r.license, r.coverage) for r in licenses.find_licenses(odd, own).collect()] == [(1, "House", 7 / 8)]


def test_more_languages_than_one_block(spark, monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 3)
    r = random.Random(4)
    vocabularies = ["".join(r.sample("abcdefghijklmnopqrstuvwxyz", 5)) for _ in range(8)]
    rows = [(i, " ".join("".join(r.choice(vocabularies[i % 8]) for _ in range(6)) for _ in range(30)), f"l{i % 8}") for i in range(160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    blocked = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(table).collect()}
    assert all(blocked[i][0] == f"l{i % 8}" for i in range(160))
    monkeypatch.setattr(language, "BLOCK", 100)
    whole = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(table).collect()}
    assert all(blocked[i] == (whole[i][0], pytest.approx(whole[i][1])) for i in range(160))


def test_leaks_survive_case_and_punctuation(docs, items):
    assert [(r.doc_id, r.item_id, r.containment) for r in contamination.find_leaks(docs, items).collect()] == [(9, 1, 1.0)]
    kept = contamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 1


def test_leaks_of_short_items_and_unspaced_scripts(spark):
    table = spark.createDataFrame([(1, "He asked: who wrote Hamlet? Nobody knew."), (2, "Hamlet wrote who knows what"), (3, "昨日、日本の首都はどこですかと聞いた。"),
                                   (4, "首都は日本"), (5, "水は何度で凍る")], "doc_id long, text string")
    short = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "日本の首都はどこですか"), (3, "何度"), (4, "?!")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.find_leaks(table, short).collect()) == [(1, 1), (3, 2), (5, 3)]


def test_mixture_uses_every_document_and_meets_its_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else "small") for i in range(3000)] + [(5000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(table.where("source is not null"), max_repeats=2.5)
    per = {r.source: r for r in used.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.countDistinct("doc_id").alias("d"), F.first("weight").alias("w")).collect()}
    assert (per["big"].d, per["small"].d) == (2700, 300)
    assert per["small"].n / (per["big"].n + per["small"].n) == pytest.approx(per["small"].w, rel=0.01)
    assert mixing.mixed_documents(table).select("doc_id").distinct().count() == 3001


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect()}
    assert [got[i][1] for i in range(1, 14)] == [1, 1, 1, 1, *range(5, 14)]
    for i, t in enumerate(TEXTS):
        w = [x.lower() for x in words(t)]
        assert got[i + 1][0] == (len({tuple(w[k:k + 5]) for k in range(len(w) - 4)}) if len(w) > 4 else min(len(w), 1))
    assert sorted(r.doc_id for r in neardup.one_of_each(docs).collect()) == [1, *range(5, 14)]


def test_near_copies_against_brute_force(spark):
    r, texts = random.Random(8), []
    for group in range(3):
        base = prose(40 + group, 120).split()
        for _ in range(12):
            changed = list(base)
            for k in r.sample(range(120), r.randrange(4)):
                changed[k] = f"new{r.randrange(10**6)}"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        smallest = [min(smallest[j] for j, y in enumerate(sets) if 100 * len(x & y) >= 80 * len(x | y)) for x in sets]
    got = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [x.component_id for x in sorted(got)] == smallest


def test_copies_and_settled_entries_are_not_compared_again(spark):
    columns = "shingle long, doc_id long, digest long, n int, shared int, place int"
    entries = [(1, 5, 50, 9, 1, 0), (1, 7, 70, 9, 1, 0), (1, 8, 70, 9, 1, 0),
               (2, 5, 50, 9, 1, 1), (2, 6, 60, 9, 1, 1), (2, 7, 70, 9, 2, 1), (3, 4, 40, 9, 2, 0), (3, 7, 70, 9, 2, 0)]
    met = neardup.one_of_each_class(spark.createDataFrame(entries, columns)).withColumn(
        "first", F.expr("min(struct(doc_id, n, shared, place)) over (partition by shingle)"))
    assert sorted((x.shingle, x.doc_id, x.again) for x in neardup.compared_again(met).collect()) == [
        (1, 5, False), (1, 7, False), (2, 5, False), (2, 6, True), (2, 7, True), (3, 4, True), (3, 7, True)]


def test_repeated_passages_against_brute_force(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen = {}
    for r in sorted(queries.repeated_passages(spark, scratch).collect()):
        data = (TEXTS[r.doc_id - 1] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], r.doc_id) < r.doc_id:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(r)[1:] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert left[r.doc_id].kept == (None if TEXTS[r.doc_id - 1] is None else kept)
        assert [tuple(x) for x in left[r.doc_id].removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
    assert len(left) == len(TEXTS)


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else "x" * (i % 90)) for i in range(4000)] + [(1, None), (1, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).drop("row").toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 4002 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_tokens_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for r in sorted(tokenfiles.tokenized_documents(docs, TOKENIZER).collect()):
        ids = np.array(tokenizer.encode(TEXTS[r.doc_id - 1] or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(3).integers(0, 40, 3000).astype(np.uint32)
    m = tokenfiles.WaveletMatrix.from_bytes(tokenfiles.WaveletMatrix.build(ids, 6).to_bytes())
    assert (m.ids() == ids).all()
    for i in (0, 511, 512, 2999):
        v = int(ids[i])
        assert m.access(i) == v and m.rank(v, i) == (ids[:i] == v).sum() and m.select(v, m.rank(v, i)) == i


def test_quality_keeps_prose_and_rejects_symbol_noise(spark):
    rows = [(i, prose(i, 150), "en", "a") for i in range(300)] + [
        (900, " ".join(w + "$$$" for w in prose(1, 150).split()), "en", "a"), (901, "few words", "en", "a"), (902, None, None, None),
        (903, "again and again " * 60, "en", "a")]
    got = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(got[i].kept for i in range(300)) >= 298
    assert [(got[i].base_failed, got[i].kept) for i in (900, 901, 902, 903)] == [(False, False), (True, False), (True, False), (True, False)]
    assert (got[900].n_symbols, got[903].n_repeat_words) == (450, 180)


def test_languages_of_texts_with_broken_characters(spark):
    # made-up texts cut inside a character, as byte limits leave them
    whole = [(i, ("der Fluß läuft über Steine " if i % 2 else "the river runs over stones ") * 9, "de" if i % 2 else "en") for i in range(60)]
    rows = [(i, bytearray(t.encode()[:-3] + b"\xc3\xe4\xb8"), lang) for i, t, lang in whole] + [(60, bytearray(b"\xff\xc3"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text binary, lang string").withColumn("text", F.col("text").cast("string"))
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs).collect()}
    assert got == {i: lang for i, _, lang in whole} | {60: "und"}


def test_small_sources_are_judged_by_all_documents_of_their_language(spark):
    def noise(seed):  # made up for the test
        return " ".join(w + "$$$" for w in prose(seed, 150).split())

    rows = [(i, prose(i, 150), "en", "large") for i in range(300)] + [(900, noise(1), "en", "alone"), (901, noise(2), "fr", "alone")] + [
        (910 + i, noise(i), "en", "mostly noise") for i in range(4)] + [(914, prose(914, 150), "en", "mostly noise")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.reject_documents(table).collect()}
    assert {i for i in kept if i >= 900} == {914} and len(kept) >= 299


def test_empty_tables(docs, items):
    none = docs.where("doc_id < 0")
    for result in (wordmodel.score_documents(none), language.predict_languages(none), licenses.find_licenses(none),
                   contamination.find_leaks(none, items), mixing.mix_sources(none), neardup.near_duplicates(none),
                   repeats.remove_repeats(none), sharding.shard_documents(none), tokenfiles.tokenized_documents(none, TOKENIZER),
                   quality.quality_verdicts(none)):
        assert result.count() == 0


def test_stages_keep_the_columns(spark, docs, items, scratch):
    items.write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns or name == "shards", name
        assert out.count() >= 0
