"""Operators that judge, mix, pack and fingerprint single documents."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from revsense.llm import language, licences, line_quality, mixing, packing, pieces, scaled_sketch
from revsense.llm.words import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    words = WORD.findall(text or "")
    count = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    twice = {j for i in range(len(words) - 4) if count[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice),
            len(words) < 10 or 100 * len(twice) > 20 * len(words))


def test_line_counts(spark, odd_docs, sf_small):
    for docs in (odd_docs, spark.read.parquet(f"{sf_small}/documents.parquet")):
        got = Counter(tuple(r)[:7] for r in line_quality.judge(docs, ["text"]).collect())
        assert got == Counter((r.text, *base_counts(r.text)) for r in docs.collect())


def test_line_rules(spark):
    prose = "\n".join(("The ferry left the harbour before sunrise.", "Nobody on board had slept well, least of all the cook.",
                       "By noon the islands came into view!", "Was that smoke over the northern one?"))
    rows = [(1, prose), (2, "Home | About | News | Contact\n" + prose), (3, prose + "\nWe value your privacy: accept all cookies."),
            (4, "\n".join(f"a{n} | b{n} | c{n} | d{n}" for n in range(9)))]
    got = {r.doc_id: r for r in line_quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], True).collect()}
    assert got[1].clean_text == got[2].clean_text == got[3].clean_text == prose
    assert [got[k].kept for k in (1, 2, 3, 4)] == [True, True, True, False]


def test_phrases_do_not_reach_into_the_next_document(spark):
    words = "The harbour was quiet and the cook had baked bread with raisins for all its cookie"
    docs = spark.createDataFrame([(1, words + " "), (2, "policy is what the owner calls it.")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_lost_words for r in line_quality.judge(docs, ["doc_id"]).collect()} == {1: 0, 2: 0}


def test_mix_meets_its_targets(spark, tables, sf_medium):
    got = mixing.mix_sources(spark, sf_medium).collect()
    again = mixing.mix_sources(spark, sf_medium).collect()
    assert sorted(got) == sorted(again)
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    taken, target, size = defaultdict(int), {}, {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
    assert mixing.mix_sources(spark, tables[0]).count() == spark.read.parquet(f"{tables[0]}/documents.parquet").count()
    assert mixing.mix_sources(spark, tables[1]).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = {"": 10, "=a": 100, "=b": 5, "=c": 400, "=d": 50}
    weight = dict(zip(["=a", "=b", "=c", "=d", ""], [1, 2, 3, 1, 2]))
    got = {r[0]: r.target for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), f"{mixing.SOURCE} string, source_size long")).collect()}
    full, open_ = {}, dict(weight)
    while True:
        level = (sum(sizes.values()) - sum(full.values())) / sum(open_.values())
        over = [k for k in open_ if level * open_[k] > 3 * sizes[k]]
        if not over:
            break
        full |= {k: 3 * sizes[k] for k in over}
        open_ = {k: w for k, w in open_.items() if k not in over}
    assert got == pytest.approx(full | {k: level * w for k, w in open_.items()})


def test_packed_rows_give_all_ids_back(odd_docs):
    library = SentencePieceProcessor(model_proto=pieces.read_model())
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    parts = defaultdict(dict)
    for r in packing.packed_rows(docs, row_ids=64).collect():
        ids, positions, start = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2"), 0
        for end, doc, offset in zip(r.ends, r.doc_ids, r.offsets):
            parts[doc][offset] = ids[start:end].tolist()
            assert positions[start:end].tolist() == list(range(end - start))
            start = end
        assert not ids[start:].any() and len(ids) == 64
    for r in docs.collect():
        assert sum((x for _, x in sorted(parts[r.doc_id].items())), []) == library.encode(r.text or "", add_bos=True, add_eos=True)


def test_best_fit_takes_the_fullest_row_with_room():
    sizes = np.random.default_rng(3).integers(1, 101, 500)
    rooms, want = [], []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [r for r in rooms if r >= sizes[i]]
        room = min(fits, default=100)
        if fits:
            rooms.remove(room)
        rooms.append(room - sizes[i])
    got = packing.best_fit(sizes, 100)
    assert sorted(i for row in got for i in row) == list(range(500))
    assert sorted(100 - sizes[row].sum() for row in got) == sorted(rooms)


def test_licences(spark):
    mit = licences.FULL_TEXTS["MIT"]
    rows = [(1, "Copyright (c) 2019 Some Body\n\n" + mit.upper().replace(",", " ")), (2, "Text.\nLicenced under the Apache Licence, Version 2.0."),
            (3, "Nothing here."), (4, None), (5, "SPDX-License-Identifier: MIT\nReleased under the ISC license"), (6, "")]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert got[1].licence == "MIT" and got[2].licence is None
    assert [got[k].licences for k in range(2, 7)] == [["Apache-2.0"], [], [], ["ISC", "MIT"], []]


def test_only_the_copyright_line_is_left_out(spark):
    mit = licences.FULL_TEXTS["MIT"]
    rows = [(1, "这是一篇关于渡轮的文章\n港口很安静\n© 2020 Some Body\n" + mit), (2, "-- © 2020 Some Body --\n" + mit), (3, "\n" * 20_000 + "(c)")]
    got = {r.doc_id: r.licence for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert got == {1: None, 2: "MIT", 3: None}


def test_whole_licence_texts(spark):
    texts = licences.full_texts()
    assert {k for k, _ in texts} == set(licences.NAMES) - {"AGPL-3.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0"}
    rows = [(i, k, "Copyright (c) 2021 Some Body\n\n" + text.upper()) for i, (k, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, own string, text string")
    got = {r.doc_id: r.licence for r in licences.scan(docs, licences.known_licences(spark)).collect()}
    assert [k for i, k, _ in rows if got[i] != k] == []
    bare = spark.createDataFrame([(1, licences.FULL_TEXTS["MIT"].partition("\n")[2])], "doc_id long, text string")
    assert licences.scan(bare, licences.known_licences(spark)).first().licence == "MIT"


def test_sketches(spark, tables, odd_rows):
    for name in tables:
        rows = spark.read.parquet(f"{name}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
        texts = {r.doc_id: r.text or "" for r in rows.collect()}
        order = sorted(texts)
        got = {r.doc_id: r for r in scaled_sketch.compare_with_edits(rows).collect()}
        assert sorted(got) == order
        for i, doc in enumerate(order):
            text, after = texts[doc], texts[order[(i + 1) % len(order)]]
            n = len(text) // 4
            edited = text[:len(text) - n] + after[:n]
            assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert (got[doc].fingerprint == got[doc].edited_fingerprint) == (text == edited)
            assert 0 <= got[doc].near_next <= 1 and 0 <= got[doc].near_edited <= 1
        if order:
            assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1
            assert abs(got[12].near_edited - 0.75) < 0.05  # the next text is short, so nearly nothing is added
    assert scaled_sketch.fingerprint_documents(spark, tables[0]).count() == len(odd_rows)


def shingle_set(text):
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_against_whole_shingle_sets(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts)
    after = dict(zip(order, order[1:] + order[:1]))
    for r in scaled_sketch.compare_with_edits(docs).collect():
        text, n = texts[r.doc_id], len(texts[r.doc_id]) // 4
        own, new = shingle_set(text), shingle_set(text[:len(text) - n] + texts[after[r.doc_id]][:n])
        exact = len(own & new) / len(own | new)
        if max(len(own), len(new)) <= scaled_sketch.WHOLE:
            assert r.near_edited == pytest.approx(exact)
        assert abs(r.near_edited - exact) < 0.35 and (r.near_edited > 0) == (exact > 0)


def test_language_on_held_out_documents(spark, tables, sf_medium):
    got = language.identify_languages(spark, sf_medium).where("held_out")
    known = got.join(spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert len(known) > 100 and sum(r.lang == r.lang_pred for r in known) >= 0.97 * len(known)
    odd = {r.doc_id: r for r in language.identify_languages(spark, tables[0]).collect()}
    assert odd[8].lang_pred == odd[9].lang_pred == language.UNDETERMINED and odd[6].lang_pred == "en"
    assert language.identify_languages(spark, tables[1]).count() == 0


def test_very_long_texts_are_accepted(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang is not null")
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))))
    own = docs.where(language.held_out(F.col("doc_id"))).select("lang", "text").toPandas()
    parts = [next(slices(pa.array([text]))) for text in own["text"]]
    own["entropy"] = [language.cross_entropies(p, model)[0][0, model.languages.index(k)] for p, k in zip(parts, own["lang"])]
    long = []
    for name, texts in own.groupby("lang"):
        above = texts[texts["entropy"].rank(pct=True).between(0.6, 0.9)]
        text = " ".join(above["text"])
        long.append((name, " ".join([text] * (1 + 1_000_000 // len(text)))))
    got = language.predict(spark.createDataFrame(long, "lang string, text string"), model, ["lang"]).collect()
    assert len(got) == 4 and all(r.lang_pred == r.lang and r.accepted for r in got)


@pytest.mark.parametrize("size", [1, 7, 64])
def test_texts_scored_in_parts_equal_whole_ones(spark, sf_small, monkeypatch, size):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang is not null")
    model = language.fit(docs)
    texts = ["", "one", None, "?", *[r.text for r in docs.select("text").limit(12).collect()], ""]
    part = next(slices(pa.array([t and t[:400] for t in texts])))
    whole, letters = language.cross_entropies(part, model)
    monkeypatch.setattr(language, "PART", size)
    again, same = language.cross_entropies(part, model)
    assert np.allclose(whole, again) and (letters == same).all() and whole[4:-1].all()


def test_a_rare_label_leaves_other_languages_alone(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang in ('en', 'de')").select("lang", "text")
    before = language.fit(docs)
    rare = spark.createDataFrame([("xx", "qu zorv qu zemb, ilk zorv ambel qu"), ("yy", "oma tari no"), ("yy", "tari oma vel no")], docs.schema)
    after = language.fit(docs.union(rare))
    assert after.languages == ["de", "en", "xx", "yy"] and np.isfinite(after.mean).all()
    for name in ("mean", "apart", "spread"):
        assert np.allclose(getattr(before, name), getattr(after, name)[:2], rtol=1e-4)


def test_copies_count_once_for_languages(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").where("lang = 'en'").select("lang", "text").distinct()
    copies = docs.orderBy("text").limit(1).crossJoin(spark.range(20_000)).select("lang", "text")
    once, often = language.fit(docs), language.fit(docs.union(copies))
    assert len(once.levels[-1].log_p) == len(often.levels[-1].log_p) and np.allclose(once.mean, often.mean)


def test_pipeline_stages(spark, tables):
    for name in tables:
        docs = spark.read.parquet(f"{name}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, name)
            assert after.columns == docs.columns and after.dtypes == docs.dtypes
        encoded = corpus_pipeline.run(spark, name)
        assert encoded.isEmpty() == docs.isEmpty()
        assert encoded.where("n_tokens != size(ids) or decoded is null").isEmpty()
