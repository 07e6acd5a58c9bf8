"""Repeated passages and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from revsense.llm import debruijn, probminhash, suffixes
from revsense.llm.components import components
from revsense.llm.words import slices


def split(text):
    return (text or "").encode().split()


def repeated(texts, size):
    """Word positions of each text in sequences of ``size`` words that start elsewhere too."""
    count = Counter(tuple(w[i:i + size]) for w in texts for i in range(len(w) - size + 1))
    return [{j for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for j in range(i, i + size)} for w in texts]


@pytest.fixture(params=["odd", "small"])
def documents(request, spark, odd_docs, sf_small):
    return odd_docs if request.param == "odd" else spark.read.parquet(f"{sf_small}/documents.parquet")


def test_words_left_after_removal(documents):
    rows = documents.select("doc_id", "text").collect()
    texts = [split(r.text) for r in rows]
    want = [(str(r.doc_id), len(w), len(gone), hashlib.sha256(b" ".join(x for i, x in enumerate(w) if i not in gone)).hexdigest())
            for r, w, gone in zip(rows, texts, repeated(texts, debruijn.SPAN))]
    got = debruijn.remove_repeats(documents, ["doc_id"], digest=True).collect()
    assert Counter((str(r.doc_id), *r[1:]) for r in got) == Counter(want)


def test_removal_leaves_columns_of_any_name_alone(odd_docs):
    named = odd_docs.withColumnsRenamed({"score": "spans", "copies": "doc"})
    got = debruijn.remove_repeats(named, ["doc_id", "spans", "doc", "node"])
    assert Counter(map(tuple, got.select("spans", "doc", "node").collect())) == {("own",) * 3: odd_docs.count()}


def test_suffixes_find_the_same_passages(documents):
    rows = documents.select("doc_id", "text").where("doc_id is not null").dropDuplicates().collect()
    once = {r.doc_id: split(r.text) for r in rows}
    repeats = Counter(r.doc_id for r in documents.select("doc_id", "text").collect())
    want = {k: gone for k, gone in zip(once, repeated(list(once.values()), suffixes.LEAST)) if gone}
    got = defaultdict(set)
    for r in suffixes.repeated_passages(documents.where("doc_id is not null")).collect():
        got[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    single = {k for k in want if repeats[k] == 1}
    assert single == {k for k in got if repeats[k] == 1}
    missed = sum(len(want[k] - got[k]) for k in single)
    assert all(got[k] <= want[k] for k in single) and missed <= 0.01 * sum(map(len, want.values()))


def test_near_duplicate_classes(documents):
    rows = documents.select("doc_id", "text").collect()
    sets = {}
    for r in rows:
        w = split(r.text)
        sets[r.text if w else f"#{r.doc_id}"] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    keys = list(sets)
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    by_shingle = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            by_shingle[x].append(k)
    for a, b in {(a, b) for same in by_shingle.values() for a in same for b in same if a < b}:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    want = defaultdict(list)
    for r in rows:
        want[find(r.text if split(r.text) else f"#{r.doc_id}")].append(str(r.doc_id))
    got = defaultdict(list)
    for r in probminhash.document_classes(documents).collect():
        got[bytes(r.root)].append(str(r.doc_id))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert probminhash.one_of_each_class(documents).count() == len(want)


@pytest.mark.parametrize("by_count", [False, True])
def test_pairs_on_one_template_are_found(spark, by_count):
    rng = np.random.default_rng(3)
    template = [f"w{k}" for k in rng.integers(0, 250, 400)]
    texts = []
    for page in range(40):
        for changes in (12, 3):
            own = list(template if changes == 12 else texts[-1].split())
            for at in rng.choice(400, changes, replace=False):
                own[at] = f"p{page}-{changes}-{at}"
            texts.append(" ".join(own))
    items = [probminhash.shingles(next(slices(pa.array([t]))))[1] for t in texts]
    near = {(a, b) for a in range(80) for b in range(a) if probminhash.similarity(items[a], items[b], by_count) >= 0.8}
    assert {(a, a - 1) for a in range(1, 80, 2)} <= near
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = {r.doc_id: bytes(r.root) for r in probminhash.document_classes(docs, by_count).collect()}
    assert [(a, b) for a, b in near if root[a] != root[b]] == []


def test_copies_of_a_text_are_reduced_before_they_are_joined(spark):
    texts = spark.createDataFrame([(b"a", "x")] * 50 + [(b"b", "y")], "node binary, text string")
    found = probminhash.with_degree(texts, spark.createDataFrame([(b"a", 3)], "node binary, degree long"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate") and [tuple(r) for r in found.collect()] == [(b"a", "x", 3)]


def test_nothing_in_nothing_out(no_docs):
    assert debruijn.without_repeats(no_docs).count() == 0
    assert suffixes.repeated_passages(no_docs).count() == 0
    assert probminhash.one_of_each_class(no_docs).count() == 0


def test_registers_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    items = rng.integers(1, 1 << 63, 60).astype(np.uint64)
    a, b = np.repeat(items[:45], rng.integers(1, 9, 45)), np.repeat(items[15:], rng.integers(1, 9, 45))
    of, distinct, weights = probminhash.counted(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]))
    left, right = probminhash.registers(of, distinct, weights, 2, 4000)
    assert abs((left == right).mean() - probminhash.similarity(a, b, by_count=True)) < 0.04
    assert probminhash.similarity(a, a, by_count=True) == pytest.approx(1)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}


def test_texts_of_pairs_are_shuffled_once(spark, tmp_path):
    spark.createDataFrame([(b"a", "x"), (b"b", "y"), (b"c", "z")], "node binary, text string").write.parquet(f"{tmp_path}/nodes")
    pairs = spark.createDataFrame([(b"a", b"b", b"r", b"s"), (b"b", b"c", b"s", b"s"), (b"c", b"d", b"s", b"t")],
                                  "node binary, other binary, root binary, other_root binary")
    found = probminhash.with_both_texts(pairs, spark.read.parquet(f"{tmp_path}/nodes"))
    assert sorted(map(tuple, found.collect())) == [(b"r", b"s", "x", "y"), (b"s", b"s", "y", "z")]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by_count", [False, True])
def test_registers_are_the_same_however_many_arrivals_are_drawn_at_once(monkeypatch, by_count):
    texts = ["a", "", None, "a b c d e f g", "a a a a a a a a", " ".join(map(str, range(3000))), "x y z"]
    of, items = probminhash.shingles(next(slices(pa.array(texts))))
    weights = None
    if by_count:
        of, items, weights = probminhash.counted(of, items)
    found = []
    for draws in (1, 1 << 12):
        monkeypatch.setattr(probminhash, "DRAWS", draws)
        found.append(probminhash.registers(of, items, weights, len(texts), 120))
    assert (found[0] == found[1]).all() and found[0].any(axis=1).tolist() == [True, False, False, True, True, True, True]
