"""Importance resampling and phrase mining against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from revsense.llm import collocations, resampling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def buckets(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_resampling(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    own = [(i, *buckets(text)) for i, text in rows]
    source, wanted = Counter(b for *_, f in own for b in f), Counter(b for t in target for b in buckets(t)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    scored = []
    for doc_id, n_words, found in own:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = len(long_enough) * 40 // 100
    return ([(*r, k + 1 if k < drawn else None) for k, r in enumerate(long_enough)] + [(*r, None) for r in scored if r[1] < 20])


def test_resampling_equals_plain_version(spark, odd_docs, odd_rows, no_docs):
    target = ["W1 w2 w3 Ünïcode x", None, "w5 w6"]
    got = resampling.resample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    want = plain_resampling([r[:2] for r in odd_rows], target)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert resampling.resample(no_docs, no_docs).count() == 0
    assert resampling.resample(odd_docs, no_docs).count() == len(odd_rows)


def test_checksums_of_joined_parts():
    texts = [b"a b", b"", b"x" * 70_000 + b" y " + "é ü".encode(), b"9"]
    of, found, n_words = resampling.features(texts)
    for i, text in enumerate(texts):
        assert (n_words[i], Counter(found[of == i].tolist())) == (lambda n, f: (n, Counter(f)))(*buckets(text.decode()))


def plain_collocations(rows: list[tuple], least: int, best: int) -> list[tuple]:
    found: dict[str, Counter] = {}
    totals: Counter = Counter()
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= counts[p[i:i + k]]}
        ranked = []
        for p in phrases.keys() - inner:
            score, _, left, right = min((1000 * phrases[p] * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]],
                                         counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -phrases[p], " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def phrase_rows() -> list[tuple]:
    """Texts of few words with all kinds of separators, made up for the test."""
    draw = random.Random(2)
    parts = ["a", "b", "C", "the", "é", "x", "y,", "Z\n", "\t", "!"]
    rows = [(" ".join(draw.choices(parts, k=draw.randrange(60))), draw.choice(["en", "de", None])) for _ in range(150)]
    return [*rows, *rows[:20], (None, "en"), ("", None), ("a b " * 3000, "en")]


@pytest.mark.parametrize(("least", "best"), [(3, 40), (25, 2000)])
@pytest.mark.parametrize("most_codes", [collocations.MOST_CODES, 2])
def test_collocations_equal_plain_version(spark, monkeypatch, least, best, most_codes):
    monkeypatch.setattr(collocations, "MOST_CODES", most_codes)
    docs = spark.createDataFrame(phrase_rows(), "text string, lang string").repartition(3)
    got = collocations.collocations(docs, least, best).collect()
    assert sorted(map(tuple, got)) == plain_collocations(phrase_rows(), least, best)


def test_collocations_over_several_tries(spark, monkeypatch, no_docs):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    docs = spark.createDataFrame(phrase_rows(), "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(docs, 10).collect())) == plain_collocations(phrase_rows(), 10, 2000)
    assert collocations.collocations(no_docs).count() == 0


def test_rare_runs_of_frequent_pairs_are_not_summed():
    # Words drawn for the test: each pair is frequent, and each longer run is rare, but for one.
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdefghijklmnop", k=1000)) for _ in range(60)] + ["x y z"] * 100
    batch = pa.RecordBatch.from_arrays([pa.array([7] * len(texts)), pa.array(texts)], ["language", "text"])
    pairs = [row for rows in collocations._count_runs((2,), None, None, ["a", "b"])([batch]) for row in rows.to_pylist()]
    known = collocations.KnownRuns(np.array([(r["a"], r["b"]) for r in pairs if r["n"] >= 100], np.int64).view(np.uint64))
    buckets = collocations.Buckets(60_300, 100)
    blocks = list(collocations._count_buckets((3, 4, 5), known, buckets)([batch.slice(0, 80), batch.slice(80)]))
    buckets.fill((r["block"], r["busy"]) for rows in collocations._busy_buckets(buckets.top)(blocks) for r in rows.to_pylist())
    runs = [row for rows in collocations._count_runs((3, 4, 5), known, buckets, ["a", "b"])([batch]) for row in rows.to_pylist()]
    assert len(known.codes) == 16 * 16 + 2
    # Of some 100,000 rare runs, only those are left that share a bucket with the frequent one.
    assert (3, 100) in [(r["size"], r["n"]) for r in runs] and len(runs) < 10


def test_rare_pairs_of_frequent_words_are_not_summed(spark, monkeypatch):
    filled = []
    fill = collocations.Buckets.fill
    monkeypatch.setattr(collocations.Buckets, "fill", lambda self, blocks: filled.append(self) or fill(self, blocks))
    # Words drawn for the test: each is frequent, and each pair is rare, but for one.
    draw = random.Random(4)
    words = [f"w{k}" for k in range(150)]
    texts = [" ".join(draw.choices(words, k=1000)) for _ in range(60)] + ["x y"] * 100
    got = collocations.collocations(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")).collect()
    assert [(r.phrase, r.a) for r in got] == [("x y", 100)]
    of_pairs, _ = filled
    # Of 22,500 pairs only those in the bucket of the frequent one are summed.
    assert np.unpackbits(of_pairs.busy).sum() == 1
