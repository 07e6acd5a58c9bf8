"""Reasons of predictions, erasure of reviewers and drift of words against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revsense.operators.vocabulary import MODEL_LIST, stop_words
from revsense.plans import erasure, reasons, training, wording
from revsense.plans.messages import decode_records
from revsense.sources import tables
from tests.oracle import assert_matches_oracle


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("which", [training.LOGISTIC, training.NAIVE_BAYES])
def test_reasons_equal_scoring_without_each_word(spark, sf_small, which):
    stop = stop_words(tables.word_lists(spark, sf_small), MODEL_LIST)
    model = training.fit_candidates(tables.labeled_splits(spark, sf_small), stop).pipeline(which)
    store = tables.scored_reviews(spark, sf_small).select("oid", "text").orderBy("oid").limit(25)
    odd = [("same", "Good GOOD coffee bad"), ("again", "Good GOOD coffee bad"), ("none", None), ("empty", ""), ("space", "  ")]
    store = store.union(spark.createDataFrame(odd, store.schema))
    # Score every text once more without each of its words.
    tokens = {r.text: r.filtered for r in model.transform(
        store.where("text is not null").withColumn("clean_text", F.col("text"))).select("text", "filtered").collect()}
    cases = [(t, w, " ".join(x for x in words if x != w)) for t, words in tokens.items() for w in {"", *words}]
    cases += [(t, None, t) for t in tokens]
    scored = model.transform(spark.createDataFrame(cases, "text string, word string, clean_text string"))
    p = {(r.text, r.word): (r.prediction, r.probability) for r in scored.select("text", "word", "prediction", "probability").collect()}
    got = defaultdict(list)
    for r in reasons.prediction_reasons(model, store).orderBy("oid", "rank").collect():
        got[r.oid].append((r.predicted, r.rank, r.word, r.effect))
    for oid, text in store.collect():
        if text is None:
            assert oid not in got
            continue
        best, whole = p[text, None]
        effects = {w: whole[int(best)] - p[text, w][1][int(best)] for w in set(tokens[text]) - {""}}
        want = sorted((e for e in effects.values() if e > 1e-12), reverse=True)[:3]
        mine = [g for g in got[oid] if g[3] > 1e-12]
        assert [g[3] for g in mine] == pytest.approx(want, abs=1e-9)
        assert all(g[3] == pytest.approx(effects[g[2]], abs=1e-9) for g in mine)
        assert [g[1] for g in got[oid]] == list(range(1, len(got[oid]) + 1))
    assert got["same"] == got["again"]


def test_reasons_score_each_text_and_hash_each_word_once(spark, sf_small):
    stop = stop_words(tables.word_lists(spark, sf_small), MODEL_LIST)
    model = training.fit_candidates(tables.labeled_splits(spark, sf_small), stop).pipeline()
    found = reasons.prediction_reasons(model, tables.scored_reviews(spark, sf_small))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # A filter or join on the model's functions would run them again, on every copy of a text or every word.
    assert not [line for line in plan if ("Filter" in line or "Join" in line) and ("UDF(" in line or "aggregate(" in line)]


def test_erasure_matches_oracle(spark, folder):
    assert_matches_oracle(erasure.erase_reviewers_job(spark, folder), folder, "erase_reviewers")


def test_erased_reviewers_are_gone_from_the_copies(spark, folder, tmp_path):
    often = tables.food_reviews(spark, folder).where("user_id is not null").groupBy("user_id").count()
    ids = [r.user_id for r in often.orderBy(F.desc("count"), "user_id").limit(2).collect()]
    first = {r.store: r for r in erasure.erase_reviewers_job(spark, folder, ids, str(tmp_path / "a")).collect()}
    assert first["food_reviews"].erased > 0
    again = erasure.erase_reviewers_job(spark, str(tmp_path / "a"), ids, str(tmp_path / "b")).collect()
    assert all(r.erased == 0 and r.rows_before == first[r.store].rows_after for r in again)
    before, after = (spark.read.parquet(f"{d}/scored_reviews.parquet") for d in (folder, tmp_path / "a"))
    kept = before.where(F.col("user_id").isNull() | ~F.col("user_id").isin(ids))
    assert kept.exceptAll(after).isEmpty() and after.exceptAll(kept).isEmpty()


def test_ids_are_found_as_a_whole(spark):
    # Payloads and ids made up for the test.
    texts = {'{"UserId":"A.1"}': True, "A.1": True, "xA.1": False, "A.12": False, "Ab1": False, "éA.1é": True, "a.1": False, "B": True}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "payload string")
    got = {r[0]: r[1] for r in rows.select("payload", erasure.names_reviewer("payload", ["A.1", "B", ""])).collect()}
    assert got == {**texts, None: None}


def test_drift_equals_plain_version(spark, folder):
    stop = {w.lower() for w in stop_words(tables.word_lists(spark, folder), MODEL_LIST)}
    labeled, records = tables.labeled_splits(spark, folder), tables.review_messages(spark, folder)

    def words(text):
        return [w for w in re.split(r"[ \t\n\x0b\f\r]", (text or "").lower()) if w and w not in stop]
    train = Counter(w for r in wording.kept_rows(labeled.where("split = 'train'")).collect() for w in words(r.clean_text))
    weeks, messages = defaultdict(Counter), Counter()
    sent = decode_records(records.withColumn("day", F.unix_micros("sent_at")), ["sent_at"]).where("accepted and sent_at is not null")
    for micros, text in sent.select(F.unix_micros("sent_at"), "clean_text").collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)
        week = day - dt.timedelta(days=day.weekday())
        messages[week] += 1
        weeks[week].update(words(text))
    got = {r.week: r for r in wording.weekly_text_drift_job(spark, folder).collect()}
    assert {k: r.messages for k, r in got.items()} == messages and messages
    for week, r in got.items():
        n, total = sum(weeks[week].values()), sum(train.values())
        assert (r.words, r.unseen_words) == (n, sum(c for w, c in weeks[week].items() if w not in train))
        want = 0.0
        for w in {*train, *weeks[week]}:
            p, q = train[w] / total, weeks[week][w] / max(n, 1)
            want += sum(x * math.log2(2 * x / (p + q)) for x in (p, q) if x) / 2
        assert r.divergence == (pytest.approx(want) if n else None)
    untrained = wording.weekly_text_drift(labeled.where("false"), records, list(stop)).collect()
    assert len(untrained) == len(got) and all(r.divergence is None and r.unseen_words == r.words for r in untrained)


def test_drift_of_odd_messages(spark):
    # Payloads made up for the test.
    day = dt.datetime(2024, 1, 3, tzinfo=dt.UTC)  # a Wednesday
    sent = [(0, '{"clean_text": "Good tea"}'), (0, '{"clean_text": "Good tea"}'), (0, "not JSON"), (0, '{"clean_text": "bad", "label": null}'),
            (7, '{"clean_text": null}'), (7, '{"clean_text": " the "}'), (14, None), (14, "[]"), (None, '{"clean_text": "good"}')]
    records = spark.createDataFrame([(0, k, None if days is None else day + dt.timedelta(days), payload)
                                     for k, (days, payload) in enumerate(sent)], tables.SCHEMAS[tables.REVIEW_MESSAGES])
    labeled = spark.createDataFrame([(1, "good the good", "2", "train"), (2, None, "2", "train"), (3, "tea", "9", "train"), (4, "tea", "1", "val")],
                                    "review_id long, clean_text string, label string, split string")
    found = wording.weekly_text_drift(labeled, records, ["the"])
    got = {str(r.week): tuple(r)[1:] for r in found.collect()}
    # Half of the words are the only one in training: (log2(4/3) + log2(2/3)/2 + 1/2) / 2.
    apart = (math.log2(4 / 3) + math.log2(2 / 3) / 2 + 1 / 2) / 2
    assert got == {"2024-01-01": (2, 4, 2, pytest.approx(apart)), "2024-01-08": (2, 0, 0, None)}
    # A filter on what is decoded or split into words would do that again for each message.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and ("from_json" in line or "UDF(" in line)]
