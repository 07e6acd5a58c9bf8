"""Stores on any file system, late rows in the archive, and reports over what the scorer wrote."""

from __future__ import annotations

import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revsense.functions.messages import decode_column
from revsense.functions.text import noun_lemma, rule_candidates
from revsense.plans import messages, prepare, reports, training
from revsense.session import path_exists
from revsense.sources import store as prediction_store
from revsense.sources.tables import SCHEMAS
from revsense.sources.topic import Topic, read_record_stream, read_records
from revsense.streaming import live, scorer


def predictions(spark, rows):
    """Store rows from (id, predicted label, time)."""
    full = [(f"o{i}", f"r{i}", "p", "u", 5.0, "tea", "positive", label, at) for i, label, at in rows]
    return spark.createDataFrame(full, SCHEMAS["scored_reviews"])


def test_archive_takes_late_rows_and_days_in_between(spark, tmp_path):
    path = tmp_path / "archive"
    first = [(1, "positive", "2026-01-01T10:00:00"), (2, "neutral", "2026-01-03T10:00:00")]
    prediction_store.archive_by_day(predictions(spark, first), str(path))
    unchanged = {f.name for f in (path / "day=2026-01-03").iterdir()}
    more = [*first, (3, "negative", "2026-01-01T23:00:00"), (4, "positive", "2026-01-02T00:00:00.5"),
            (5, "positive", "2026-01-04T00:00:00"), (6, "positive", None)]
    got = prediction_store.archive_by_day(predictions(spark, more), str(path))
    assert sorted(r.review_id for r in got.collect()) == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert {f.name for f in (path / "day=2026-01-03").iterdir()} == unchanged
    again = prediction_store.archive_by_day(predictions(spark, more), str(path))
    assert again.count() == 6


def test_share_of_classes_without_predictions(spark):
    only = predictions(spark, [(1, "positive", "2026-01-01T10:00:00"), (2, "unknown", "2026-01-01T10:00:00")])
    got = {tuple(r) for r in reports.predicted_share(only, "p").collect()}
    assert got == {("all", "positive", 1, 1.0), ("all", "neutral", 0, 0.0), ("all", "negative", 0, 0.0),
                   ("product", "positive", 1, 0.5), ("product", "unknown", 1, 0.5)}
    none = {tuple(r) for r in reports.predicted_share(only.limit(0), "p").collect()}
    assert none == {("all", name, 0, None) for name in ("positive", "neutral", "negative")}


def test_invalid_json_and_spelled_numbers(spark):
    # Payloads made up for the test.
    bad = ["{'label': 1}", '{"label":1}}', '{"label":1} {"x":2}', '{"label":1} junk}', '{"label":1},{"label":2}', "[{}]"]
    good = {'{"Id": 1.50}': "1.50", ' {"Id":1e2, "label": 2}\n': "1e2", '{"Id":"7.0"}': "7.0", '{"Id":{"Id":3}}': '{"Id":3}', "{}": ""}
    frame = spark.createDataFrame([(p,) for p in [*bad, *good]], "payload string")
    got = {r.payload: r._m for r in decode_column(frame).collect()}
    assert {got[p].reason for p in bad} == {"malformed"}
    assert {p: got[p].review_id for p in good} == good


def test_large_lexicon_plans_fast_and_keeps_the_rule(spark):
    stems = [f"{a}{b}{c}" for a in "bcdfghklmnprst" for b in ("an", "el", "it", "oss", "ur") for c in ("ch", "d", "f", "man", "s", "x", "y", "z")]
    nouns = stems + [f"q{i}w" for i in range(120_000)]
    odd = {"mice": "mouse", "bandies": stems[0]}
    words = [s + e for s in stems for e in ("", "s", "es", "ies", "ves")] + [*odd, "q77ws", "unknown"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    known = set(nouns)
    column = noun_lemma(F.col("word"), nouns, odd)
    start = time.perf_counter()
    lemmas = frame.select("word", column.alias("lemma"))
    lemmas._jdf.queryExecution().executedPlan()
    assert time.perf_counter() - start < 2
    for r in lemmas.collect():
        found = [c for c in rule_candidates(r.word, odd) if c in known]
        assert r.lemma == (min(found, key=len) if found else r.word)


@pytest.fixture(scope="module")
def scored(spark, sf_small, tmp_path_factory):
    """Predictions that the stream scorer has stored, three files of the topic in as many triggers."""
    root = tmp_path_factory.mktemp("scored")
    records = spark.read.parquet(f"{sf_small}/review_messages.parquet")
    records.repartition(3).write.parquet(str(root / "topic"))
    topic = Topic(path=str(root / "topic"), max_files_per_trigger=1)
    paths = scorer.ScorerPaths(str(root / "scorer"))
    assert "Repartition" not in read_record_stream(spark, topic)._jdf.queryExecution().logical().toString()
    scorer.score_topic(spark, topic, training.ensure_model(spark, sf_small), paths)
    assert spark.read.parquet(paths.predictions).select("batch_id").distinct().count() == 3
    assert spark.read.parquet(paths.predictions).count() == messages.decode_records(records).where("accepted").count()
    return paths.predictions


def test_reports_and_live_views_read_what_the_scorer_stored(spark, scored, tmp_path):
    rows = spark.read.parquet(scored).collect()
    store = prediction_store.report_rows(spark.read.parquet(scored))
    days = Counter((r.scored_at.strftime("%Y-%m-%d"), r.predicted_label) for r in rows)
    assert {(r.date, r.label): r["count"] for r in reports.daily_sentiment(store).collect()} == days
    daily = live.live_daily_sentiment(spark, scored, str(tmp_path / "daily"))
    assert {(r.date, r.label): r["count"] for r in daily.collect()} == days
    newest = sorted((r.scored_at for r in rows), reverse=True)[:10]
    for view in (reports.latest_predictions(store), live.live_latest(spark, scored, str(tmp_path / "latest"))):
        assert [datetime.fromisoformat(r.scored_at) for r in view.orderBy("position").collect()] == newest


def test_default_file_system_need_not_be_local(spark, sf_small, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    (tmp_path / "store").mkdir()
    conf.set("fs.viewfs.mounttable.reviews.link./shared", f"file://{tmp_path}/store")
    conf.set("fs.defaultFS", "viewfs://reviews/")
    try:
        store = spark.read.parquet(f"file://{sf_small}/scored_reviews.parquet")
        store.write.parquet("/shared/scored_reviews.parquet")
        assert path_exists(spark, "/shared/scored_reviews.parquet") and not path_exists(spark, f"{tmp_path}/store")
        totals = live.live_totals(spark, "/shared/scored_reviews.parquet", "/shared/totals").first()
        assert tuple(totals) == tuple(reports.sentiment_totals(store).first())
        topic = Topic(path="/shared/topic")
        labeled = spark.read.parquet(f"file://{sf_small}/labeled_splits.parquet")
        for _ in range(2):
            messages.publish_test_split(labeled, topic)
        sent = read_records(spark, topic)
        assert sent.count() == sent.select("partition_id", "msg_offset").distinct().count() > 0
    finally:
        conf.set("fs.defaultFS", before)


def test_from_csv_to_counted_splits(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/food_reviews.parquet")
    names = {"review_id": "Id", "product_id": "ProductId", "user_id": "UserId", "score": "Score", "summary": "Summary", "text": "Text"}
    export = raw.select(*[F.col(c).alias(n) for c, n in names.items()])
    export.coalesce(1).write.option("header", True).option("escape", '"').option("quoteAll", True).csv(str(tmp_path / "csv"))
    stored = prepare.prepare_review_splits_job(spark, sf_small, str(tmp_path / "out"), raw_csv=str(tmp_path / "csv"))
    counts = {r.stage: r["rows"] for r in spark.read.parquet(str(tmp_path / "out" / "row_counts")).collect()}
    complete = prepare.complete_reviews(raw).count()
    held = -(-complete // 5)
    assert counts == {"loaded": raw.count(), "complete": complete, "train": complete - held,
                      "val": held - -(-held // 2), "test": -(-held // 2)}
    assert Counter(r.split for r in stored.collect()) == {k: counts[k] for k in ("train", "val", "test")}
