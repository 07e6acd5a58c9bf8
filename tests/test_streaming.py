"""Streams: restart without loss or repeats, and final results equal to batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revsense.plans import messages, reports, training
from revsense.sources.topic import Topic
from revsense.streaming import live, runner, scorer
from tests.oracle import assert_same_rows


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one sub-batch at a time."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage(spark, source_paths, topic_dir, start, stop):
    """Copy parts ``start`` to ``stop - 1`` into the watched folder, as new files."""
    for i in range(start, stop):
        spark.read.parquet(source_paths[i]).coalesce(1).write.parquet(f"{topic_dir}/batch{i}")


@pytest.fixture(scope="module")
def model(spark, sf_small):
    labeled = spark.read.parquet(f"{sf_small}/labeled_splits.parquet")
    words = training._model_stop_words(spark, sf_small)
    return training.fit_candidates(labeled, words).pipeline()


def test_scorer_restart_keeps_every_record_once(spark, odd_dir, tmp_path, model):
    records = spark.read.parquet(f"{odd_dir}/review_messages.parquet")
    parts = _write_parts(records, str(tmp_path / "parts"), 3)
    watched = str(tmp_path / "topic")
    paths = scorer.ScorerPaths(str(tmp_path / "scorer"))
    topic = Topic(path=f"{watched}/*", max_files_per_trigger=1)

    _stage(spark, parts, watched, 0, 2)
    first = scorer.score_topic(spark, topic, model, paths).count()
    _stage(spark, parts, watched, 2, 3)
    stored = scorer.score_topic(spark, topic, model, paths)
    # A third run with nothing new adds nothing.
    again = scorer.score_topic(spark, topic, model, paths)

    accepted = messages.decode_records(records).where("accepted")
    assert 0 < first < accepted.count()
    assert stored.count() == accepted.count() == again.count()
    assert stored.select("partition_id", "msg_offset").distinct().count() == stored.count()
    rejects = scorer.read_rejects(spark, paths)
    assert rejects.count() + stored.count() == records.count()
    # Streamed predictions equal batch scoring of the same messages.
    batch = accepted.select("partition_id", "msg_offset", "clean_text")
    from revsense.plans.scoring import predict
    want = predict(model, batch).select("partition_id", "msg_offset", "predicted_label")
    got = stored.select("partition_id", "msg_offset", "predicted_label")
    assert sorted(got.collect()) == sorted(want.collect())
    # The table is partitioned by scoring day.
    assert "day" in spark.read.parquet(paths.predictions).columns


def test_live_views_resume_and_match_batch(spark, odd_dir, tmp_path):
    store = spark.read.parquet(f"{odd_dir}/scored_reviews.parquet")
    parts = _write_parts(store.drop("oid"), str(tmp_path / "parts"), 3)
    watched = str(tmp_path / "store")
    views = {
        "totals": (live.live_totals, reports.sentiment_totals),
        "accuracy": (live.live_accuracy, reports.prediction_accuracy),
        "latest": (live.live_latest, reports.latest_predictions),
        "daily": (live.live_daily_sentiment, reports.daily_sentiment),
    }
    _stage(spark, parts, watched, 0, 1)
    for name, (view, _) in views.items():
        view(spark, f"{watched}/*", str(tmp_path / name), max_files_per_trigger=1)
    _stage(spark, parts, watched, 1, 3)
    for name, (view, batch) in views.items():
        got = view(spark, f"{watched}/*", str(tmp_path / name), max_files_per_trigger=1)
        want = batch(store)
        assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_product_counts_match_batch(spark, odd_dir, tmp_path):
    got = live.live_product_sentiment(spark, f"{odd_dir}/scored_reviews.parquet", str(tmp_path / "p"))
    store = spark.read.parquet(f"{odd_dir}/scored_reviews.parquet")
    want = store.groupBy("product_id", F.col("predicted_label").alias("label")).count()
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
    for product in ("B00KZ7QH3M", ""):
        one = reports.product_sentiment(store, product)
        mine = got.where(F.col("product_id") == product).select("label", "count")
        assert sorted(mine.collect()) == sorted(one.collect())


def test_reject_counts_stream_matches_batch(spark, odd_dir, tmp_path):
    topic = Topic(path=f"{odd_dir}/review_messages.parquet")
    got = live.live_reject_counts(spark, topic, str(tmp_path / "r"))
    want = messages.message_reject_counts_job(spark, odd_dir)
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_empty_stream_gives_zero_totals(spark, tmp_path):
    empty = tmp_path / "empty"
    spark.createDataFrame([], "review_id string, product_id string, user_id string, score double, text string, "
                          "real_label string, predicted_label string, scored_at string").write.parquet(str(empty))
    got = live.live_totals(spark, str(empty), str(tmp_path / "t")).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, 0)]


def test_archive_matches_decoder(spark, odd_dir, tmp_path):
    got = scorer.archive_review_messages_job(spark, odd_dir, str(tmp_path / "a"))
    records = spark.read.parquet(f"{odd_dir}/review_messages.parquet")
    want = messages.decode_records(records, keep=("partition_id", "msg_offset", "sent_at")).where("accepted")
    want = want.select(*scorer.ARCHIVE_COLUMNS)
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_replay_totals(spark, sf_small, tmp_path):
    out = scorer.replay_test_split_job(spark, sf_small, str(tmp_path / "replay")).first()
    labeled = spark.read.parquet(f"{sf_small}/labeled_splits.parquet")
    sendable = messages.split_messages(labeled).where("value is not null")
    assert out.total == sendable.count()
    assert out.positive + out.neutral + out.negative == out.total
    assert 0 <= out.correct <= out.total


def test_snapshot_replay_overwrites_same_batch(spark, tmp_path):
    path = str(tmp_path / "snap")
    df = spark.createDataFrame([(1,)], "x int")
    runner.write_batch(df, path, 0)
    runner.write_batch(df, path, 0)
    assert spark.read.parquet(path).count() == 1


def test_changelog_compaction_keeps_latest_values(spark, tmp_path, monkeypatch):
    schema = "k string, v bigint"
    path = str(tmp_path / "log")
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    write = runner.changelog_writer(path, ["k"], ["v"], schema, compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), i)
    got = {r.k: r.v for r in runner.read_changelog(spark, path, ["k"], ["v"], schema).collect()}
    assert got == {"a": 3, "b": 5, "c": 1}
    assert runner.batch_ids(spark, f"{path}/compacted") == [2, 4]
    # Replaying a trigger rewrites its own folders and gives the same view.
    write(spark.createDataFrame(batches[4], schema), 4)
    again = {r.k: r.v for r in runner.read_changelog(spark, path, ["k"], ["v"], schema).collect()}
    assert again == got


def test_product_counts_with_many_triggers_and_compaction(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    store = spark.read.parquet(f"{odd_dir}/scored_reviews.parquet").drop("oid")
    parts = _write_parts(store, str(tmp_path / "parts"), 5)
    watched = str(tmp_path / "store")
    _stage(spark, parts, watched, 0, 5)
    got = live.live_product_sentiment(spark, f"{watched}/*", str(tmp_path / "p"), max_files_per_trigger=1)
    assert runner.batch_ids(spark, str(tmp_path / "p" / "changelog" / "compacted")) == [2, 4]
    want = store.groupBy("product_id", F.col("predicted_label").alias("label")).count()
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_replayed_scorer_trigger_replaces_its_output(spark, odd_dir, tmp_path, model):
    records = spark.read.parquet(f"{odd_dir}/review_messages.parquet")
    batch = scorer.decoded_stream(records.withColumn("_stamp", F.lit("2026-12-01 10:00:00").cast("timestamp")))
    paths = scorer.ScorerPaths(str(tmp_path / "s"))
    write = scorer.scorer_writer(model, paths)
    write(batch, 0)
    first = sorted(scorer.read_predictions(spark, paths).collect())
    write(batch, 0)
    assert sorted(scorer.read_predictions(spark, paths).collect()) == first
    assert scorer.read_rejects(spark, paths).count() + len(first) == records.count()


def test_replayed_latest_trigger_gives_same_snapshot(spark, odd_dir, tmp_path):
    store = spark.read.parquet(f"{odd_dir}/scored_reviews.parquet").drop("oid")
    first, second = store.randomSplit([0.5, 0.5], seed=3)
    snapshots = str(tmp_path / "snap")
    merge = live.latest_merger(snapshots)
    merge(first, 0)
    merge(second, 1)
    once = sorted(runner.read_latest_snapshot(spark, snapshots, live.LATEST_SCHEMA).collect())
    merge(second, 1)
    assert sorted(runner.read_latest_snapshot(spark, snapshots, live.LATEST_SCHEMA).collect()) == once
    want = reports.latest_predictions(store)
    assert_same_rows(runner.read_latest_snapshot(spark, snapshots, live.LATEST_SCHEMA), want.columns,
                     [tuple(r) for r in want.collect()])


def test_live_mode_refreshes_while_running(spark, odd_dir, tmp_path):
    store = spark.read.parquet(f"{odd_dir}/scored_reviews.parquet").drop("oid")
    parts = _write_parts(store, str(tmp_path / "parts"), 2)
    watched = str(tmp_path / "store")
    root = str(tmp_path / "totals")
    assert live.read_totals(spark, root).first().total == 0
    _stage(spark, parts, watched, 0, 1)
    query = live.start_totals(spark, f"{watched}/*", root)
    try:
        query.processAllAvailable()
        first = live.read_totals(spark, root).first().total
        _stage(spark, parts, watched, 1, 2)
        query.processAllAvailable()
        final = live.read_totals(spark, root).first()
    finally:
        query.stop()
    assert 0 < first < final.total == store.count()
    want = reports.sentiment_totals(store).first()
    assert tuple(final) == tuple(want)
