"""Missed records, scoring delays, complaint words, and the service from end to end."""

from __future__ import annotations

import datetime as dt

import pytest

from revsense.plans import messages, reports
from revsense.sources import csv_files
from revsense.streaming import backfill, dashboard, scorer
from tests.oracle import assert_matches_oracle


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("name, job", [("scoring_delay", messages.scoring_delay_job),
                                       ("product_complaint_words", reports.product_complaint_words_job)])
def test_matches_sql(spark, request, folder, name, job):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(job(spark, tables_dir), tables_dir, name)


def test_delays_are_rounded_down_and_never_interpolated(spark):
    sent = dt.datetime(2026, 1, 1, 23, 59, 59, 500_000)
    topic = spark.createDataFrame([(0, i, sent) for i in range(4)], "partition_id int, msg_offset long, sent_at timestamp")
    late = [(0, 0, -0.5), (0, 1, 0.4), (0, 2, 0.5), (0, 2, 9.9), (0, 3, None), (1, 0, 5.0)]
    log = spark.createDataFrame([(p, o, None if s is None else sent + dt.timedelta(seconds=s)) for p, o, s in late],
                                "partition_id int, msg_offset long, scored_at timestamp")
    got = {r.day.day: tuple(r)[1:] for r in messages.scoring_delay(topic, log).collect()}
    assert got == {1: (2, -1, 0, 0, 0), 2: (2, 0, 9, 9, 9)}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_missed_records_are_scored_once(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    decoded = messages.decode_review_messages_job(spark, tables_dir).where("accepted")
    log = {(r.partition_id, r.msg_offset) for r in spark.read.parquet(f"{tables_dir}/scoring_log.parquet").collect()}
    missed = sorted({(r.partition_id, r.msg_offset) for r in decoded.collect()} - log)
    first = backfill.backfill_unscored_messages_job(spark, tables_dir, str(tmp_path / "store"))
    assert missed and sorted((r.partition_id, r.msg_offset) for r in first.collect()) == missed
    assert backfill.backfill_unscored_messages_job(spark, tables_dir, str(tmp_path / "store")).count() == 0
    assert scorer.read_predictions(spark, scorer.ScorerPaths(str(tmp_path / "store"))).count() == len(missed)
    assert backfill.read_log(spark, str(tmp_path / "store" / "scoring_log")).count() == len(missed)


def test_topic_to_dashboard_counts_every_accepted_record_once(spark, sf_small, tmp_path):
    accepted = messages.decode_review_messages_job(spark, sf_small).where("accepted")
    want = {r.product_id: r["count"] for r in accepted.groupBy("product_id").count().collect()}
    for _ in range(2):  # The second run finds nothing new on the topic.
        rows = dashboard.topic_to_dashboard_job(spark, sf_small, str(tmp_path / "run")).collect()
        assert {r.product_id: r.total for r in rows} == want
        assert all(r.total == r.positive + r.neutral + r.negative >= r.correct for r in rows)
    totals = spark.read.parquet(str(tmp_path / "run" / "reports" / "sentiment_totals")).first()
    assert totals.total == sum(want.values())
    assert spark.read.parquet(str(tmp_path / "run" / "reports" / "latest_predictions")).count() == 10


def test_service_from_raw_csv(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/food_reviews.parquet")
    names = {column: name for name, (column, _) in csv_files.RAW_CSV_COLUMNS.items()}
    raw.select(*[raw[column].alias(name) for column, name in names.items()]).write.csv(
        str(tmp_path / "export"), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    from_csv, from_table = [
        dashboard.raw_reviews_to_dashboard_job(spark, sf_small, path, str(tmp_path / name)).first()
        for name, path in (("csv", str(tmp_path / "export")), ("table", None))]
    r = from_csv
    assert r.loaded == raw.count() and r.complete == r.train_rows + r.val_rows + r.test_rows
    assert r.test_rows == r.published == r.stored == r.positive + r.neutral + r.negative >= r.correct
    assert tuple(from_csv)[:7] == tuple(from_table)[:7]
