"""Reports over the prediction store, against DuckDB and hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from revsense.plans import reports
from revsense.sources import store as prediction_store
from tests.oracle import assert_matches_oracle

JOBS = {
    "daily_sentiment": reports.daily_sentiment_job,
    "product_sentiment": reports.product_sentiment_job,
    "sentiment_totals": reports.sentiment_totals_job,
    "daily_sentiment_pivot": reports.daily_sentiment_pivot_job,
    "distinct_days": reports.distinct_days_job,
    "predicted_share": reports.predicted_share_job,
    "product_sentiment_all": reports.product_sentiment_all_job,
    "top_negative_products": reports.top_negative_products_job,
    "product_daily_sentiment": reports.product_daily_sentiment_job,
    "sentiment_by_score": reports.sentiment_by_score_job,
    "daily_label_mix": reports.daily_label_mix_job,
    "prediction_accuracy": reports.prediction_accuracy_job,
    "daily_accuracy": reports.daily_accuracy_job,
    "confusion_matrix": reports.confusion_matrix_job,
    "class_precision_recall": reports.class_precision_recall_job,
    "distinct_review_sentiment": reports.distinct_review_sentiment_job,
    "duplicate_predictions": reports.duplicate_predictions_job,
    "latest_predictions": reports.latest_predictions_job,
    "feed_cards": reports.feed_cards_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_oracle(spark, sf_medium, name):
    assert_matches_oracle(JOBS[name](spark, sf_medium), sf_medium, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_on_odd_rows(spark, odd_dir, name):
    assert_matches_oracle(JOBS[name](spark, odd_dir), odd_dir, name)


SCHEMA = ("oid string, review_id string, product_id string, user_id string, score double, "
          "text string, real_label string, predicted_label string, scored_at string")


def _store(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_totals_on_empty_and_unknown(spark):
    empty = _store(spark, [])
    assert reports.sentiment_totals(empty).collect() == [Row(total=0, positive=0, neutral=0, negative=0)]
    one = _store(spark, [("1", "r", "p", "u", 1.0, "t", "negative", "unknown", "2026-01-01T00:00:00")])
    assert reports.sentiment_totals(one).collect() == [Row(total=1, positive=0, neutral=0, negative=0)]


def test_pivot_keeps_unknown_only_day_and_skips_gaps(spark):
    rows = [("1", "r1", "p", "u", 5.0, "t", "positive", "positive", "2026-01-01T10:00:00"),
            ("2", "r2", "p", "u", 5.0, "t", "positive", "unknown", "2026-01-03T10:00:00.5")]
    got = {r.date: (r.positive, r.neutral, r.negative)
           for r in reports.daily_sentiment_pivot(_store(spark, rows)).collect()}
    assert got == {"2026-01-01": (1, 0, 0), "2026-01-03": (0, 0, 0)}


def test_unknown_product_gives_no_rows(spark, sf_small):
    assert reports.product_sentiment_job(spark, sf_small, "NO-SUCH-PRODUCT").count() == 0


def test_latest_keeps_newest_ten_in_order(spark):
    rows = [(str(i), f"r{i}", "p", "u", 5.0, "t", "positive", "positive",
             f"2026-01-01T00:00:{i:02d}" + (".000001" if i % 2 else "")) for i in range(12)]
    got = reports.latest_predictions(_store(spark, rows)).orderBy("position").collect()
    assert [r.review_id for r in got] == [f"r{i}" for i in range(11, 1, -1)]
    assert [r.position for r in got] == list(range(1, 11))


def test_feed_preview(spark):
    rows = [("1", "a", "p", "u", 5.0, "tea", "positive", "positive", "2026-01-01T00:00:03"),
            ("2", "b", "p", "u", 5.0, "", "positive", "negative", "2026-01-01T00:00:02"),
            ("3", "c", "p", "u", 5.0, "x" * 200, "positive", "neutral", "2026-01-01T00:00:01")]
    got = reports.feed_cards(_store(spark, rows)).orderBy("position").collect()
    assert [r.preview for r in got] == ["tea...", "", "x" * 150 + "..."]
    assert [r.badge for r in got] == ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def test_archive_matches_oracle(spark, odd_dir, tmp_path):
    got = reports.archive_predictions_by_day_job(spark, odd_dir, str(tmp_path / "archive"))
    assert_matches_oracle(got, odd_dir, "archive_predictions_by_day")


def test_archive_adds_new_days_without_rewriting_old(spark, tmp_path):
    path = str(tmp_path / "archive")
    day1 = [("1", "r1", "p", "u", 5.0, "t", "positive", "positive", "2026-01-01T10:00:00"),
            ("2", "r2", "p", "u", 5.0, "t", "positive", "negative", "2026-01-02T10:00:00.25")]
    prediction_store.archive_by_day(_store(spark, day1), path)
    old_files = sorted(p.name for p in (tmp_path / "archive" / "day=2026-01-01").iterdir())
    day2 = day1 + [("3", "r3", "p", "u", 1.0, "t", "negative", "negative", "2026-01-03T00:00:01")]
    out = prediction_store.archive_by_day(_store(spark, day2), path)
    assert sorted(r.review_id for r in out.collect()) == ["r1", "r2", "r3"]
    assert sorted(p.name for p in (tmp_path / "archive" / "day=2026-01-01").iterdir()) == old_files
    row = out.where("review_id = 'r2'").first()
    assert str(row.scored_at) == "2026-01-02 10:00:00.250000" and str(row.day) == "2026-01-02"


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_reviewer_sentiment_matches_oracle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(reports.reviewer_sentiment_job(spark, tables_dir), tables_dir, "reviewer_sentiment")


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_product_label_drift_matches_oracle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(reports.product_label_drift_job(spark, tables_dir), tables_dir, "product_label_drift")


def test_daily_reports_come_by_date(spark, sf_small):
    for job in (reports.daily_sentiment_job, reports.daily_sentiment_pivot_job, reports.distinct_days_job):
        dates = [r.date for r in job(spark, sf_small).collect()]
        assert dates == sorted(dates)
