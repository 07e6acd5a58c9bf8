"""The service end to end: from the topic, or the raw export, to the dashboard's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import MODEL_LIST
from revsense.operators.vocabulary import stop_words
from revsense.plans import prepare, reports, training
from revsense.plans.messages import publish_test_split
from revsense.session import fresh_dir, join_path
from revsense.sources import tables
from revsense.sources.store import report_rows
from revsense.sources.topic import Topic, read_records
from revsense.streaming.scorer import ScorerPaths, prediction_counts, replay_totals, score_topic

REPORTS = {
    "latest_predictions": reports.latest_predictions,
    "daily_sentiment": reports.daily_sentiment,
    "product_sentiment": reports.product_sentiment_all,
    "sentiment_totals": reports.sentiment_totals,
}


def write_reports(stored: DataFrame, path: str) -> None:
    """Write each of the dashboard's reports over the stored predictions to its own folder."""
    for name, report in REPORTS.items():
        report(report_rows(stored)).write.mode("overwrite").parquet(join_path(path, name))


def topic_to_dashboard_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score the topic as a stream, write the reports, and return the counts of each product.

    Called again with the same ``root``, it goes on where the scorer stopped.
    """
    root = root or fresh_dir(spark, "dashboard")
    topic = Topic(path=tables.table_path(tables_dir, tables.REVIEW_MESSAGES))
    stored = score_topic(spark, topic, training.ensure_model(spark, tables_dir), ScorerPaths(join_path(root, "scorer")))
    write_reports(stored, join_path(root, "reports"))
    return stored.groupBy("product_id").agg(*prediction_counts())


def raw_reviews_to_dashboard_job(spark: SparkSession, tables_dir: str, raw_csv: str | None = None,
                                 root: str | None = None) -> DataFrame:
    """Prepare the raw export, train, publish the test split, score it, report; return one row of counts.

    ``root`` must be a new folder: everything that the run makes goes there.
    """
    root = root or fresh_dir(spark, "service")
    prepared, model_path = join_path(root, "prepared"), join_path(root, "best_model")
    splits = prepare.prepare_review_splits_job(spark, tables_dir, prepared, raw_csv)
    labeled = splits.withColumn("label", F.col("label").cast("string"))
    words = stop_words(tables.word_lists(spark, tables_dir), MODEL_LIST)
    training.train_sentiment_model(spark, labeled, words, model_path)
    topic = Topic(path=join_path(root, "topic"))
    publish_test_split(labeled, topic)
    stored = score_topic(spark, topic, training.load_pipeline(model_path), ScorerPaths(join_path(root, "scorer")))
    write_reports(stored, join_path(root, "reports"))
    rows = {r.stage: r.rows for r in spark.read.parquet(join_path(prepared, "row_counts")).collect()}
    counts = [rows.get(stage, 0) for stage in ("loaded", "complete", "train", "val", "test")]
    names = ("loaded", "complete", "train_rows", "val_rows", "test_rows", "published",
             "stored", "positive", "neutral", "negative", "correct")
    return spark.createDataFrame([(*counts, read_records(spark, topic).count(), *replay_totals(stored).first())],
                                 ", ".join(f"{name} bigint" for name in names))
