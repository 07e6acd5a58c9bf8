"""Live views kept up to date while predictions and topic records stream in.

Each view is a streaming aggregate with its state in the checkpoint, written
per trigger by ``foreachBatch`` (see ``runner``):

* totals and accuracy keep one row of state and write a one-row snapshot;
* the latest-ten feed merges each trigger's newest rows with the previous
  snapshot, so its state is ten rows;
* counts per day and per outcome (a few rows per day) write the whole
  result per trigger; counts per product, whose key space grows with the
  catalogue, run in update mode and write only the keys a trigger changed,
  to a changelog.  No watermark is set, so a row that arrives late for an
  earlier day still counts in that day.

For live use, ``start_*`` starts a view refreshing every 2 seconds
(``runner.LIVE_REFRESH``) and returns the running query, and ``read_*``
returns the view's current state.  ``live_*`` drains the input available now
(``availableNow``) and returns the final view; the ``*_job`` functions do so
for the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsense.config import CLASS_NAMES, FEED_SIZE
from revsense.functions.messages import decode_column, outcome
from revsense.functions.times import day_key, iso_local_time
from revsense.plans.reports import PREDICTION_FIELDS
from revsense.session import fresh_dir, join_path
from revsense.sources import tables
from revsense.sources.store import report_rows, stored_schema
from revsense.sources.topic import Topic, read_record_stream, stream_path
from revsense.streaming import runner

TOTALS_SCHEMA = "total bigint, positive bigint, neutral bigint, negative bigint"
ACCURACY_SCHEMA = "rows bigint, correct bigint, accuracy double"
LATEST_SCHEMA = ("position int, review_id string, product_id string, user_id string, score double, "
                 "text string, real_label string, predicted_label string, scored_at string")
DAILY_SCHEMA = "date string, label string, count bigint"
PRODUCT_SCHEMA = "product_id string, label string, count bigint"
OUTCOME_SCHEMA = "outcome string, records bigint"


def prediction_stream(spark: SparkSession, store_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The prediction store read as a stream of new files, whoever has written it."""
    reader = spark.readStream.schema(stored_schema(spark, store_path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return report_rows(reader.parquet(stream_path(spark, store_path)))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _checkpoint(root: str) -> str:
    return join_path(root, "checkpoint")


def _snapshots(root: str) -> str:
    return join_path(root, "snapshots")


def _changelog(root: str) -> str:
    return join_path(root, "changelog")


# --- aggregates ----------------------------------------------------------------------------

def totals_aggregate(predictions: DataFrame) -> DataFrame:
    label = F.col("predicted_label")
    return predictions.agg(F.count(F.lit(1)).alias("total"),
                           *[_count_if(label == name).alias(name) for name in ("positive", "neutral", "negative")])


def accuracy_aggregate(predictions: DataFrame) -> DataFrame:
    labelled = predictions.where(F.col("real_label").isin(list(CLASS_NAMES)))
    agg = labelled.agg(F.count(F.lit(1)).alias("rows"),
                       _count_if(F.col("predicted_label") == F.col("real_label")).alias("correct"))
    return agg.select("rows", "correct",
                      F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))


def daily_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy(day_key("scored_at").alias("date"), F.col("predicted_label").alias("label")).agg(
        F.count(F.lit(1)).alias("count"))


def product_counts(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("product_id", F.col("predicted_label").alias("label")).agg(
        F.count(F.lit(1)).alias("count"))


def outcome_counts(records: DataFrame) -> DataFrame:
    decoded = decode_column(records.select("payload"))
    return decoded.groupBy(outcome(F.col("_m.reason")).alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


# --- the latest-ten feed ---------------------------------------------------------------------

def _newest_first() -> list[Column]:
    return [F.col("_t").desc_nulls_last(), F.col("review_id").desc(), F.col("product_id").desc(),
            F.col("user_id").desc(), F.col("text").desc(), F.col("predicted_label").desc(),
            F.col("scored_at").desc()]


def latest_merger(snapshots: str, n: int = FEED_SIZE) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges a trigger's rows into the newest-``n`` snapshot."""
    columns = [field.split()[0] for field in LATEST_SCHEMA.split(", ")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch.select(*PREDICTION_FIELDS)
        previous = _previous_snapshot(spark, snapshots, batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous.select(*PREDICTION_FIELDS))
        timed = candidates.withColumn("_t", iso_local_time("scored_at"))
        top = timed.orderBy(*_newest_first()).limit(n)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))
        runner.write_batch(numbered.select(*columns), snapshots, batch_id)

    return merge


def _previous_snapshot(spark: SparkSession, snapshots: str, batch_id: int) -> DataFrame | None:
    last = runner.latest_batch_below(spark, snapshots, batch_id)
    return None if last is None else runner.read_batch(spark, snapshots, last, LATEST_SCHEMA)


# --- starting views ----------------------------------------------------------------------------

def _start_snapshots(aggregate: DataFrame, root: str, trigger: dict | None) -> StreamingQuery:
    return runner.start(aggregate, None, _checkpoint(root), trigger or runner.LIVE_REFRESH,
                        output_mode="complete", foreach_batch=runner.snapshot_writer(_snapshots(root)))


def start_totals(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start_snapshots(totals_aggregate(prediction_stream(spark, store_path, max_files_per_trigger)),
                            root, trigger)


def start_accuracy(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start_snapshots(accuracy_aggregate(prediction_stream(spark, store_path, max_files_per_trigger)),
                            root, trigger)


def start_latest(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = prediction_stream(spark, store_path, max_files_per_trigger)
    return runner.start(stream, None, _checkpoint(root), trigger or runner.LIVE_REFRESH,
                        foreach_batch=latest_merger(_snapshots(root)))


def start_daily_sentiment(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start_snapshots(daily_counts(prediction_stream(spark, store_path, max_files_per_trigger)),
                            root, trigger)


def start_product_sentiment(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    counts = product_counts(prediction_stream(spark, store_path, max_files_per_trigger))
    writer = runner.changelog_writer(_changelog(root), ["product_id", "label"], ["count"], PRODUCT_SCHEMA)
    return runner.start(counts, None, _checkpoint(root), trigger or runner.LIVE_REFRESH, output_mode="update",
                        foreach_batch=writer)


def start_reject_counts(spark: SparkSession, topic: Topic, root: str, trigger: dict | None = None) -> StreamingQuery:
    return _start_snapshots(outcome_counts(read_record_stream(spark, topic)), root, trigger)


# --- reading views -------------------------------------------------------------------------------

def _read_snapshot(spark: SparkSession, root: str, schema: str, empty: list) -> DataFrame:
    latest = runner.read_latest_snapshot(spark, _snapshots(root), schema)
    return latest if latest is not None else spark.createDataFrame(empty, schema)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals; zeros before any row has arrived."""
    return _read_snapshot(spark, root, TOTALS_SCHEMA, [(0, 0, 0, 0)])


def read_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return _read_snapshot(spark, root, ACCURACY_SCHEMA, [(0, 0, None)])


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    return _read_snapshot(spark, root, LATEST_SCHEMA, [])


def read_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _read_snapshot(spark, root, DAILY_SCHEMA, [])


def read_product_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return runner.read_changelog(spark, _changelog(root), ["product_id", "label"], ["count"], PRODUCT_SCHEMA)


def read_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read_snapshot(spark, root, OUTCOME_SCHEMA, [])


# --- draining the available input ------------------------------------------------------------------

def live_totals(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    runner.run_to_end(start_totals(spark, store_path, root, trigger or runner.AVAILABLE_NOW, max_files_per_trigger))
    return read_totals(spark, root)


def live_accuracy(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    runner.run_to_end(start_accuracy(spark, store_path, root, trigger or runner.AVAILABLE_NOW,
                                     max_files_per_trigger))
    return read_accuracy(spark, root)


def live_latest(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    runner.run_to_end(start_latest(spark, store_path, root, trigger or runner.AVAILABLE_NOW, max_files_per_trigger))
    return read_latest(spark, root)


def live_daily_sentiment(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    runner.run_to_end(start_daily_sentiment(spark, store_path, root, trigger or runner.AVAILABLE_NOW,
                                            max_files_per_trigger))
    return read_daily_sentiment(spark, root)


def live_product_sentiment(spark: SparkSession, store_path: str, root: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts per product and label; the view is a compacted changelog (see ``runner``)."""
    runner.run_to_end(start_product_sentiment(spark, store_path, root, trigger or runner.AVAILABLE_NOW,
                                              max_files_per_trigger))
    return read_product_sentiment(spark, root)


def live_reject_counts(spark: SparkSession, topic: Topic, root: str, trigger: dict | None = None) -> DataFrame:
    runner.run_to_end(start_reject_counts(spark, topic, root, trigger or runner.AVAILABLE_NOW))
    return read_reject_counts(spark, root)


# --- jobs over the tables ------------------------------------------------------------------------

def _store(tables_dir: str) -> str:
    return tables.table_path(tables_dir, tables.SCORED_REVIEWS)


def live_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_totals(spark, _store(tables_dir), fresh_dir(spark, "live_totals"))


def live_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_accuracy(spark, _store(tables_dir), fresh_dir(spark, "live_accuracy"))


def live_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_latest(spark, _store(tables_dir), fresh_dir(spark, "live_latest"))


def live_daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_daily_sentiment(spark, _store(tables_dir), fresh_dir(spark, "live_daily"))


def live_product_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_product_sentiment(spark, _store(tables_dir), fresh_dir(spark, "live_product"))


def live_reject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = Topic(path=tables.table_path(tables_dir, tables.REVIEW_MESSAGES))
    return live_reject_counts(spark, topic, fresh_dir(spark, "live_rejects"))
