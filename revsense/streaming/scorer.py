"""Streaming scorer: topic records in, prediction records out.

Records are decoded, the rejected ones are quarantined with their reason,
and every accepted one is scored with the saved model (loaded once, before
the stream starts) and appended to a Parquet table partitioned by scoring
day.  No state is kept between records, and messages arrive already cleaned,
so nothing is cleaned again.

One streaming query reads and decodes the topic once per trigger; its
``foreachBatch`` function writes the trigger's predictions and rejects.  The
scoring time is stamped in the streaming plan, where it is the trigger's
logged timestamp, so a trigger replayed after a failure reproduces the same
rows; each trigger writes only its own ``batch_id`` folders (dynamic
partition overwrite), so a replay replaces them instead of adding rows.  The
checkpoint keeps the read position, so a restarted scorer continues where it
stopped without losing or repeating records.  Repeated messages at different
offsets are scored and stored again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import label_name
from revsense.functions.messages import DECODED_FIELDS, decode_column
from revsense.plans import messages as batch_messages
from revsense.plans import training
from revsense.plans.scoring import predict
from revsense.session import fresh_dir, join_path, path_exists
from revsense.sources import tables
from revsense.sources.topic import Topic, read_record_stream
from revsense.streaming import runner

PREDICTION_COLUMNS = ("partition_id", "msg_offset", "review_id", "product_id", "user_id", "score",
                      "text", "real_label", "predicted_label", "scored_at")
ARCHIVE_COLUMNS = ("partition_id", "msg_offset", "sent_at", *DECODED_FIELDS)
REJECT_COLUMNS = ("partition_id", "msg_offset", "sent_at", "payload", "reason")


@dataclass(frozen=True)
class ScorerPaths:
    """Where one scorer keeps its outputs and checkpoints."""

    root: str

    @property
    def predictions(self) -> str:
        return join_path(self.root, "predictions")

    @property
    def rejects(self) -> str:
        return join_path(self.root, "rejects")

    def checkpoint(self, name: str) -> str:
        return join_path(self.root, "checkpoints", name)


def decoded_stream(records: DataFrame) -> DataFrame:
    """Records with the decoded message struct ``_m``."""
    return decode_column(records)


def accepted_messages(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return decoded.where(F.col("_m.reason").isNull()).select(
        "partition_id", "msg_offset", "sent_at", *[F.col(f"_m.{c}").alias(c) for c in DECODED_FIELDS], *extra)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_m.reason").isNotNull()).select(
        "partition_id", "msg_offset", "sent_at", "payload", F.col("_m.reason").alias("reason"))


def prediction_records(accepted: DataFrame, model: PipelineModel) -> DataFrame:
    """The stored record for each accepted message; ``scored_at`` must be present."""
    scored = predict(model, accepted, text_col="clean_text")
    return scored.select(
        "partition_id", "msg_offset", "review_id", "product_id", "user_id", "score",
        F.col("clean_text").alias("text"), label_name(F.col("label")).alias("real_label"),
        "predicted_label", "scored_at", F.to_date("scored_at").alias("day"))


def write_trigger(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...]) -> None:
    """Write one trigger's rows to folders of their own, replacing those of an earlier attempt."""
    (df.withColumn(runner.BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, runner.BATCH_COL).parquet(path))


def scorer_writer(model: PipelineModel | None, paths: ScorerPaths):
    """The ``foreachBatch`` function: predictions (or, without a model, the
    decoded accepted messages) and rejects of one trigger."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted = accepted_messages(batch, extra=("_stamp",))
            if model is not None:
                out = prediction_records(accepted.withColumnRenamed("_stamp", "scored_at"), model)
                write_trigger(out, paths.predictions, batch_id, ("day",))
            else:
                write_trigger(accepted.select(*ARCHIVE_COLUMNS), paths.predictions, batch_id, ())
            write_trigger(rejected_messages(batch), paths.rejects, batch_id, ())
        finally:
            batch.unpersist()
    return write


def _decoded_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    # current_timestamp() in a streaming plan is the trigger's logged time.
    records = read_record_stream(spark, topic).withColumn("_stamp", F.current_timestamp())
    return decoded_stream(records)


def start_scorer(spark: SparkSession, topic: Topic, model: PipelineModel, paths: ScorerPaths,
                 trigger: dict | None = None):
    """Start the scorer: one query writing predictions and quarantined rejects."""
    return runner.start(_decoded_topic(spark, topic), None, paths.checkpoint("scorer"), trigger,
                        foreach_batch=scorer_writer(model, paths))


def score_topic(spark: SparkSession, topic: Topic, model: PipelineModel, paths: ScorerPaths) -> DataFrame:
    """Score everything on the topic now (``availableNow``) and return the prediction table."""
    runner.run_to_end(start_scorer(spark, topic, model, paths))
    return read_predictions(spark, paths)


def _read_trigger_table(spark: SparkSession, path: str, columns: tuple[str, ...], schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # The schema is declared, as a topic without such records leaves the folder without files.
    return spark.read.schema(schema).parquet(path).select(*columns)


PREDICTION_SCHEMA = ("partition_id int, msg_offset bigint, review_id string, product_id string, "
                     "user_id string, score double, text string, real_label string, "
                     "predicted_label string, scored_at timestamp")
ARCHIVE_SCHEMA = ("partition_id int, msg_offset bigint, sent_at timestamp, review_id string, "
                  "product_id string, user_id string, score double, label double, clean_text string")
REJECT_SCHEMA = "partition_id int, msg_offset bigint, sent_at timestamp, payload string, reason string"


def read_predictions(spark: SparkSession, paths: ScorerPaths) -> DataFrame:
    return _read_trigger_table(spark, paths.predictions, PREDICTION_COLUMNS, PREDICTION_SCHEMA)


def read_rejects(spark: SparkSession, paths: ScorerPaths) -> DataFrame:
    return _read_trigger_table(spark, paths.rejects, REJECT_COLUMNS, REJECT_SCHEMA)


def archive_stream(spark: SparkSession, topic: Topic, paths: ScorerPaths, trigger: dict | None = None):
    """Append every accepted message, decoded, to a table; quarantine the rest."""
    return runner.start(_decoded_topic(spark, topic), None, paths.checkpoint("archive"), trigger,
                        foreach_batch=scorer_writer(None, paths))


# --- jobs over the tables ----------------------------------------------------------------

def _topic(spark: SparkSession, tables_dir: str) -> Topic:
    return Topic(path=tables.table_path(tables_dir, tables.REVIEW_MESSAGES))


def score_review_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score the review topic as a stream with the saved model."""
    model = training.ensure_model(spark, tables_dir)
    paths = ScorerPaths(root or fresh_dir(spark, "scorer"))
    return score_topic(spark, _topic(spark, tables_dir), model, paths)


def archive_review_messages_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive the accepted topic records through a stream and return the archive."""
    paths = ScorerPaths(root or fresh_dir(spark, "archive"))
    runner.run_to_end(archive_stream(spark, _topic(spark, tables_dir), paths))
    return _read_trigger_table(spark, paths.predictions, ARCHIVE_COLUMNS, ARCHIVE_SCHEMA)


def replay_test_split_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the test split, score it as a stream and report the totals."""
    root = root or fresh_dir(spark, "replay")
    topic = Topic(path=join_path(root, "topic"))
    batch_messages.publish_test_split(tables.labeled_splits(spark, tables_dir), topic)
    model = training.ensure_model(spark, tables_dir)
    stored = score_topic(spark, topic, model, ScorerPaths(join_path(root, "scorer")))
    return replay_totals(stored)


def prediction_counts() -> list[Column]:
    """Aggregates over stored predictions: all, those of each class, and the correct ones."""
    label = F.col("predicted_label")
    return [F.count("*").alias("total"),
            *[F.count_if(label == name).alias(name) for name in ("positive", "neutral", "negative")],
            F.count_if(label == F.col("real_label")).alias("correct")]


def replay_totals(stored: DataFrame) -> DataFrame:
    return stored.agg(*prediction_counts())
