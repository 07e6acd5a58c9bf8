"""Scoring of topic records that the scorer has missed."""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.messages import decode_column
from revsense.plans import training
from revsense.session import fresh_dir, join_path, path_exists
from revsense.sources import tables
from revsense.streaming import runner
from revsense.streaming.scorer import (PREDICTION_COLUMNS, PREDICTION_SCHEMA, ScorerPaths, accepted_messages,
                                       prediction_records, read_predictions, write_trigger)

POSITION = ["partition_id", "msg_offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Positions that earlier backfills have logged."""
    schema = "partition_id int, msg_offset bigint, scored_at timestamp"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def backfill(records: DataFrame, log: DataFrame, model: PipelineModel, paths: ScorerPaths) -> DataFrame:
    """Score the valid records whose position is neither logged nor stored; return their predictions.

    They go to the scorer's own store, under a negative batch id that no trigger uses.  The
    log is then brought up to date from the store, so a run that is lost between the two
    writes is made good by the next one.
    """
    spark = records.sparkSession
    log_path = join_path(paths.root, "scoring_log")
    handled = (log.select(*POSITION).union(read_log(spark, log_path).select(*POSITION))
               .union(read_predictions(spark, paths).select(*POSITION)))
    # Only positions are compared here.  Written out, their size is known, and Spark can
    # choose a join that leaves the payloads where they are.
    missing_path = fresh_dir(spark, "missing-positions")
    records.select(*POSITION).join(handled, POSITION, "left_anti").write.parquet(missing_path)
    missing = records.join(spark.read.schema("partition_id int, msg_offset bigint").parquet(missing_path),
                           POSITION, "left_semi")
    accepted = accepted_messages(decode_column(missing)).withColumn("scored_at", F.current_timestamp())
    batch_id = -time.time_ns()
    write_trigger(prediction_records(accepted, model), paths.predictions, batch_id, ("day",))
    unlogged = read_predictions(spark, paths).join(read_log(spark, log_path), POSITION, "left_anti")
    unlogged.select(*POSITION, "scored_at").write.mode("append").parquet(log_path)
    stored = spark.read.schema(f"{PREDICTION_SCHEMA}, {runner.BATCH_COL} bigint").parquet(paths.predictions)
    return stored.where(F.col(runner.BATCH_COL) == batch_id).select(*PREDICTION_COLUMNS)


def backfill_unscored_messages_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Find the topic records that aren't in the scoring log, score and store them."""
    return backfill(tables.review_messages(spark, tables_dir), tables.scoring_log(spark, tables_dir),
                    training.ensure_model(spark, tables_dir), ScorerPaths(root or fresh_dir(spark, "backfill")))
