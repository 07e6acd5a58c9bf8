"""Topic records that were not scored in time, reported while topic and scoring log stream in.

The topic is joined with the scoring log as it grows.  A record without a log row up to ``IN_TIME`` after its sending is
overdue.  That is certain once the watermarks of both streams have passed that time; the record is then reported
once and forgotten, like all records that were scored.  Watermarks trail the newest times by ``LATENESS``, as records and
log rows can arrive days after others that are newer.

When nothing more is awaited, ``close`` lets the clock of both streams run ahead, so that the last records are settled too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsense.session import fresh_dir, join_path, path_exists
from revsense.sources import tables
from revsense.sources.topic import Topic, read_record_stream, stream_path
from revsense.streaming import runner

IN_TIME = "10 minutes"   # from sending a record to scoring it
LATENESS = "4 days"      # that a record or log row can arrive behind newer ones
CLOCK_LEAD = "4 days"    # that a log row's time can lie before the sending of its record, by clocks that differ

OVERDUE_SCHEMA = "partition_id int, msg_offset bigint, sent_at timestamp"
TICK_SCHEMA = "partition_id int, msg_offset bigint, at timestamp"


@dataclass(frozen=True)
class OverduePaths:
    """Where the reports, the checkpoint and the clock of one watch lie."""

    root: str

    @property
    def reports(self) -> str:
        return join_path(self.root, "overdue")

    @property
    def checkpoint(self) -> str:
        return join_path(self.root, "checkpoint")

    @property
    def ticks(self) -> str:
        return join_path(self.root, "ticks")


def overdue_records(records: DataFrame, log: DataFrame, ticks: DataFrame) -> DataFrame:
    """Records of a topic stream that no row of the log stream shows to be in time.

    ``ticks`` is a stream of records of no topic partition, each scored as it is sent; they only move the watermarks.
    """
    sent = records.select("partition_id", "msg_offset", "sent_at").union(ticks).withWatermark("sent_at", LATENESS)
    scored = log.select("partition_id", "msg_offset", "scored_at").union(ticks).toDF(
        "log_partition", "log_offset", "scored_at").withWatermark("scored_at", LATENESS)
    in_time = ((F.col("partition_id") == F.col("log_partition")) & (F.col("msg_offset") == F.col("log_offset"))
               & (F.col("scored_at") <= F.col("sent_at") + F.expr(f"interval {IN_TIME}"))
               & (F.col("scored_at") >= F.col("sent_at") - F.expr(f"interval {CLOCK_LEAD}")))
    joined = sent.join(scored, in_time, "left_outer")
    return joined.where(F.col("log_offset").isNull()).select("partition_id", "msg_offset", "sent_at")


def watch(spark: SparkSession, topic: Topic, log_path: str, paths: OverduePaths, trigger: dict | None = None) -> StreamingQuery:
    """Start or resume the reports; by default up to what is there now."""
    if not path_exists(spark, paths.ticks):
        tick(spark, paths, "1970-01-01")
    log = spark.readStream.schema(tables.SCHEMAS[tables.SCORING_LOG]).parquet(stream_path(spark, log_path))
    ticks = spark.readStream.schema(TICK_SCHEMA).parquet(paths.ticks)
    overdue = overdue_records(read_record_stream(spark, topic), log, ticks)
    return runner.start(overdue, None, paths.checkpoint, trigger, sink_path=paths.reports)


def tick(spark: SparkSession, paths: OverduePaths, at: str) -> None:
    """Tell both streams that it is at least this late."""
    spark.sql("select -1 as partition_id, -1L as msg_offset, cast(:at as timestamp) as at", {"at": at}).write.mode("append").parquet(paths.ticks)


def close(spark: SparkSession, topic: Topic, log_path: str, paths: OverduePaths) -> None:
    """Settle all records, once topic and log are complete."""
    runner.run_to_end(watch(spark, topic, log_path, paths))
    tick(spark, paths, "9999-01-01")
    runner.run_to_end(watch(spark, topic, log_path, paths))


def read_overdue(spark: SparkSession, paths: OverduePaths) -> DataFrame:
    """The records reported so far."""
    return spark.read.schema(OVERDUE_SCHEMA).parquet(paths.reports)


def overdue_messages_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Watch the topic and the scoring log to their end, and return all records not scored within ten minutes."""
    paths = OverduePaths(root or fresh_dir(spark, "overdue"))
    topic = Topic(path=tables.table_path(tables_dir, tables.REVIEW_MESSAGES))
    close(spark, topic, tables.table_path(tables_dir, tables.SCORING_LOG), paths)
    return read_overdue(spark, paths)
