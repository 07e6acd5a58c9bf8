"""Batch jobs over the review topic: decoding, rejects, counts, repeats, publishing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from revsense.functions.labels import parse_finite
from revsense.functions.messages import DECODED_FIELDS, decode_column, encode_message, outcome
from revsense.operators.partitioning import spread_for_cpu
from revsense.session import fresh_dir, join_path
from revsense.sources import tables
from revsense.sources.topic import Topic, publish, read_records


def decode_records(records: DataFrame, keep=("partition_id", "msg_offset")) -> DataFrame:
    """Every record with accepted, reason and the decoded fields (null when rejected)."""
    decoded = decode_column(spread_for_cpu(records).select(*keep, "payload"))
    return decoded.select(
        *keep, F.col("_m.reason").isNull().alias("accepted"), F.col("_m.reason").alias("reason"),
        *[F.col(f"_m.{name}").alias(name) for name in DECODED_FIELDS])


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the scorer cannot use, with payload and reason."""
    decoded = decode_column(records.select("partition_id", "msg_offset", "sent_at", "payload"))
    return decoded.select("partition_id", "msg_offset", "sent_at", "payload",
                          F.col("_m.reason").alias("reason")).where(F.col("reason").isNotNull())


def reject_counts(records: DataFrame) -> DataFrame:
    """Records per outcome: 'accepted' or the reject reason."""
    decoded = decode_column(records.select("payload"))
    return (decoded.select(outcome(F.col("_m.reason")).alias("outcome"))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("records")))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads seen at two or more positions, with copies and the first position.

    Payloads are counted by their SHA-256.  Only those of the first positions, one for each repeated payload,
    are then fetched.
    """
    first = F.min(F.struct("partition_id", "msg_offset"))
    sent = records.where(F.col("payload").isNotNull())
    repeated = (sent.groupBy(F.sha2("payload", 256).alias("_digest"))
                .agg(F.count("*").alias("copies"), first.alias("_first")).where("copies >= 2")
                .select("copies", F.col("_first.partition_id").alias("first_partition"),
                        F.col("_first.msg_offset").alias("first_offset")))
    at_first = (F.col("partition_id") == F.col("first_partition")) & (F.col("msg_offset") == F.col("first_offset"))
    return (sent.select("partition_id", "msg_offset", "payload").join(repeated, at_first)
            .select("payload", "copies", "first_partition", "first_offset"))


# Offsets per block when finding late records: the largest group one task sorts.
OFFSET_BLOCK = 100_000


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records sent earlier than a record at a lower offset of the same topic partition.

    The latest earlier send time is a running maximum along the offsets.  It
    is computed in two levels so that a very large topic partition is never
    sorted in one task: the maximum of each block of ``block`` offsets, carried
    forward over the blocks, plus a running maximum inside the row's own block.
    """
    rows = records.select("partition_id", "msg_offset", "sent_at",
                          F.floor(F.col("msg_offset") / block).alias("_blk"))
    per_block = rows.groupBy("partition_id", "_blk").agg(F.max("sent_at").alias("_bmax"))
    before_block = Window.partitionBy("partition_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("partition_id", "_blk", F.max("_bmax").over(before_block).alias("_prior_blocks"))
    in_block = Window.partitionBy("partition_id", "_blk").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    running = rows.withColumn("_prior_rows", F.max("sent_at").over(in_block))
    joined = running.join(carried, ["partition_id", "_blk"])
    prior = F.greatest(F.col("_prior_blocks"), F.col("_prior_rows"))
    late = joined.withColumn("latest_earlier_sent_at", prior).where(F.col("sent_at") < F.col("latest_earlier_sent_at"))
    lateness = (F.unix_micros("latest_earlier_sent_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return late.select("partition_id", "msg_offset", "sent_at", "latest_earlier_sent_at",
                       lateness.alias("seconds_late"))


def late_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(_records(spark, tables_dir))


def scoring_delay(records: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC day of scoring, percentiles of the whole seconds from sending to scoring.

    A percentile is the smallest delay that at least so many percent of the day's scorings
    don't exceed.  Scorings are counted per day and delay first, so what is ordered within a
    day is one short row per distinct delay.
    """
    position = ["partition_id", "msg_offset"]
    sent = records.groupBy(*position).agg(F.min("sent_at").alias("sent_at"))
    scored = log.where(F.col("scored_at").isNotNull()).select(*position, "scored_at").join(sent, position)
    scored_us, sent_us = F.unix_micros("scored_at"), F.unix_micros("sent_at")
    delays = scored.groupBy(
        F.date_from_unix_date(F.floor(scored_us / 86_400_000_000).cast("int")).alias("day"),
        F.floor((scored_us - sent_us) / 1_000_000).alias("delay")).agg(F.count("*").alias("n"))
    day = Window.partitionBy("day")
    running = delays.select("day", "delay", "n", F.sum("n").over(day).alias("_all"),
                            F.sum("n").over(day.orderBy("delay")).alias("_to_here"))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("_to_here") * 100 >= F.col("_all") * p, F.col("delay"))).alias(f"p{p}_seconds")
    return running.groupBy("day").agg(
        F.sum("n").alias("scorings"), percentile(50), percentile(95), percentile(99),
        F.max("delay").alias("max_seconds"))


def scoring_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring_delay(_records(spark, tables_dir), tables.scoring_log(spark, tables_dir))


def split_messages(labeled: DataFrame, split: str = "test") -> DataFrame:
    """``review_id`` and ``value``, the message, of one split's rows; null if the label is not a finite number."""
    rows = labeled.where(F.col("split") == split).withColumn("_label", parse_finite("label"))
    message = encode_message(F.col("review_id"), F.col("product_id"), F.col("user_id"), F.col("score"),
                             F.col("_label"), F.col("clean_text"))
    return rows.select("review_id", F.when(F.col("_label").isNotNull(), message).alias("value"))


@dataclass(frozen=True)
class Published:
    """Rows that were sent to a topic, and rows that could not be."""

    sent: int
    rejected: int


def publish_test_split(labeled: DataFrame, topic: Topic, split: str = "test") -> Published:
    """Send every row of a split that has a finite label to the topic.

    Both counts are taken while the messages are written.
    """
    counts = Observation()
    messages = split_messages(labeled, split).observe(
        counts, F.count("value").alias("sent"), F.count_if(F.col("value").isNull()).alias("rejected"))
    publish(messages.where(F.col("value").isNotNull()), topic)
    return Published(**counts.get)


# --- jobs over the tables ----------------------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.review_messages(spark, tables_dir)


def decode_review_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(_records(spark, tables_dir))


def reject_bad_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected records to their own table and return it."""
    path = join_path(out_dir or fresh_dir(spark, "rejects"), "rejected_messages")
    rejected_records(_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_reject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_counts(_records(spark, tables_dir))


def duplicate_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_payloads(_records(spark, tables_dir))


def publish_review_messages_job(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                                counts_dir: str | None = None) -> DataFrame:
    """Publish the test split to a topic and return the messages read back from it.

    One row with the numbers of rows ``sent`` and ``rejected`` is written to ``counts_dir``, by default
    a folder of this run.
    """
    run_dir = fresh_dir(spark, "topics")
    topic = topic or Topic(path=join_path(run_dir, "reviews"))
    published = publish_test_split(tables.labeled_splits(spark, tables_dir), topic)
    (spark.createDataFrame([(published.sent, published.rejected)], "sent bigint, rejected bigint")
     .write.mode("overwrite").parquet(counts_dir or join_path(run_dir, "counts")))
    records = read_records(spark, topic)
    return records.select(F.get_json_object("payload", "$.Id").cast("long").alias("review_id"),
                          F.col("payload").alias("value"))
