"""The review topic: a Kafka topic, or a folder of Parquet files laid out like one.

Whatever the transport, the scorer sees records as
``(partition_id, msg_offset, sent_at, payload)``.  A folder topic stores
exactly those columns, so the ``review_messages`` table is itself a readable
topic.  Kafka needs the ``spark-sql-kafka`` connector on the classpath; the
reader and writer pass its options through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import file_system, path_exists
from revsense.sources.tables import REVIEW_MESSAGES, SCHEMAS

RECORD_SCHEMA = SCHEMAS[REVIEW_MESSAGES]
RECORD_COLUMNS = ("partition_id", "msg_offset", "sent_at", "payload")


@dataclass(frozen=True)
class Topic:
    """Where messages live: ``path`` for a folder topic, or Kafka options."""

    path: str | None = None
    kafka_topic: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    # Files that one trigger of a folder topic reads at most, so that the first
    # trigger isn't the whole topic.  Large files are split by the scan itself.
    max_files_per_trigger: int = 500
    # Least number of tasks a trigger of a Kafka topic is read with.
    min_partitions: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.kafka_topic is not None


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as it is.  A single Parquet file is watched through a
    one-name glob of its folder, because the file source needs a folder as
    its base.
    """
    fs, hadoop_path = file_system(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        head, name = path.rsplit("/", 1)
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_records(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records currently on the topic, as a batch."""
    if topic.is_kafka:
        raw = (spark.read.format("kafka").options(**topic.kafka_options)
               .option("subscribe", topic.kafka_topic)
               .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
        return _from_kafka(raw)
    return spark.read.schema(RECORD_SCHEMA).parquet(topic.path).select(*RECORD_COLUMNS)


def read_record_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as an unbounded stream, from the earliest record on first start."""
    if topic.is_kafka:
        reader = (spark.readStream.format("kafka").options(**topic.kafka_options)
                  .option("subscribe", topic.kafka_topic).option("startingOffsets", "earliest"))
        if topic.min_partitions:
            reader = reader.option("minPartitions", str(topic.min_partitions))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", str(topic.max_files_per_trigger))
    return reader.parquet(stream_path(spark, topic.path)).select(*RECORD_COLUMNS)


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("partition").cast("int").alias("partition_id"),
                      F.col("offset").cast("long").alias("msg_offset"),
                      F.col("timestamp").alias("sent_at"),
                      F.col("value").cast("string").alias("payload"))


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append keyless messages (a ``value`` column) to the topic.

    For a folder topic each task writes its rows as a new partition of the
    topic, numbered from 0 in the task's row order; partitions already on the
    topic are left alone.
    """
    if topic.is_kafka:
        (messages.select(F.col("value").cast("string").alias("value")).write.format("kafka")
         .options(**topic.kafka_options).option("topic", topic.kafka_topic).save())
        return
    spark = messages.sparkSession
    base = 0
    if path_exists(spark, topic.path):
        top = read_records(spark, topic).agg(F.max("partition_id").alias("m")).first()["m"]
        base = 0 if top is None else top + 1
    part = F.spark_partition_id()
    records = messages.select(
        (part + F.lit(base)).alias("partition_id"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("msg_offset"),
        F.current_timestamp().alias("sent_at"),
        F.col("value").alias("payload"))
    records.write.mode("append").parquet(topic.path)
