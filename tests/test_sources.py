"""Topic and table sources."""

from __future__ import annotations

import datetime as dt

from revsense.sources import tables, topic


def test_kafka_records_map_to_topic_columns(spark):
    # Rows shaped like Spark's Kafka source output; the payload is made up for the test.
    raw = spark.createDataFrame(
        [(None, bytearray(b'{"Id": "1"}'), "reviews", 3, 17, dt.datetime(2026, 1, 1, 12, 0), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    row = topic._from_kafka(raw).first()
    assert tuple(row) == (3, 17, dt.datetime(2026, 1, 1, 12, 0), '{"Id": "1"}')


def test_stream_path_for_a_single_file_and_a_folder(spark, sf_small):
    file_path = tables.table_path(sf_small, tables.REVIEW_MESSAGES)
    watched = topic.stream_path(spark, file_path)
    assert watched.endswith("/[r]eview_messages.parquet")
    assert topic.stream_path(spark, sf_small) == sf_small
    batch = spark.read.parquet(file_path).count()
    streamed = topic.read_record_stream(spark, topic.Topic(path=file_path))
    query = (streamed.writeStream.format("memory").queryName("topic_probe")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("topic_probe").count() == batch
    query.stop()


def test_tables_are_read_with_declared_columns(spark, sf_small):
    for name, schema in tables.SCHEMAS.items():
        df = tables.read_table(spark, sf_small, name)
        assert df.columns == [field.split()[0] for field in schema.split(", ")]
