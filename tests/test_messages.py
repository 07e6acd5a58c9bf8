"""Topic records: decoding, rejects, counts, repeats and publishing."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from revsense.plans import messages
from revsense.sources.tables import SCHEMAS
from revsense.sources.topic import Topic, read_records
from tests.oracle import assert_matches_oracle

JOBS = {
    "decode_review_messages": messages.decode_review_messages_job,
    "message_reject_counts": messages.message_reject_counts_job,
    "duplicate_messages": messages.duplicate_messages_job,
}


RECORDS = "partition_id int, msg_offset bigint, sent_at timestamp, payload string"

# Payloads made up for the test, one or more per decoding rule.
CASES = [
    ('{"Id": "1", "ProductId": "P", "UserId": "U", "Score": 5.0, "label": 2.0, "clean_text": "tea"}',
     None, ("1", "P", "U", 5.0, 2.0, "tea")),
    ("{}", None, ("", "", "", 0.0, 0.0, "")),
    ('{"Id": 7, "label": "2"}', None, ("7", "", "", 0.0, 2.0, "")),
    ('{"label": 9}', None, ("", "", "", 0.0, 9.0, "")),
    ('{"label": " 1 ", "extra": [1, 2]}', None, ("", "", "", 0.0, 1.0, "")),
    ('{"label": null}', "bad_label", None),
    ('{"Score": "abc"}', "bad_score", None),
    ('{"Score": NaN}', "bad_score", None),
    ('{"label": Infinity}', "bad_label", None),
    ('{"label": "x", "Score": "y"}', "bad_label", None),
    ("[1]", "malformed", None),
    ("oops", "malformed", None),
    ('{"Id": "1", "', "malformed", None),
    ("null", "malformed", None),
    ('{"label": 1} trailing', "malformed", None),
    (' {"label": 1}\n', None, ("", "", "", 0.0, 1.0, "")),
    (None, "empty", None),
    ('{"clean_text": null}', None, ("", "", "", 0.0, 0.0, "")),
    ('{"label": 1, "label": 0}', None, ("", "", "", 0.0, 0.0, "")),
    # Numbers keep their spelling, whatever other objects hold under the same key.
    ('{"Id": 1.50, "ProductId": -0, "UserId": 1e5, "clean_text": 5.00}', None, ("1.50", "-0", "1e5", 0.0, 0.0, "5.00")),
    ('{"Id": "7", "meta": {"Id": 7.0}}', None, ("7", "", "", 0.0, 0.0, "")),
    ('{"clean_text": "5", "meta": {"clean_text": 5.00}}', None, ("", "", "", 0.0, 0.0, "5")),
    ('{"Id": 1.0, "clean_text": "a\\"b\\": 2.0, \\\\"}', None, ("1.0", "", "", 0.0, 0.0, 'a"b": 2.0, \\')),
    ('{"Id": 01}', "malformed", None),
    ('{"Id": 1.2.3}', "malformed", None),
]


def test_decoding_rules(spark):
    rows = [(0, i, None, p) for i, (p, _, _) in enumerate(CASES)]
    out = messages.decode_records(spark.createDataFrame(rows, RECORDS)).orderBy("msg_offset").collect()
    for (payload, reason, fields), row in zip(CASES, out):
        assert row.reason == reason, payload
        assert row.accepted == (reason is None)
        got = (row.review_id, row.product_id, row.user_id, row.score, row.label, row.clean_text)
        assert got == (fields or (None,) * 6), payload


def test_long_payloads_decode_in_linear_time(spark, tmp_path):
    text = 'said: 1.5 \n" ' * 8000
    rows = [(0, i, None, json.dumps({"Id": i + 0.5, "clean_text": text})) for i in range(100)]
    start = time.perf_counter()
    out = messages.decode_records(spark.createDataFrame(rows, RECORDS)).where(F.col("clean_text") == text)
    assert sorted(float(r.review_id) for r in out.select("review_id").collect()) == [i + 0.5 for i in range(100)]
    assert time.perf_counter() - start < 30


def test_published_rows_are_counted(spark, tmp_path):
    rows = [(1, "P", "U", 5, "2.0", "tea", "test"), (2, "P", None, 1, "nan", None, "test"), (3, "P", "U", 1, None, "x", "test"),
            (4, "P", "U", 1, " 7 ", None, "test"), (5, "P", "U", 1, "0.0", "x", "train")]
    labeled = spark.createDataFrame(rows, SCHEMAS["labeled_splits"])
    topic = Topic(path=str(tmp_path / "topic"))
    assert messages.publish_test_split(labeled, topic) == messages.Published(sent=2, rejected=2)
    assert read_records(spark, topic).count() == 2
    labeled.write.parquet(str(tmp_path / "tables" / "labeled_splits.parquet"))
    messages.publish_review_messages_job(spark, str(tmp_path / "tables"), topic, str(tmp_path / "counts"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "counts")).collect()] == [(2, 2)]


def test_counts_cover_every_record(spark, odd_dir):
    counts = messages.message_reject_counts_job(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/review_messages.parquet").count()
    assert counts.agg(F.sum("records")).first()[0] == total


def test_publish_round_trip(spark, sf_small, tmp_path):
    topic = Topic(path=str(tmp_path / "topic"))
    labeled = spark.read.parquet(f"{sf_small}/labeled_splits.parquet")
    messages.publish_review_messages_job(spark, sf_small, topic)
    sent = read_records(spark, topic)
    test_rows = labeled.where("split = 'test'").collect()

    def finite(label):
        try:
            value = float(label)
        except (TypeError, ValueError):
            return None
        return value if value == value and abs(value) != float("inf") else None

    want = sorted((r.review_id, r.product_id or "", r.user_id or "", float(r.score), finite(r.label),
                   r.clean_text or "") for r in test_rows if finite(r.label) is not None)
    got = []
    for r in sent.collect():
        m = json.loads(r.payload)
        assert set(m) == {"Id", "ProductId", "UserId", "Score", "label", "clean_text"}
        got.append((int(m["Id"]), m["ProductId"], m["UserId"], m["Score"], m["label"], m["clean_text"]))
    assert sorted(got) == want
    # Positions are unique and every record decodes as accepted.
    assert sent.select("partition_id", "msg_offset").distinct().count() == sent.count()
    assert messages.decode_records(sent).where("not accepted").count() == 0
    # A second publish adds new partitions instead of reusing positions.
    messages.publish_test_split(labeled, topic)
    again = read_records(spark, topic)
    assert again.count() == 2 * len(want)
    assert again.select("partition_id", "msg_offset").distinct().count() == again.count()


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_late_messages_match_oracle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(messages.late_messages_job(spark, tables_dir), tables_dir, "late_messages")


def test_late_messages_across_small_blocks(spark, odd_dir):
    # Blocks of 7 offsets: the carried maximum must cross block borders.
    records = spark.read.parquet(f"{odd_dir}/review_messages.parquet")
    small = messages.late_records(records, block=7)
    big = messages.late_records(records)
    assert sorted(small.collect()) == sorted(big.collect())
