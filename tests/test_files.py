"""CSV round trips and the written preparation outputs."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from revsense.plans import prepare
from revsense.sources import csv_files


def test_raw_csv_reader_keeps_quotes_commas_and_newlines(spark, tmp_path):
    # Made-up export rows: text with a comma, a doubled quote and a line break,
    # an extra column, and a summary of 'N/A' that the missing-value rule drops.
    frame = pd.DataFrame({
        "Id": [1, 2, 3],
        "ProductId": ["B001", "B002", "B003"],
        "UserId": ["A1", "A2", "A3"],
        "ProfileName": ["x", "y", "z"],
        "Score": [5, 1, 3],
        "Summary": ["Great", "N/A", "ok"],
        "Text": ['Tasty, "really"\nfresh', "Bad <br />tea", "fine"],
    })
    path = tmp_path / "reviews.csv"
    frame.to_csv(path, index=False)
    raw = csv_files.read_reviews_csv(spark, str(path))
    assert raw.columns == ["review_id", "product_id", "user_id", "score", "summary", "text"]
    rows = {r.review_id: r for r in raw.collect()}
    assert rows[1].text == 'Tasty, "really"\nfresh'
    assert rows[2].summary == "N/A"
    kept = prepare.complete_reviews(raw)
    assert sorted(r.review_id for r in kept.collect()) == [1, 3]


def _sizes(n):
    holdout = math.ceil(n / 5)
    test = math.ceil(holdout / 2)
    return {"train": n - holdout, "val": holdout - test, "test": test}


def test_prepare_writes_splits_and_exports(spark, odd_dir, tmp_path):
    out = str(tmp_path / "prepared")
    stored = prepare.prepare_review_splits_job(spark, odd_dir, out)
    raw = spark.read.parquet(f"{odd_dir}/food_reviews.parquet")
    n = prepare.complete_reviews(raw).count()
    sizes = {r.split: r["count"] for r in stored.groupBy("split").count().collect()}
    assert sizes == {k: v for k, v in _sizes(n).items() if v}
    assert stored.where(~F.col("clean_text").rlike("^([a-z]+( [a-z]+)*)?$")).count() == 0
    # Both CSV exports read back to the same rows.
    for folder, quoted in (("splits_csv", False), ("splits_quoted", True)):
        back = csv_files.read_splits_csv(spark, f"{out}/{folder}", prepare.PREPARED_SCHEMA.replace(", split STRING", ""))
        back = back.select(*prepare.PREPARED_COLUMNS).fillna("", ["clean_text"])
        assert sorted(back.collect()) == sorted(stored.collect()), folder
    text = "".join(open(p).read() for p in (tmp_path / "prepared" / "splits_quoted").rglob("*.csv"))
    assert text.splitlines()[0].startswith('"review_id"')
    # Running again replaces the earlier output.
    first_count = stored.count()
    again = prepare.prepare_review_splits_job(spark, odd_dir, out)
    assert again.count() == first_count


def test_sanitized_export_round_trip(spark, tmp_path):
    rows = [(1, 'P"1', "U\r\n1", 5, 2.0, "", "train"),
            (2, "P2", "U2", 1, 0.0, 'tea "x"\nline', "val"),
            (3, "P3", "U3", 3, 1.0, "tea", "test")]
    prepared = spark.createDataFrame(rows, prepare.PREPARED_SCHEMA)
    back = prepare.sanitized_export(prepared, str(tmp_path / "s"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "P1", "U  1", 5, 2.0, "", "train"),
                   (2, "P2", "U2", 1, 0.0, "tea x line", "val"),
                   (3, "P3", "U3", 3, 1.0, "tea", "test")]


def test_split_files_read_with_inferred_types(spark, tmp_path):
    rows = [(1, "P1", "U1", 5, 2.0, "tea", "train"), (2, "P2", "U2", 1, 0.0, "bad tea", "test")]
    prepared = spark.createDataFrame(rows, prepare.PREPARED_SCHEMA)
    path = str(tmp_path / "splits")
    csv_files.write_splits_csv(prepared, path, quote_all=True)
    back = csv_files.read_splits_csv(spark, path, None, prepare.PREPARED_COLUMNS)
    types = dict(back.dtypes)
    assert types["review_id"] in ("int", "bigint") and types["label"] == "double"
    assert sorted((r.review_id, r.clean_text, r.split) for r in back.collect()) == [
        (1, "tea", "train"), (2, "bad tea", "test")]
