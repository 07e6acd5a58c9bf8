"""Partition spreading for CPU-heavy stages."""

from __future__ import annotations

from pyspark.sql import functions as F

from revsense.operators import splitting
from revsense.operators.partitioning import has_shuffle, spread_for_cpu


def test_single_file_scan_is_spread(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/food_reviews.parquet")
    assert not has_shuffle(raw)
    cores = spark.sparkContext.defaultParallelism
    assert spread_for_cpu(raw) is raw  # unless it is asked for
    spread = spread_for_cpu(raw, cores)
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(spread.select("review_id").collect()) == sorted(raw.select("review_id").collect())


def test_shuffled_input_is_left_alone(spark, sf_small):
    counts = spark.read.parquet(f"{sf_small}/food_reviews.parquet").groupBy("score").count()
    assert has_shuffle(counts)
    assert spread_for_cpu(counts, 64) is counts


def test_wide_scan_is_left_alone(spark, tmp_path):
    parts = spark.sparkContext.defaultParallelism * 2
    spark.range(1000).repartition(parts).write.parquet(str(tmp_path / "wide"))
    scan = spark.read.parquet(str(tmp_path / "wide")).select((F.col("id") * 2).alias("x"))
    assert not has_shuffle(scan)
    assert scan.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert spread_for_cpu(scan, parts // 2) is scan


def test_split_keeps_rows_that_share_a_key_apart(spark):
    # Rows with the same key but different content stay distinct rows.
    rows = [(i % 7, f"text {i}") for i in range(500)] + [(3, "copy")] * 50
    df = spark.createDataFrame(rows, "review_id long, text string")
    out = splitting.exact_split(df, ["review_id"])
    assert sorted((r.review_id, r.text) for r in out.collect()) == sorted(rows)
    assert out.groupBy("split").count().count() == 3
