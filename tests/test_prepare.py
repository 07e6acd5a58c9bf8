"""Preparation jobs: profiles, cleaning, lemma table and splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from revsense.operators import splitting
from revsense.operators.cleaning import clean_corpus
from revsense.operators.vocabulary import Vocabulary
from revsense.plans import prepare
from tests.oracle import assert_matches_oracle

JOBS = {
    "stage_row_counts": prepare.stage_row_counts_job,
    "label_distribution": prepare.label_distribution_job,
    "score_distribution": prepare.score_distribution_job,
    "label_share": prepare.label_share_job,
    "raw_review_quality": prepare.raw_review_quality_job,
    "clean_review_text": prepare.clean_review_text_job,
    "empty_after_cleaning": prepare.empty_after_cleaning_job,
    "cleaning_preview": prepare.cleaning_preview_job,
    "build_lemma_table": prepare.build_lemma_table_job,
}


NOUNS = tuple("berry box can cracker dish glass loaf mouse snack tea".split())
CLEANING_STOP = tuple(
    "i me my the of is it not no a an and to be on don t s can will just".split())

CASES = [
    (None, ""),
    ("The BOXES of berries!", "box berry"),
    ("good<br />tea", "goodtea"),
    ("x<b\nc>z", "xb cz"),
    ("x<b\rc>z", "xz"),
    ("not good, don't buy", "good dont buy"),
    ("café &amp; 100%", "caf amp"),
    ("green tea", "green tea"),
    ("\ttea  tea ", "tea tea"),
    ("it is 5/5", ""),
    ("dishes glasses mice", "dish glass mouse"),
]


def test_cleaning_edge_cases(spark):
    vocab = Vocabulary(CLEANING_STOP, (), NOUNS, {"mice": "mouse"})
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r.clean_text for r in clean_corpus(df, vocab).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_stop_words_go_before_lemmas(spark):
    # 'cans' lemmatizes to the stop word 'can', which cleaning keeps.
    vocab = Vocabulary(CLEANING_STOP, (), NOUNS, {"mice": "mouse"})
    df = spark.createDataFrame([("cans mice loaves glass",)], "text string")
    assert clean_corpus(df, vocab).first().clean_text == "can mouse loaf glass"


def _sizes(n):
    holdout = math.ceil(n / 5)
    test = math.ceil(holdout / 2)
    return {"train": n - holdout, "val": holdout - test, "test": test}


@pytest.mark.parametrize("n", [0, 1, 2, 10, 11, 997])
def test_exact_split_sizes(spark, n):
    df = spark.range(n).withColumnRenamed("id", "review_id")
    got = {r.split: r["count"] for r in splitting.exact_split(df, ["review_id"]).groupBy("split").count().collect()}
    want = {k: v for k, v in _sizes(n).items() if v}
    assert got == want


def test_exact_split_ignores_order_and_partitioning(spark):
    df = spark.range(3000).withColumnRenamed("id", "review_id")
    a = splitting.exact_split(df.repartition(7), ["review_id"]).collect()
    b = splitting.exact_split(df.orderBy(F.desc("review_id")).coalesce(1), ["review_id"]).collect()
    assert sorted(a) == sorted(b)


def test_exact_split_with_hot_copy_group(spark, monkeypatch):
    # One key repeated 4000 times among 1000 distinct keys: its copies are
    # split across the cuts exactly and re-created in chunks.
    monkeypatch.setattr(splitting, "EXPAND_CHUNK", 97)
    hot = spark.range(4000).select(F.lit(-1).cast("long").alias("review_id"))
    rest = spark.range(1000).withColumnRenamed("id", "review_id")
    df = hot.unionByName(rest)
    out = splitting.exact_split(df, ["review_id"])
    got = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert got == _sizes(5000)
    assert out.where("review_id = -1").count() == 4000
    assert out.select("review_id").distinct().count() == 1001


def test_approx_split_is_reproducible_and_near_expectation(spark, monkeypatch):
    monkeypatch.setattr(splitting, "EXPAND_CHUNK", 101)
    hot = spark.range(3000).select(F.lit(-1).cast("long").alias("review_id"))
    df = hot.unionByName(spark.range(7000).withColumnRenamed("id", "review_id"))
    a = splitting.approx_split(df, ["review_id"])
    b = splitting.approx_split(df.repartition(5), ["review_id"])
    assert sorted(a.collect()) == sorted(b.collect())
    n = 10000
    for name, p in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        size = a.where(F.col("split") == name).count()
        assert abs(size - p * n) <= 4 * math.sqrt(n * p * (1 - p))
    hot_splits = {r.split for r in a.where("review_id = -1").select("split").distinct().collect()}
    assert hot_splits == {"train", "val", "test"}


def test_split_job_covers_every_row(spark, sf_medium):
    raw = spark.read.parquet(f"{sf_medium}/food_reviews.parquet")
    out = prepare.split_train_val_test_job(spark, sf_medium)
    n = raw.count()
    got = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert got == _sizes(n)
    assert sorted(out.groupBy("review_id").count().collect()) == sorted(raw.groupBy("review_id").count().collect())


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_helpfulness_matches_oracle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(prepare.helpfulness_by_label_job(spark, tables_dir), tables_dir, "helpfulness_by_label")


def test_seed_changes_membership_not_sizes(spark):
    df = spark.range(2000).withColumnRenamed("id", "review_id")
    a = {r.review_id: r.split for r in splitting.exact_split(df, ["review_id"], seed=42).collect()}
    b = {r.review_id: r.split for r in splitting.exact_split(df, ["review_id"], seed=7).collect()}
    assert sorted(a.values()) == sorted(b.values())
    assert sum(a[k] != b[k] for k in a) > 100


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_approx_split_job_within_tolerance(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    out = prepare.approx_split_train_val_test_job(spark, tables_dir)
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    n = spark.read.parquet(f"{tables_dir}/food_reviews.parquet").count()
    assert sum(sizes.values()) == n
    for name, p in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        assert abs(sizes.get(name, 0) - p * n) <= 4 * math.sqrt(n * p * (1 - p))
