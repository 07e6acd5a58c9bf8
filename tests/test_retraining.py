"""Cross-validation, training with stored reviews, and texts that training has seen."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from revsense.operators.validation import kept_rows
from revsense.plans import retraining, scoring, training

SPLITS = "review_id long, product_id string, user_id string, score int, label string, clean_text string, split string"


def test_folds_are_even_whatever_repeats(spark):
    rows = [(0.0, "same")] * 3000 + [(1.0, f"text {i}") for i in range(3000)]
    frame = spark.createDataFrame(rows, "label double, clean_text string")
    first = Counter(map(tuple, retraining.with_folds(frame).collect()))
    assert first == Counter(map(tuple, retraining.with_folds(frame.repartition(7)).collect()))
    assert Counter(row[:2] for row in first.elements()) == Counter(rows)
    assert all(first[0.0, "same", fold] == 1000 for fold in range(3))
    sizes = Counter(row[2] for row in first.elements())
    assert all(abs(sizes[fold] - 2000) < 150 for fold in range(3))


def test_best_candidate_is_chosen_and_saved(spark, sf_small, tmp_path):
    path = str(tmp_path / "model")
    rows = retraining.tune_sentiment_model_job(spark, sf_small, path).collect()
    assert [(r.model, r.setting) for r in rows] == retraining.CANDIDATES
    train = kept_rows(spark.read.parquet(f"{sf_small}/labeled_splits.parquet").where("split = 'train'"))
    assert {r["rows"] for r in rows} == {train.count()}
    best = max(r.accuracy for r in rows)
    assert [r.chosen for r in rows] == [r is next(x for x in rows if x.accuracy == best) for r in rows]
    model = training.load_pipeline(path)
    assert model.transform(train).where(F.col("prediction") == F.col("label")).count() > best * train.count() * 0.9


def test_stored_rows_are_added_once_and_never_from_val(spark):
    labeled = spark.createDataFrame([(7, "p", "u", 5, "2", "t", "val"), (8, "p", "u", 5, "2", "t", "train")], SPLITS)
    store = spark.createDataFrame(
        [("7", "of the val split", "positive"), ("07", "nan", "negative"), ("8", "None", "neutral"),
         ("8", "None", "neutral"), ("8", "None", "positive"), ("9", "no class", "unknown"), ("", "", "positive")],
        "review_id string, text string, real_label string")
    got = kept_rows(retraining.stored_training_rows(store, labeled)).select("split", "label", "clean_text").collect()
    assert Counter(map(tuple, got)) == Counter(
        [("train", 0.0, "nan"), ("train", 1.0, "None"), ("train", 2.0, "None")])


def test_training_with_stored_reviews(spark, sf_small, tmp_path):
    base, extended = retraining.retrain_with_stored_labels_job(spark, sf_small, str(tmp_path / "model")).collect()
    plain = {r.model: r for r in training.train_sentiment_model_job(spark, sf_small).collect()}
    assert base.accuracy == pytest.approx(max(r.accuracy for r in plain.values()))
    assert base.val_rows == extended.val_rows and extended.train_rows > base.train_rows
    assert extended.chosen == (extended.accuracy > base.accuracy) == (not base.chosen)
    training.load_pipeline(str(tmp_path / "model"))


def test_texts_that_training_has_seen(spark, sf_small):
    model = training.ensure_model(spark, sf_small)
    texts = [("train", "good tea"), ("train", "good tea"), ("train", ""), ("val", "good tea"), ("val", "good tea "),
             ("test", "good tea"), ("test", "good tea"), ("test", ""), ("test", None)]
    labeled = spark.createDataFrame([(i, "p", "u", 5, "2", text, split) for i, (split, text) in enumerate(texts)], SPLITS)
    guess = model.transform(spark.createDataFrame([("good tea",)], "clean_text string")).first().prediction == 2
    got = {(r.split, r.seen): (r["rows"], r.correct) for r in scoring.split_leakage(model, labeled).collect()}
    assert got == {("val", True): (1, guess), ("val", False): (1, guess), ("test", True): (2, 2 * guess)}
