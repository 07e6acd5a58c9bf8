"""Jobs that score with the saved model, against predictions made one text at a time."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from revsense.operators.validation import kept_rows
from revsense.plans import prepare, scoring, training

NAMES = {0.0: "negative", 1.0: "neutral", 2.0: "positive"}


@pytest.fixture(scope="module")
def classify(spark, sf_small):
    """The saved model's class of each of some texts."""
    model = training.ensure_model(spark, sf_small)
    column = model.stages[0].getInputCol()

    def run(texts, fitted=model):
        frame = spark.createDataFrame([(t or "",) for t in set(texts)], f"{column} string")
        return {r[column]: r.prediction for r in fitted.transform(frame).select(column, "prediction").collect()}
    return run


@pytest.fixture(scope="module")
def splits(spark, sf_small):
    rows = kept_rows(spark.read.parquet(f"{sf_small}/labeled_splits.parquet")).select("split", "label", "clean_text").collect()
    return {s: [(float(r.label), r.clean_text) for r in rows if r.split == s] for s in ("train", "val", "test")}


def test_accuracy_on_the_test_split(spark, sf_small, classify, splits):
    guess = classify([t for _, t in splits["test"]])
    rows, right = Counter(), Counter()
    for label, text in splits["test"]:
        for key in (label, None):
            rows[key] += 1
            right[key] += guess[text] == label
    got = {r.label: (r["rows"], r.correct, r.accuracy) for r in scoring.evaluate_test_split_job(spark, sf_small).collect()}
    assert got == {k: (n, right[k], right[k] / n) for k, n in rows.items()}


def test_stored_predictions_scored_again(spark, sf_small, classify):
    stored = spark.read.parquet(f"{sf_small}/scored_reviews.parquet").select("text", "predicted_label").collect()
    guess = classify([r.text for r in stored])
    want = {k: (n, sum(NAMES[guess[r.text or ""]] == k for r in stored if r.predicted_label == k))
            for k, n in Counter(r.predicted_label for r in stored).items()}
    got = {r.stored_label: (r["rows"], r.agree) for r in scoring.rescore_predictions_job(spark, sf_small).collect()}
    assert got == want


def test_raw_reviews_are_cleaned_and_scored(spark, sf_small, classify):
    clean = {r.review_id: r.clean_text for r in prepare.clean_review_text_job(spark, sf_small).collect()}
    score = {r.review_id: r.score for r in spark.read.parquet(f"{sf_small}/food_reviews.parquet").collect()}
    guess = classify(clean.values())
    got = scoring.score_raw_reviews_job(spark, sf_small).collect()
    assert {r.review_id for r in got} == set(clean)
    for r in got:
        assert r.clean_text == clean[r.review_id] and r.predicted_label == NAMES[guess[r.clean_text]]
        if score[r.review_id] in (1, 2, 3, 4, 5):
            assert r.real_label == ("negative", "negative", "neutral", "positive", "positive")[score[r.review_id] - 1]


def test_both_candidates_on_the_val_split(spark, sf_small, classify, splits):
    labeled = spark.read.parquet(f"{sf_small}/labeled_splits.parquet")
    words = training.stop_words(spark.read.parquet(f"{sf_small}/word_lists.parquet"), training.MODEL_LIST)
    run = training.fit_candidates(labeled, words)
    texts = [t for _, t in splits["val"]]
    accuracy = {}
    for name in (training.LOGISTIC, training.NAIVE_BAYES):
        guess = classify(texts, run.pipeline(name))
        accuracy[name] = sum(guess[t] == label for label, t in splits["val"]) / len(texts)
        if name == training.NAIVE_BAYES:
            got = Counter((r.label, r.prediction) for r in training.naive_bayes_val_predictions_job(spark, sf_small).collect())
            assert got == Counter((label, guess[t]) for label, t in splits["val"])
    rows = training.validation_accuracy_job(spark, sf_small)
    assert {r.model: r.accuracy for r in rows.collect() if r.model in accuracy} == pytest.approx(accuracy)


def test_reloaded_model_is_the_fitted_one(spark, sf_small):
    rows = scoring.save_and_reload_model_job(spark, sf_small).orderBy("stage").collect()
    assert rows[0].stage_type == "Tokenizer" and rows[-1].stage_type in ("LogisticRegressionModel", "NaiveBayesModel") and all(r.same_predictions for r in rows)
    path = training.default_model_path(spark, sf_small)
    training.ensure_model(spark, sf_small)
    saved = spark.read.text(f"{path}/metadata").collect()
    training.ensure_model(spark, sf_small)
    assert spark.read.text(f"{path}/metadata").collect() == saved
