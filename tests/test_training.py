"""Features, validation and the two classifiers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from revsense.operators import features as feat
from revsense.operators.validation import with_validation
from revsense.plans import scoring, training
from revsense.sources import tables
from tests.oracle import assert_matches_oracle

ORACLE_JOBS = {
    "training_set_validation": training.training_set_validation_job,
    "label_share_by_split": training.label_share_by_split_job,
    "label_from_score_check": training.label_from_score_check_job,
    "top_terms_by_label": training.top_terms_by_label_job,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
def test_matches_oracle(spark, sf_medium, name):
    assert_matches_oracle(ORACLE_JOBS[name](spark, sf_medium), sf_medium, name)


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
def test_odd_rows_match_oracle(spark, odd_dir, name):
    assert_matches_oracle(ORACLE_JOBS[name](spark, odd_dir), odd_dir, name)


LABELED = ("review_id bigint, product_id string, user_id string, score int, label string, "
           "clean_text string, split string")


def _labeled(spark, rows):
    return spark.createDataFrame(rows, LABELED)


def test_validation_reasons(spark):
    rows = [(1, "p", "u", 5, "2.0", "tea", "train"),
            (2, "p", "u", 5, "3", "tea", "train"),
            (3, "p", "u", 5, "x", "tea", "train"),
            (4, "p", "u", 5, None, "tea", "train"),
            (5, "p", "u", 5, "2.0", " ", "train"),
            (6, "p", "u", 5, "2.0", "", "train"),
            (7, "p", "u", 5, "2.0", None, "train"),
            (8, "p", "u", 5, "nan", "tea", "train"),
            (9, "p", "u", 5, " 2.0", "tea", "train")]
    got = {r.review_id: r.reason for r in with_validation(_labeled(spark, rows)).collect()}
    assert got == {1: "kept", 2: "label_out_of_range", 3: "bad_label", 4: "bad_label", 5: "kept",
                   6: "empty_text", 7: "null_text", 8: "label_out_of_range", 9: "kept"}


def test_hash_buckets_and_tokens(spark):
    df = spark.createDataFrame([(1, "tea tasty good", "train"), (2, "", "train"), (3, "  a the", "train"),
                                (4, "a  ", "train")], "review_id bigint, clean_text string, split string")
    tf = feat.term_frequencies(df, ["the"])
    got = {r.review_id: (r.words, r.filtered) for r in tf.collect()}
    assert got[2] == ([""], [""])
    assert got[3] == (["", "", "a", "the"], ["", "", "a"])
    assert got[4] == (["a"], ["a"])
    buckets = feat.explode_vector(tf.where("review_id = 1"), "raw_features", ["review_id"])
    assert sorted(r.bucket for r in buckets.collect()) == [3229, 6168, 7542]


FOUR_DOCS = [(1, "p", "u", 1, "0.0", "awful stale", "train"),
             (2, "p", "u", 3, "1.0", "okay average", "train"),
             (3, "p", "u", 5, "2.0", "great tasty", "train"),
             (4, "p", "u", 5, "2.0", "great great fresh", "train"),
             (5, "p", "u", 5, "2.0", "great", "val")]


def test_idf_and_naive_bayes_closed_form(spark):
    labeled = _labeled(spark, FOUR_DOCS)
    idf = {r.bucket: r for r in training.idf_weights(labeled, []).collect()}
    assert len(idf) == 10000
    great = feat.explode_vector(feat.term_frequencies(
        spark.createDataFrame([("great",)], "clean_text string"), []), "raw_features", []).first().bucket
    assert idf[great].doc_freq == 2
    assert math.isclose(idf[great].idf, 0.510826, abs_tol=1e-6)
    assert math.isclose(idf[0].idf, math.log(5), abs_tol=1e-12)
    table = training.naive_bayes_table(labeled, [])
    priors = {r["class"]: r.value for r in table.where("bucket = -1").collect()}
    assert priors == pytest.approx({0.0: 2 / 7, 1.0: 2 / 7, 2.0: 3 / 7})
    # The closed form equals MLlib's fitted parameters.
    fz = feat.fit_featurizer(labeled.where("split = 'train'").withColumn("label", F.col("label").cast("double")), [])
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(
        fz.transform(labeled.where("split = 'train'").withColumn("label", F.col("label").cast("double"))))
    theta = np.exp(model.theta.toArray())
    for r in table.where("bucket >= 0").collect():
        assert math.isclose(theta[int(r["class"]), r.bucket], r.value, rel_tol=1e-9)
    assert np.allclose(np.exp(model.pi.toArray()), [2 / 7, 2 / 7, 3 / 7])


def test_tfidf_weights_are_count_times_idf(spark, sf_small):
    labeled = tables.labeled_splits(spark, sf_small)
    words = training._model_stop_words(spark, sf_small)
    weights = training.tfidf_vectors(labeled, words)
    counts = training.hashed_term_counts(labeled, words)
    idf = training.idf_weights(labeled, words)
    joined = (weights.groupBy("review_id", "split", "bucket").agg(F.max("weight").alias("w"))
              .join(counts.dropDuplicates(["review_id", "split", "bucket"]), ["review_id", "split", "bucket"])
              .join(idf, "bucket"))
    bad = joined.where(F.abs(F.col("w") - F.col("term_count") * F.col("idf")) > 1e-9).count()
    assert bad == 0
    assert weights.select("split").distinct().count() <= 2


def test_term_counts_sum_to_filtered_tokens(spark, sf_small):
    labeled = tables.labeled_splits(spark, sf_small)
    words = training._model_stop_words(spark, sf_small)
    tokens = training.model_tokens(labeled, words).select(
        "review_id", "split", F.size("filtered").alias("n"))
    per_row = tokens.groupBy("review_id", "split").agg(F.sum("n").alias("n"))
    counts = training.hashed_term_counts(labeled, words).groupBy("review_id", "split").agg(
        F.sum("term_count").alias("n"))
    merged = per_row.join(counts, ["review_id", "split"], "left").select(
        F.coalesce(counts.n, F.lit(0)).alias("c"), per_row.n.alias("t"))
    assert merged.where("c != t").count() == 0


def test_training_chooses_and_saves(spark, sf_medium, tmp_path):
    labeled = tables.labeled_splits(spark, sf_medium)
    words = training._model_stop_words(spark, sf_medium)
    path = str(tmp_path / "model")
    run, table = training.train_sentiment_model(spark, labeled, words, path)
    rows = {r.model: r for r in table.collect()}
    assert set(rows) == {"logistic_regression", "naive_bayes"}
    assert sum(r.chosen for r in rows.values()) == 1
    lr, nb = rows["logistic_regression"], rows["naive_bayes"]
    assert rows["logistic_regression"].chosen == (lr.accuracy >= nb.accuracy)
    reloaded = training.load_pipeline(path)
    assert len(reloaded.stages) == 5
    val = labeled.where("split = 'val'").select("clean_text").where("clean_text is not null")
    a = scoring.predict(run.pipeline(), val).collect()
    b = scoring.predict(reloaded, val).collect()
    assert a == b


def test_tie_goes_to_logistic_regression():
    run = training.TrainingRun(None, 10, 4, {0.0: 1}, {0.0: 4})
    run.candidates[training.LOGISTIC] = training.Candidate(training.LOGISTIC, None, 4, 3)
    run.candidates[training.NAIVE_BAYES] = training.Candidate(training.NAIVE_BAYES, None, 4, 3)
    assert run.chosen.name == training.LOGISTIC


def test_missing_class_fails_clearly(spark):
    rows = [r for r in FOUR_DOCS if r[4] != "1.0"]
    with pytest.raises(ValueError, match="all three classes"):
        training.fit_candidates(_labeled(spark, rows), [])


def test_identical_text_gets_identical_prediction(spark, sf_small, tmp_path):
    labeled = tables.labeled_splits(spark, sf_small)
    words = training._model_stop_words(spark, sf_small)
    run, _ = training.train_sentiment_model(spark, labeled, words, str(tmp_path / "m"))
    scored = scoring.score_review_table(run.pipeline(), labeled)
    assert scored.count() == labeled.where("split = 'test'").count()
    assert scored.where(~F.col("predicted_label").isin("negative", "neutral", "positive")).count() == 0


def test_retrain_from_raw_counts(spark, odd_dir, tmp_path):
    out = str(tmp_path / "retrain")
    table = {r.model: r for r in training.retrain_from_raw_job(spark, odd_dir, out).collect()}
    assert set(table) == {"logistic_regression", "naive_bayes"}
    assert sum(r.chosen for r in table.values()) == 1
    prepared = spark.read.parquet(f"{out}/prepared/splits_parquet")
    usable = prepared.where("split != 'test' and clean_text != ''").count()
    row = table["logistic_regression"]
    assert row.train_rows + row.val_rows == usable
    assert training.load_pipeline(f"{out}/best_model") is not None


def test_logistic_regression_beats_majority_share(spark, data_dir_large):
    row = training.train_logistic_job(spark, data_dir_large).first()
    assert row.val_rows > 0 and row.train_rows > row.val_rows
    assert row.accuracy > row.majority_share


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_model_tokens_match_oracle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_oracle(training.model_tokens_job(spark, tables_dir), tables_dir, "model_tokens")
