"""Suspect labels, calibration, the interval between two classifiers, and splits by text."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsense.operators.validation import kept_rows
from revsense.plans import label_quality, training
from revsense.plans.prepare import prepare_review_splits_job
from revsense.sources import tables


def test_flipped_labels_are_suspect(spark, data_dir_large):
    labeled = tables.labeled_splits(spark, data_dir_large)
    # One label in 20 is changed for the test.
    flip = F.pmod(F.xxhash64("review_id"), F.lit(20)) == 0
    number = F.col("label").try_cast("double")
    changed = labeled.withColumn("label", F.when(flip & number.isin(0.0, 1.0, 2.0), F.pmod(number + 1, F.lit(3.0)).cast("string"))
                                 .otherwise(F.col("label")))
    words = label_quality._words(spark, data_dir_large)
    out = label_quality.suspect_labels(changed, words).persist()
    assert out.count() == kept_rows(changed).count()
    assert out.where("abs(negative + neutral + positive - 1) > 1e-9").count() == 0
    flipped = out.where(flip)
    assert flipped.where("suspect").count() >= 0.8 * flipped.count()
    usual = {i: out.where(F.col("label") == i).agg(F.avg(name)).first()[0] for i, name in enumerate(label_quality.CLASS_NAMES)}
    for r in out.limit(200).collect():
        excess = [r[name] - usual[i] for i, name in enumerate(label_quality.CLASS_NAMES)]
        assert r.suggested == int(np.argmax(excess)) and r.suspect == (r.suggested != r.label)


def test_calibration_lowers_the_log_loss(spark, data_dir_large, tmp_path):
    out = label_quality.calibrated_probabilities_job(spark, data_dir_large, str(tmp_path / "calibration"))
    rows = out.collect()
    names = label_quality.CLASS_NAMES
    loss = {prefix: np.mean([-np.log(max(0.001, r[prefix + names[int(r.label)]])) for r in rows if r.split == "test"])
            for prefix in ("", "raw_")}
    assert loss[""] < loss["raw_"]
    for name in names:
        assert all(0 <= r[name] <= 1 for r in rows)
    assert all(abs(sum(r[n] for n in names) - 1) < 1e-9 for r in rows)
    assert len(training.load_pipeline(str(tmp_path / "calibration")).stages) == 3


@pytest.mark.parametrize(("rows", "first", "second"), [(1600, 90, 40), (5000, 0, 0), (1000, 3, 300)])
def test_interval_agrees_with_the_normal_one(rows, first, second):
    difference, low, high = label_quality.difference_interval(rows, first, second)
    s = np.sqrt(((first + second) / rows - difference**2) / rows)
    assert low <= difference <= high
    assert abs(low - (difference - 1.96 * s)) <= s / 2 + 1 / rows and abs(high - (difference + 1.96 * s)) <= s / 2 + 1 / rows
    assert (difference, low, high) == label_quality.difference_interval(rows, first, second)


def test_classifiers_are_compared_on_the_test_split(spark, sf_medium):
    got = label_quality.model_difference_interval_job(spark, sf_medium).first()
    assert got.rows == kept_rows(tables.labeled_splits(spark, sf_medium).where("split = 'test'")).count()
    assert got.difference == (got.only_logistic - got.only_bayes) / got.rows and got.low <= got.difference <= got.high


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_grouped_split_is_balanced_and_leaks_no_text(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = label_quality.grouped_balanced_split_job(spark, tables_dir).collect()
    prepared = prepare_review_splits_job(spark, tables_dir).select("review_id", "label", "clean_text").collect()
    assert Counter((r.review_id, r.label, r.clean_text) for r in rows) == Counter(map(tuple, prepared))
    splits = defaultdict(set)
    for r in rows:
        splits[r.clean_text].add(r.split)
    assert all(len(s) == 1 for s in splits.values())
    most = Counter(r.clean_text for r in rows).most_common(1)[0][1]
    for label in (None, 0.0, 1.0, 2.0):
        own = [r.split for r in rows if label is None or r.label == label]
        for split, share in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
            assert abs(own.count(split) - share * len(own)) <= 0.01 * len(own) + 3 * most
