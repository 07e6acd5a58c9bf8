"""How far labels, probabilities and the choice of a model can be trusted."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import CLASS_NAMES, MODEL_LIST, SPLIT_SEED
from revsense.functions.text import sanitize_for_csv
from revsense.operators import features as feat
from revsense.operators.cleaning import clean_corpus
from revsense.operators.grouped_splitting import grouped_split
from revsense.operators.partitioning import spread_for_cpu
from revsense.operators.validation import kept_rows
from revsense.operators.vocabulary import Vocabulary, stop_words, vocabulary_from_tables
from revsense.plans import training
from revsense.plans.prepare import labelled_reviews
from revsense.plans.training import LOGISTIC, NAIVE_BAYES
from revsense.session import fresh_dir, join_path
from revsense.sources import tables

FOLDS = 5
RESAMPLES = 10_000


def class_probabilities(probability: str = "probability", prefix: str = "") -> list[Column]:
    """One column for each class from a vector of probabilities."""
    values = vector_to_array(probability)
    return [values[i].alias(f"{prefix}{name}") for i, name in enumerate(CLASS_NAMES)]


# --- labels that contradict their text -----------------------------------------------------------

def suspect_labels(labeled: DataFrame, model_stop_words, seed: int = SPLIT_SEED) -> DataFrame:
    """Kept rows with class probabilities from reviews of other texts, and whether these contradict the label.

    Equal texts are in one fold, and each fold is judged by a model that learned from the others.  A class is suggested if
    its probability exceeds what rows of that label usually get by most; rare classes usually get little.
    """
    spark = labeled.sparkSession
    rows = kept_rows(labeled).select("review_id", "split", "label", "clean_text")
    fold = F.pmod(F.xxhash64(F.lit(seed), "clean_text"), F.lit(FOLDS)).alias("fold")
    terms = feat.term_frequencies(rows, model_stop_words).select("review_id", "split", "label", fold, "raw_features").persist(
        StorageLevel.MEMORY_AND_DISK)
    path = join_path(fresh_dir(spark, "suspect-labels"), "probabilities")
    try:
        for k in range(FOLDS):
            others = terms.where(F.col("fold") != k)
            idf = feat.idf_estimator().fit(others)
            train = idf.transform(others).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
            model = training.logistic_regression().fit(train)
            train.unpersist()
            judged = model.transform(idf.transform(terms.where(F.col("fold") == k)))
            judged.select("review_id", "split", "label", *class_probabilities()).write.mode("append").parquet(path)
    finally:
        terms.unpersist()
    judged = spark.read.parquet(path)
    usual = judged.agg(*[F.avg(F.when(F.col("label") == i, F.col(name))).alias(f"usual_{name}")
                         for i, name in enumerate(CLASS_NAMES)])  # one row
    excess = [F.struct((F.col(name) - F.col(f"usual_{name}")).alias("excess"), F.lit(-float(i)).alias("order"))
              for i, name in enumerate(CLASS_NAMES)]
    suggested = F.abs(F.greatest(*excess)["order"])
    return judged.crossJoin(F.broadcast(usual)).select(
        "review_id", "split", "label", *CLASS_NAMES, suggested.alias("suggested"), (suggested != F.col("label")).alias("suspect"))


# --- probabilities that are true chances -----------------------------------------------------------

def fit_calibration(scored: DataFrame) -> list[IsotonicRegressionModel]:
    """For each class, the rising function of its raw probability that fits best how often it is the label."""
    return [IsotonicRegression(featuresCol=f"raw_{name}", labelCol="is_class", predictionCol=name).fit(
        scored.select(f"raw_{name}", (F.col("label") == i).cast("double").alias("is_class")))
        for i, name in enumerate(CLASS_NAMES)]


def calibrated(scored: DataFrame, calibration: list[IsotonicRegressionModel]) -> DataFrame:
    """Add the calibrated probabilities to rows with raw ones; they sum to 1."""
    fitted = PipelineModel(stages=calibration).transform(scored)
    total = sum((F.col(name) for name in CLASS_NAMES), F.lit(0.0))
    shares = [F.when(total > 0, F.col(name) / total).otherwise(F.col(f"raw_{name}")).alias(name) for name in CLASS_NAMES]
    return fitted.select(*scored.columns, *shares)


def calibrated_probabilities(model: PipelineModel, labeled: DataFrame, path: str) -> DataFrame:
    """Raw and calibrated probabilities of the kept val and test rows; the calibration learns from val and is saved."""
    rows = kept_rows(labeled.where(F.col("split").isin("val", "test"))).select("review_id", "split", "label", "clean_text")
    scored = model.transform(spread_for_cpu(rows)).select("review_id", "split", "label", *class_probabilities(prefix="raw_"))
    calibration = PipelineModel(stages=fit_calibration(scored.where("split = 'val'")))
    training.save_pipeline(calibration, path)
    return calibrated(scored, training.load_pipeline(path).stages)


# --- is the better classifier really better? -----------------------------------------------------------

def difference_interval(rows: int, only_first: int, only_second: int, seed: int = SPLIT_SEED) -> tuple[float, float, float]:
    """Difference in accuracy of two classifiers on the same rows, and its 95 percent interval.

    A resample of the rows matters only by how many of each kind it holds: right by the first classifier alone, by the
    second alone, or neither.  These numbers are drawn directly, so the work doesn't grow with the table.
    """
    difference = (only_first - only_second) / rows
    shares = [only_first / rows, only_second / rows, (rows - only_first - only_second) / rows]
    drawn = np.random.default_rng(seed).multinomial(rows, shares, RESAMPLES)
    low, high = np.percentile((drawn[:, 0] - drawn[:, 1]) / rows, [2.5, 97.5])
    return difference, min(float(low), difference), max(float(high), difference)


def model_difference_interval(labeled: DataFrame, model_stop_words) -> DataFrame:
    """Fit both classifiers and compare them on the kept test rows."""
    run = training.fit_candidates(labeled, model_stop_words)
    rows = kept_rows(labeled.where(F.col("split") == "test")).select("label", "clean_text")
    features = run.featurizer.transform(spread_for_cpu(rows)).select("label", "features")
    for name in (LOGISTIC, NAIVE_BAYES):
        scored = run.candidates[name].model.transform(features)
        features = scored.withColumn(name, F.col("prediction") == F.col("label")).drop(
            "prediction", "probability", "rawPrediction")
    n = features.agg(F.count("*").alias("rows"), F.count_if(F.col(LOGISTIC) & ~F.col(NAIVE_BAYES)).alias("first"),
                     F.count_if(F.col(NAIVE_BAYES) & ~F.col(LOGISTIC)).alias("second")).first()
    found = difference_interval(*n) if n["rows"] else (None, None, None)
    return labeled.sparkSession.createDataFrame(
        [(*n, *found)], "rows bigint, only_logistic bigint, only_bayes bigint, difference double, low double, high double")


# --- splits without seen texts -----------------------------------------------------------------------------

def grouped_balanced_split(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Complete reviews, labelled and cleaned, in splits that share no text and have the same class balance."""
    cleaned = clean_corpus(labelled_reviews(raw).select("review_id", "label", "text"), vocab)
    # The cleaned rows are read twice, so they are written once.
    path = join_path(fresh_dir(raw.sparkSession, "grouped-split"), "cleaned")
    cleaned.select("review_id", "label", sanitize_for_csv("clean_text").alias("clean_text")).write.parquet(path)
    return grouped_split(raw.sparkSession.read.parquet(path), "clean_text", "label")


# --- jobs over the tables ------------------------------------------------------------------------------------

def _words(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    return stop_words(tables.word_lists(spark, tables_dir), MODEL_LIST)


def suspect_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspect_labels(tables.labeled_splits(spark, tables_dir), _words(spark, tables_dir))


def calibrated_probabilities_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Calibrate the saved model; by default the calibration is saved beside it."""
    model = training.ensure_model(spark, tables_dir)
    path = path or training.default_model_path(spark, tables_dir) + "_calibration"
    return calibrated_probabilities(model, tables.labeled_splits(spark, tables_dir), path)


def model_difference_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_difference_interval(tables.labeled_splits(spark, tables_dir), _words(spark, tables_dir))


def grouped_balanced_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouped_balanced_split(tables.food_reviews(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))
