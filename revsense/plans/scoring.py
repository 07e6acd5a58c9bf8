"""Batch scoring with the saved sentiment model.

Scoring is ``PipelineModel.transform``: a narrow, per-row plan in which MLlib
ships the fitted weights to the executors once, so a table of any size is
scored without a shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import label_name, parse_number, score_name
from revsense.operators.cleaning import clean_corpus
from revsense.operators.partitioning import spread_for_cpu
from revsense.operators.validation import kept_rows
from revsense.operators.vocabulary import vocabulary_from_tables
from revsense.plans import training
from revsense.session import fresh_dir, join_path
from revsense.sources import tables

def predict(model: PipelineModel, df: DataFrame, text_col: str = "clean_text",
            out_col: str = "predicted_label") -> DataFrame:
    """Add the model's class name for ``text_col``; null text is scored as ''.

    The input columns come back unchanged, with ``out_col`` added.
    """
    model_text = model.stages[0].getInputCol()
    keep = df.columns
    staged = spread_for_cpu(df).withColumn("_model_input", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    if model_text in keep:
        staged = staged.withColumnRenamed(model_text, "_original_text")
    staged = staged.withColumnRenamed("_model_input", model_text)
    scored = model.transform(staged)
    outputs = [F.col("_original_text").alias(c) if c == model_text else F.col(c) for c in keep]
    return scored.select(*outputs, label_name(F.col("prediction")).alias(out_col))


def score_review_table(model: PipelineModel, labeled: DataFrame, split: str = "test") -> DataFrame:
    """Score every row of one split; the label is only used to name the true class."""
    rows = labeled.where(F.col("split") == split)
    scored = predict(model, rows)
    return scored.select("review_id", "product_id", "user_id", "score",
                         label_name(parse_number("label")).alias("real_label"), "predicted_label")


def evaluate_test_split(model: PipelineModel, labeled: DataFrame) -> DataFrame:
    """Accuracy of the model on the validated test rows, per true label and overall."""
    rows = kept_rows(labeled.where(F.col("split") == "test")).select("label", "clean_text")
    scored = model.transform(spread_for_cpu(rows)).select("label", (F.col("prediction") == F.col("label")).alias("hit"))
    per_label = scored.rollup("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("hit"), 1)).alias("correct"))
    return per_label.select("label", "rows", "correct",
                            (F.col("correct") / F.col("rows")).alias("accuracy"))


def split_leakage(model: PipelineModel, labeled: DataFrame) -> DataFrame:
    """Accuracy on val and test rows whose text is also a train row's, and on the others.

    Texts are compared by their SHA-256, and counted per text before they are joined, so
    that neither texts nor copies are shuffled.
    """
    rows = kept_rows(labeled).select("split", "label", "clean_text").withColumn("_text", F.sha2("clean_text", 256))
    trained = rows.where(F.col("split") == "train").select("_text").distinct().withColumn("_trained", F.lit(True))
    scored = model.transform(spread_for_cpu(rows.where(F.col("split").isin("val", "test"))))
    per_text = scored.groupBy("split", "_text").agg(
        F.count("*").alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    seen = F.col("_trained").isNotNull().alias("seen")
    sums = per_text.join(trained, "_text", "left").groupBy("split", seen).agg(
        F.sum("rows").alias("rows"), F.sum("correct").alias("correct"))
    return sums.withColumn("accuracy", F.col("correct") / F.col("rows"))


def rescore_predictions(model: PipelineModel, store: DataFrame) -> DataFrame:
    """How often scoring the stored text again reproduces the stored class."""
    scored = predict(model, store.select("text", "predicted_label").withColumnRenamed(
        "predicted_label", "stored_label"), text_col="text", out_col="new_label")
    return scored.groupBy("stored_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("new_label") == F.col("stored_label"), 1)).alias("agree"))


def score_raw_reviews(model: PipelineModel, raw: DataFrame, vocab) -> DataFrame:
    """Clean every raw review and label it with the model."""
    cleaned = clean_corpus(raw.select("review_id", "product_id", "score", "text"), vocab)
    scored = predict(model, cleaned)
    return scored.select("review_id", "product_id", "clean_text",
                         score_name("score").alias("real_label"), "predicted_label")


# --- jobs over the tables ----------------------------------------------------------------

def score_review_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test split with the saved model and write the scored table."""
    model = training.ensure_model(spark, tables_dir)
    scored = score_review_table(model, tables.labeled_splits(spark, tables_dir))
    path = join_path(out_dir or fresh_dir(spark, "scored"), "scored_test_split")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evaluate_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = training.ensure_model(spark, tables_dir)
    return evaluate_test_split(model, tables.labeled_splits(spark, tables_dir))


def split_leakage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = training.ensure_model(spark, tables_dir)
    return split_leakage(model, tables.labeled_splits(spark, tables_dir))


def rescore_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = training.ensure_model(spark, tables_dir)
    return rescore_predictions(model, tables.scored_reviews(spark, tables_dir))


def score_raw_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = training.ensure_model(spark, tables_dir)
    return score_raw_reviews(model, tables.food_reviews(spark, tables_dir),
                             vocabulary_from_tables(spark, tables_dir))


def save_and_reload_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the chosen model, load it back, and check it predicts the same.

    One row per model stage of the reloaded pipeline, plus whether the reloaded
    and the in-memory model agree on every val row.
    """
    labeled = tables.labeled_splits(spark, tables_dir)
    words = training.stop_words(tables.word_lists(spark, tables_dir), training.MODEL_LIST)
    run = training.fit_candidates(labeled, words)
    path = join_path(fresh_dir(spark, "models"), "best_model")
    fitted = run.pipeline()
    training.save_pipeline(fitted, path)
    # Saving again must replace the earlier model rather than fail.
    training.save_pipeline(fitted, path)
    reloaded = training.load_pipeline(path)
    val = kept_rows(labeled.where(F.col("split") == "val")).select("clean_text")
    # Each row is scored by both models in one plan, so no join is needed.
    first = fitted.transform(spread_for_cpu(val)).select("clean_text", F.col("prediction").alias("_first"))
    both = reloaded.transform(first)
    differ = both.where(F.col("_first") != F.col("prediction")).limit(1).count()
    stages = [(i, type(s).__name__, run.chosen.name, differ == 0) for i, s in enumerate(reloaded.stages)]
    return spark.createDataFrame(stages, "stage int, stage_type string, model string, same_predictions boolean")

