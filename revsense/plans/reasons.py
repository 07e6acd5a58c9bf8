"""Words that moved the model to its class, so that readers of a prediction see why it was made.

Both classifiers add up one weight per word and class before they turn the sums into probabilities.  So the probabilities
without a word follow from those of the whole text and the word's own weights, and no text is scored again.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.functions.labels import label_name
from revsense.operators.partitioning import spread_for_cpu
from revsense.plans import training
from revsense.sources import tables

REASONS = 3  # words named for each text


def bucket_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``bucket`` and the ``weights`` that one word in it adds to each class; as many rows as the model has features."""
    classifier = model.stages[-1]
    matrix = classifier.theta if isinstance(classifier, NaiveBayesModel) else classifier.coefficientMatrix
    weights = (matrix.toArray() * model.stages[-2].idf.toArray()).T
    rows = [(bucket, row) for bucket, row in enumerate(np.asarray(weights, float).tolist())]
    return spark.createDataFrame(rows, "bucket int, weights array<double>")


def text_reasons(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """``key`` (SHA-256 of the text), ``predicted`` and up to three ``reasons`` (rank, word, effect) for each different text.

    A word's effect is the probability of the predicted class less what it would be without any occurrence of the word.
    Only words with an effect above 0 are reasons; equal effects are ordered by word.
    """
    distinct = texts.where(F.col("text").isNotNull()).select("text").distinct()
    scored = model.transform(spread_for_cpu(distinct.withColumn(model.stages[0].getInputCol(), F.coalesce("text", F.lit("")))))
    # What holds for a whole text is worked out before its words become rows, once instead of for each word.
    whole = scored.select(
        F.sha2("text", 256).alias("key"), F.col("prediction").cast("int").alias("best"),
        vector_to_array("probability").alias("p"), F.col("filtered").alias("all"), F.array_distinct("filtered").alias("words"))
    # The outer form, since Spark would look for texts without words by splitting every stored copy into words first.
    words = whole.select("key", "best", "p", "all", F.explode_outer("words").alias("word")).where("word != ''")
    words = words.select("key", "best", "p", "word", (F.size("all") - F.size(F.array_remove("all", F.col("word")))).alias("times"))
    # The model's own hashing puts each single word into its bucket.
    hashing = model.stages[2]
    single = hashing.transform(words.withColumn(hashing.getInputCol(), F.array("word")))
    bucket = F.get(F.unwrap_udt(F.col(hashing.getOutputCol())).getField("indices"), F.lit(0))
    # Every bucket has weights; an inner join would hash each word a second time, to look for missing buckets.
    weighted = single.withColumn("bucket", bucket).join(
        F.broadcast(bucket_weights(texts.sparkSession, model)), "bucket", "left")
    # By how much the other classes gain on the predicted one once the word is gone; exact for small effects too.
    p, weights, best = F.col("p"), F.col("weights"), F.col("best")
    gain = sum(p[c] * F.expm1(F.col("times") * (weights[best] - weights[c])) for c in range(model.stages[-1].numClasses))
    effects = weighted.withColumn("gain", gain).select(
        "key", "best", "word", (p[best] * F.col("gain") / (1 + F.col("gain"))).alias("effect"))
    order = Window.partitionBy("key").orderBy(F.desc("effect"), "word")
    # Effects of 0 or less rank last, so they can go after the ranking; going before it, they would be worked out twice.
    top = effects.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= REASONS) & (F.col("effect") > 0))
    return top.groupBy("key", label_name("best").alias("predicted")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "effect"))).alias("reasons"))


def prediction_reasons(model: PipelineModel, store: DataFrame) -> DataFrame:
    """``oid``, ``predicted``, ``rank``, ``word`` and ``effect``: the words behind each stored review's class.

    Copies of a text are explained once.  Reviews without a text, or without a word that speaks for their class, have no row.
    """
    reasons = text_reasons(model, store)
    rows = store.where(F.col("text").isNotNull()).select("oid", F.sha2("text", 256).alias("key"))
    return rows.join(reasons, "key").select("oid", "predicted", F.inline("reasons")).select(
        "oid", "predicted", "rank", "word", "effect")


def prediction_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_reasons(training.ensure_model(spark, tables_dir), tables.scored_reviews(spark, tables_dir))
