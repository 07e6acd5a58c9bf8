"""Text features for the sentiment classifiers.

The model sees a cleaned text through four MLlib stages: ``Tokenizer``
(lower-case, split at every whitespace character), ``StopWordsRemover`` with
the model's stop-word list, ``HashingTF`` into 10,000 buckets (MurmurHash3
x86 32-bit, seed 42) and ``IDF`` (``ln((N+1)/(df+1))``).

Bucket-level tables are built from the same MLlib vectors: a sparse vector
serialises to JSON as its indices and values, which ``from_json`` turns back
into arrays, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.config import NUM_FEATURES
from revsense.operators.partitioning import spread_for_cpu

TEXT_COL = "clean_text"


def tokenizer(text_col: str = TEXT_COL) -> Tokenizer:
    return Tokenizer(inputCol=text_col, outputCol="words")


def stop_word_remover(stop_words: Sequence[str]) -> StopWordsRemover:
    return StopWordsRemover(inputCol="words", outputCol="filtered",
                            stopWords=list(stop_words), caseSensitive=False)


def hashing_tf(num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol="filtered", outputCol="raw_features", numFeatures=num_features)


def term_stages(stop_words: Sequence[str], text_col: str = TEXT_COL,
                num_features: int = NUM_FEATURES) -> list:
    """The unfitted stages from text to term-frequency vectors."""
    return [tokenizer(text_col), stop_word_remover(stop_words), hashing_tf(num_features)]


def idf_estimator() -> IDF:
    return IDF(inputCol="raw_features", outputCol="features")


def fit_featurizer(train: DataFrame, stop_words: Sequence[str], text_col: str = TEXT_COL,
                   num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the four feature stages once; IDF learns document frequencies from ``train``."""
    stages = term_stages(stop_words, text_col, num_features)
    stages.append(idf_estimator())
    return Pipeline(stages=stages).fit(spread_for_cpu(train))


def term_frequencies(df: DataFrame, stop_words: Sequence[str], text_col: str = TEXT_COL,
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``words``, ``filtered`` and ``raw_features``; ``text_col`` must not be null."""
    return PipelineModel(stages=term_stages(stop_words, text_col, num_features)).transform(spread_for_cpu(df))


def sparse_entries(vector_col: str) -> Column:
    """The non-zero entries of an MLlib vector as ``array<struct<index, value>>``."""
    parsed = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(parsed.getField("indices").alias("index"), parsed.getField("values").alias("value"))


def explode_vector(df: DataFrame, vector_col: str, keep: Sequence[str],
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per non-zero entry: the ``keep`` columns, the index and the value."""
    entries = df.select(*keep, F.inline(sparse_entries(vector_col)))
    return entries.select(*keep, F.col("index").cast("int").alias(index_name), F.col("value").alias(value_name))


def idf_table(term_counts: DataFrame, num_docs: Column | int, num_features: int = NUM_FEATURES) -> DataFrame:
    """Document frequency and IDF for every bucket, from (document, bucket) rows.

    ``term_counts`` holds one row per document and bucket with a term, so a
    count per bucket is the document frequency.  The result has exactly
    ``num_features`` rows.
    """
    df_counts = term_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = term_counts.sparkSession.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    n = num_docs if isinstance(num_docs, Column) else F.lit(num_docs)
    joined = buckets.join(F.broadcast(df_counts), "bucket", "left")
    doc_freq = F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long")
    return joined.select(
        "bucket", doc_freq.alias("doc_freq"),
        F.log((n.cast("double") + 1.0) / (doc_freq.cast("double") + 1.0)).alias("idf"))
