"""Corpus cleaning and the lemma table, as narrow DataFrame transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.functions import text as T
from revsense.operators.partitioning import spread_for_cpu
from revsense.operators.vocabulary import Vocabulary


def clean_corpus(df: DataFrame, vocab: Vocabulary, text_col: str = "text",
                 out_col: str = "clean_text") -> DataFrame:
    """Add the cleaned form of ``text_col``; one output row per input row."""
    return spread_for_cpu(df).withColumn(out_col, T.clean_text(
        F.col(text_col), vocab.cleaning_stop_words, vocab.nouns, vocab.exceptions))


def lemma_table(df: DataFrame, vocab: Vocabulary, text_col: str = "text") -> DataFrame:
    """One row per distinct word left after stop-word removal: word, lemma, occurrences.

    Words are counted with a map-side partial aggregate, so a very frequent
    word costs one row per task before the shuffle.
    """
    words = spread_for_cpu(df).select(F.explode(T.cleaning_words(F.col(text_col), vocab.cleaning_stop_words)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(
        "word",
        T.noun_lemma(F.col("word"), vocab.nouns, vocab.exceptions).alias("lemma"),
        "occurrences")
