"""Readers for the service's Parquet tables.

Each table lives in ``<tables_dir>/<name>.parquet``.  Readers select the
columns by name so that Parquet prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import join_path

FOOD_REVIEWS = "food_reviews"
LABELED_SPLITS = "labeled_splits"
REVIEW_MESSAGES = "review_messages"
SCORED_REVIEWS = "scored_reviews"
SCORING_LOG = "scoring_log"
WORD_LISTS = "word_lists"
LEXICON = "lexicon"

# Declared schemas of the service's tables, column order as stored.
SCHEMAS = {
    FOOD_REVIEWS: (
        "review_id BIGINT, product_id STRING, user_id STRING, profile_name STRING, "
        "helpful_yes INT, helpful_total INT, score INT, review_time TIMESTAMP, "
        "summary STRING, text STRING"),
    LABELED_SPLITS: (
        "review_id BIGINT, product_id STRING, user_id STRING, score INT, label STRING, "
        "clean_text STRING, split STRING"),
    REVIEW_MESSAGES: "partition_id INT, msg_offset BIGINT, sent_at TIMESTAMP, payload STRING",
    SCORED_REVIEWS: (
        "oid STRING, review_id STRING, product_id STRING, user_id STRING, score DOUBLE, "
        "text STRING, real_label STRING, predicted_label STRING, scored_at STRING"),
    SCORING_LOG: "log_id BIGINT, partition_id INT, msg_offset BIGINT, scored_at TIMESTAMP",
    WORD_LISTS: "word STRING, list_name STRING",
    LEXICON: "word STRING, lemma STRING, kind STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared columns; those it lacks are null.

    An export that was converted from CSV, for example, holds only the columns that the
    preparation needs.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        fields = [field.split() for field in SCHEMAS[name].split(", ")]
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in fields])
    return df


def food_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FOOD_REVIEWS)


def labeled_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELED_SPLITS)


def review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REVIEW_MESSAGES)


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED_REVIEWS)


def scoring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORING_LOG)


def word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WORD_LISTS)


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEXICON)
