"""Preparation of the raw review export: profiling, cleaning, labels and splits.

Rows are "complete" when none of the six required columns is null or one of
the export's null tokens.  Complete rows get a label from their star rating
and a cleaned text, and are divided 80/10/10 into train, val and test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.config import REQUIRED_RAW_COLUMNS
from revsense.functions.labels import is_missing, label_from_score
from revsense.functions.text import WHITESPACE_CLASS, sanitize_for_csv
from revsense.operators.cleaning import clean_corpus, lemma_table
from revsense.operators.splitting import approx_split, exact_split, split_sizes
from revsense.operators.vocabulary import Vocabulary, vocabulary_from_tables
from revsense.session import fresh_dir, join_path
from revsense.sources import csv_files, tables

PREPARED_COLUMNS = ("review_id", "product_id", "user_id", "score", "label", "clean_text", "split")
PREPARED_SCHEMA = ("review_id BIGINT, product_id STRING, user_id STRING, score INT, "
                   "label DOUBLE, clean_text STRING, split STRING")

_STRING_COLUMNS = {"product_id", "user_id", "summary", "text"}


def _missing(col: str) -> Column:
    return is_missing(col, col in _STRING_COLUMNS)


def complete_flag() -> Column:
    """True when none of the six required columns is missing."""
    cond = None
    for col in REQUIRED_RAW_COLUMNS:
        term = ~_missing(col)
        cond = term if cond is None else cond & term
    return cond


def complete_reviews(raw: DataFrame) -> DataFrame:
    """Rows with all six required columns present; repeated rows are kept."""
    return raw.where(complete_flag())


def labelled_reviews(raw: DataFrame) -> DataFrame:
    return complete_reviews(raw).withColumn("label", label_from_score("score"))


# --- profiles and counts ---------------------------------------------------------------

def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Rows loaded, rows complete, and the split sizes those complete rows fix."""
    counts = raw.agg(F.count(F.lit(1)).alias("loaded"), _count_if(complete_flag()).alias("complete"))
    train, val, test = split_sizes(F.col("complete"))
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), value.cast("long").alias("rows"))
                       for name, value in (("loaded", F.col("loaded")), ("complete", F.col("complete")),
                                           ("train", train), ("val", val), ("test", test))])
    return counts.select(F.inline(stages))


def label_distribution(raw: DataFrame) -> DataFrame:
    """Complete reviews per label, position 1 the most frequent (ties by label)."""
    counts = labelled_reviews(raw).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.select(F.row_number().over(order).cast("int").alias("position"), "label", "count").orderBy(
        "position")


def score_distribution(raw: DataFrame) -> DataFrame:
    """Complete reviews per star rating, out-of-range values included."""
    return complete_reviews(raw).groupBy("score").agg(F.count(F.lit(1)).alias("count"))


def label_share(raw: DataFrame) -> DataFrame:
    """Percent of complete reviews per label, one decimal, halves to even."""
    counts = labelled_reviews(raw).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("label", F.bround(F.lit(100.0) * F.col("count") / total, 1).alias("percent"))


def raw_review_quality(raw: DataFrame) -> DataFrame:
    """Missing values per column, blank texts, repeated rows and rule breaks.

    Rows that share a review id are copies, so distinct rows are counted as
    distinct review ids.
    """
    blank = ~_missing("text") & F.col("text").rlike(f"^[{WHITESPACE_CLASS}]+$")
    checks = [("rows", F.count(F.lit(1)))]
    checks += [(f"missing_{c}", _count_if(_missing(c))) for c in REQUIRED_RAW_COLUMNS]
    checks += [
        ("blank_text", _count_if(blank)),
        ("repeated_rows", F.count(F.lit(1)) - F.count_distinct("review_id")),
        ("score_out_of_range", _count_if(F.col("score").isNotNull() & ~F.col("score").between(1, 5))),
        ("helpful_inconsistent", _count_if(F.col("helpful_yes") > F.col("helpful_total"))),
    ]
    agg = raw.agg(*[expr.cast("long").alias(name) for name, expr in checks])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("rows")) for name, _ in checks])
    return agg.select(F.inline(rows))


def helpfulness_by_label(raw: DataFrame) -> DataFrame:
    """Reader votes per sentiment label of complete reviews.

    Only rows with votes whose helpful count does not exceed the vote count
    count towards the ratio.
    """
    valid = (F.col("helpful_total") > 0) & (F.col("helpful_yes") <= F.col("helpful_total"))
    agg = labelled_reviews(raw).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(valid).alias("voted"),
        F.sum(F.when(valid, F.col("helpful_yes"))).cast("long").alias("helpful_yes"),
        F.sum(F.when(valid, F.col("helpful_total"))).cast("long").alias("helpful_total"))
    return agg.select("label", "rows", "voted", "helpful_yes", "helpful_total",
                      F.when(F.col("helpful_total") > 0, F.col("helpful_yes") / F.col("helpful_total"))
                      .alias("helpful_ratio"))


# --- cleaning ----------------------------------------------------------------------------

def clean_review_text(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every review with its cleaned text; repeated rows included."""
    return clean_corpus(raw.select("review_id", "text"), vocab)


def empty_after_cleaning(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Complete reviews per label and how many of them clean to nothing."""
    cleaned = clean_corpus(labelled_reviews(raw).select("label", "text"), vocab)
    agg = cleaned.groupBy("label").agg(F.count(F.lit(1)).alias("rows"),
                                       _count_if(F.col("clean_text") == "").alias("empty"))
    return agg.select("label", "rows", "empty", (F.col("empty") / F.col("rows")).alias("share"))


def cleaning_preview(raw: DataFrame, vocab: Vocabulary, n: int = 3) -> DataFrame:
    """Raw and cleaned text of the first ``n`` distinct complete reviews by id.

    The smallest ids come from a distinct-id top-k (copies collapse inside
    each task); only those few rows are then read back and cleaned.
    """
    kept = complete_reviews(raw)
    first_ids = [r.review_id for r in
                 kept.select("review_id").distinct().orderBy("review_id").limit(n).collect()]
    rows = kept.where(F.col("review_id").isin(first_ids)).select("review_id", "text").distinct()
    order = Window.orderBy("review_id", "text")
    numbered = rows.select(F.row_number().over(order).cast("int").alias("position"), "review_id", "text")
    return clean_corpus(numbered.where(F.col("position") <= n), vocab).orderBy("position")


def build_lemma_table(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Distinct words of the corpus after stop-word removal, their lemma and count."""
    return lemma_table(raw.select("text"), vocab)


# --- splits ------------------------------------------------------------------------------

def split_train_val_test(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """Exact 80/10/10 split of every row, as (review_id, split)."""
    return exact_split(raw.select(key), [key])


def approx_split_train_val_test(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """Independent 80/10/10 draw per row, as (review_id, split)."""
    return approx_split(raw.select(key), [key])


def prepared_rows(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Complete reviews, labelled, cleaned and split.

    The split labels the raw rows where they lie; cleaning is a narrow transform
    applied afterwards.
    """
    kept = complete_reviews(raw).select("review_id", "product_id", "user_id", "score", "text")
    cleaned = clean_corpus(exact_split(kept, ["review_id"]), vocab)
    return cleaned.select(
        "review_id", "product_id", "user_id", "score",
        label_from_score("score").alias("label"),
        sanitize_for_csv("clean_text").alias("clean_text"),
        "split")


def write_splits(prepared: DataFrame, out_dir: str) -> DataFrame:
    """Write the prepared rows as Parquet, one folder per split, and read them back."""
    path = join_path(out_dir, "splits_parquet")
    prepared.write.mode("overwrite").partitionBy("split").parquet(path)
    return prepared.sparkSession.read.schema(PREPARED_SCHEMA).parquet(path).select(*PREPARED_COLUMNS)


def preparation_counts(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows ``loaded``, ``complete`` and in each split, as ``stage`` and ``rows``.

    Neither count reads a column: all rows come from file footers and folder names.
    """
    splits = stored.groupBy("split").agg(F.count("*").alias("rows"))
    return (raw.agg(F.lit("loaded").alias("stage"), F.count("*").alias("rows"))
            .union(splits.agg(F.lit("complete"), F.coalesce(F.sum("rows"), F.lit(0))))
            .union(splits.select("split", "rows")))


def write_prepared(prepared: DataFrame, out_dir: str) -> DataFrame:
    """Write the splits as Parquet (for training) and as two CSV exports.

    ``splits_csv`` quotes only where needed and ``splits_quoted`` quotes every
    field; both hold one folder per split and replace earlier output.
    Returns the Parquet copy, read back.
    """
    stored = write_splits(prepared, out_dir)
    csv_files.write_splits_csv(stored, join_path(out_dir, "splits_csv"))
    csv_files.write_splits_csv(stored, join_path(out_dir, "splits_quoted"), quote_all=True)
    return stored


def sanitized_export(prepared: DataFrame, out_dir: str) -> DataFrame:
    """Export the prepared rows as fully quoted CSV with no quote or line break in any field.

    Returns the rows as read back from the files.
    """
    strings = {"product_id", "user_id", "clean_text", "split"}
    clean = prepared.select(*[sanitize_for_csv(c).alias(c) if c in strings else F.col(c)
                              for c in PREPARED_COLUMNS])
    path = join_path(out_dir, "sanitized_csv")
    csv_files.write_splits_csv(clean, path, quote_all=True)
    back = csv_files.read_splits_csv(prepared.sparkSession, path, PREPARED_SCHEMA.replace(", split STRING", ""),
                                     line_breaks=False)
    return back.select(*PREPARED_COLUMNS)


# --- jobs over the tables -------------------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.food_reviews(spark, tables_dir)


def stage_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_row_counts(_raw(spark, tables_dir))


def label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_distribution(_raw(spark, tables_dir))


def score_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_distribution(_raw(spark, tables_dir))


def label_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_share(_raw(spark, tables_dir))


def raw_review_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_review_quality(_raw(spark, tables_dir))


def helpfulness_by_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness_by_label(_raw(spark, tables_dir))


def clean_review_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_review_text(_raw(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))


def empty_after_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_after_cleaning(_raw(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))


def cleaning_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_preview(_raw(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))


def build_lemma_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_lemma_table(_raw(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))


def split_train_val_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_train_val_test(_raw(spark, tables_dir))


def approx_split_train_val_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_split_train_val_test(_raw(spark, tables_dir))


def prepare_review_splits_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              raw_csv: str | None = None) -> DataFrame:
    """Prepare the raw export and write the three splits; returns the written rows.

    The export is the table ``food_reviews``, or the CSV file ``raw_csv``, which is converted
    first.  The row counts of all stages are written beside the splits, as ``row_counts``.
    """
    out_dir = out_dir or fresh_dir(spark, "prepared")
    raw = csv_files.convert_raw_csv(spark, raw_csv, join_path(out_dir, "raw")) if raw_csv else _raw(spark, tables_dir)
    stored = write_prepared(prepared_rows(raw, vocabulary_from_tables(spark, tables_dir)), out_dir)
    preparation_counts(raw, stored).write.mode("overwrite").parquet(join_path(out_dir, "row_counts"))
    return stored


def sanitized_splits_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "prepared")
    prepared = prepared_rows(_raw(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))
    return sanitized_export(write_splits(prepared, out_dir), out_dir)
