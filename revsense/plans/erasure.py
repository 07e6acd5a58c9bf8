"""Erasure of reviewers from every store that holds their reviews."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revsense.session import fresh_dir
from revsense.sources import tables

STORES = (tables.FOOD_REVIEWS, tables.LABELED_SPLITS, tables.REVIEW_MESSAGES, tables.SCORED_REVIEWS)
REQUESTED = ("A1ZQ8VX3NE7KTB",)  # reviewers whose erasure is due


def names_reviewer(payload: Column | str, user_ids: Sequence[str]) -> Column:
    """Whether a text holds one of the ids as a whole, valid JSON or not.

    An id that is part of a longer run of letters and digits is another one.
    """
    ids = "|".join(re.sub(r"([^A-Za-z0-9])", r"\\\1", user_id) for user_id in user_ids if user_id)
    return F.col(payload).rlike(f"(?<![A-Za-z0-9])(?:{ids})(?![A-Za-z0-9])") if ids else F.lit(False)


def erase_from_store(store: DataFrame, name: str, user_ids: Sequence[str], path: str) -> tuple[int, int]:
    """Write a copy of a store without the reviewers; the numbers of rows read and erased.

    Messages stay without their payload, so that the topic's offsets keep no gaps.  Both
    numbers are taken while the copy is written.
    """
    messages = name == tables.REVIEW_MESSAGES
    found = names_reviewer("payload", user_ids) if messages else F.col("user_id").isin(*user_ids)
    counts = Observation()
    marked = store.select(*store.columns, F.coalesce(found, F.lit(False)).alias("_erased")).observe(
        counts, F.count("*").alias("rows"), F.count_if("_erased").alias("erased"))
    if messages:
        kept = marked.withColumn("payload", F.when(~F.col("_erased"), F.col("payload")))
    else:
        kept = marked.where(~F.col("_erased"))
    kept.drop("_erased").write.parquet(path)
    return counts.get["rows"], counts.get["erased"]


def erase_reviewers(spark: SparkSession, tables_dir: str, user_ids: Sequence[str], out_dir: str) -> DataFrame:
    """Write new copies of all stores to ``out_dir`` and report ``rows_before``, ``erased`` and ``rows_after`` of each.

    The stores themselves stay as they are.  ``rows_after`` is counted in the copy.
    """
    report = []
    for name in STORES:
        path = tables.table_path(out_dir, name)
        store = spark.read.parquet(tables.table_path(tables_dir, name))
        before, erased = erase_from_store(store, name, user_ids, path)
        report.append((name, before, erased, spark.read.parquet(path).count()))
    return spark.createDataFrame(report, "store string, rows_before long, erased long, rows_after long")


def erase_reviewers_job(spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = REQUESTED,
                        out_dir: str | None = None) -> DataFrame:
    return erase_reviewers(spark, tables_dir, user_ids, out_dir or fresh_dir(spark, "erased"))
