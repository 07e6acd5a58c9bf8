"""Validation of labelled training rows.

A row is kept for training when its text is neither null nor '' and its
label string spells 0, 1 or 2 (surrounding whitespace ignored).  Dropped rows
get the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.functions.labels import parse_number

KEPT = "kept"


def drop_reason(text: Column, label: Column) -> Column:
    """'null_text', 'bad_label', 'empty_text', 'label_out_of_range' or 'kept'."""
    value = parse_number(label)
    return (F.when(text.isNull(), F.lit("null_text"))
            .when(value.isNull(), F.lit("bad_label"))
            .when(text == F.lit(""), F.lit("empty_text"))
            .when(F.isnan(value) | ~value.isin(0.0, 1.0, 2.0), F.lit("label_out_of_range"))
            .otherwise(F.lit(KEPT)))


def with_validation(df: DataFrame, text_col: str = "clean_text", label_col: str = "label") -> DataFrame:
    """Add ``reason`` and the parsed label ``label_value``."""
    return df.withColumn("reason", drop_reason(F.col(text_col), F.col(label_col))).withColumn(
        "label_value", parse_number(F.col(label_col)))


def kept_rows(df: DataFrame, text_col: str = "clean_text", label_col: str = "label") -> DataFrame:
    """Rows fit for training, with ``label`` replaced by its number."""
    checked = with_validation(df, text_col, label_col).where(F.col("reason") == KEPT)
    return checked.drop("reason", label_col).withColumnRenamed("label_value", label_col)
