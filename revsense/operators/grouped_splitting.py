"""Splits that keep rows of a group together and have the class balance of the whole table.

Groups are sorted by which labels their rows have, since groups of one kind balance each other.  Within each kind they
are put in the order of a seeded hash, and the first 80 percent of the rows, counted group by group, go to train,
the next 10 to val and the rest to test.  A group goes where its middle lies.

That order is never made in one task: rows are summed by the top 16 bits of the hash, and only groups that share these are
sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsense.config import SPLIT_SEED
from revsense.operators.splitting import BUCKET_BITS, TEST, TRAIN, VAL


def grouped_split(df: DataFrame, group_col: str, label_col: str, seed: int = SPLIT_SEED,
                  split_col: str = "split") -> DataFrame:
    """Add ``split_col``, the same for all rows with equal ``group_col``."""
    keyed = df.withColumn("_group", F.sha2(F.col(group_col).cast("string"), 256))
    groups = keyed.groupBy("_group").agg(
        F.count("*").alias("_n"), F.array_join(F.array_sort(F.collect_set(F.col(label_col).cast("string"))), " ").alias("_kind"))
    groups = groups.withColumn("_h", F.xxhash64(F.lit(f"split-seed:{seed}"), "_group")).withColumn(
        "_b", F.shiftright("_h", 64 - BUCKET_BITS).cast("int"))
    # At most 2^BUCKET_BITS rows for each set of labels.
    sums = groups.groupBy("_kind", "_b").agg(F.sum("_n").alias("_rows"))
    kind = Window.partitionBy("_kind")
    sums = sums.select("_kind", "_b", (F.sum("_rows").over(kind.orderBy("_b")) - F.col("_rows")).alias("_start"),
                       F.sum("_rows").over(kind).alias("_total"))
    within = Window.partitionBy("_kind", "_b").orderBy("_h", "_group")
    placed = groups.withColumn("_end", F.sum("_n").over(within)).join(sums, ["_kind", "_b"])
    middle = (F.col("_start") + F.col("_end") - F.col("_n") / 2) / F.col("_total")
    split = F.when(middle < 0.8, TRAIN).when(middle < 0.9, VAL).otherwise(TEST)
    return keyed.join(placed.select("_group", split.alias(split_col)), "_group").select(*df.columns, split_col)
