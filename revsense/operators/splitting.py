"""Reproducible train / val / test splits.

``exact_split`` gives exact sizes (holdout ``ceil(n/5)``, test
``ceil(holdout/2)``, val the rest) with membership fixed by a seeded hash of
each row's key, so the result depends neither on row order nor on
partitioning.  Rows are ordered by the hash; train takes the first positions,
then val, then test.

The plan never sorts the whole table, and never moves whole rows.  Hashes are counted by
their top 16 bits, and in the one or two of these buckets in which a split ends, by their
full value.  That gives the hash at which each split ends, and all rows are labelled where
they lie by comparing hashes.  Only if copies of one row must be divided between two splits
are these collapsed into a count and made anew, in bounded chunks spread over tasks.

``approx_split`` draws each row independently (probability 0.8 / 0.1 / 0.1)
from a hash of its key and its copy number, again independent of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.config import SPLIT_SEED

BUCKET_BITS = 16
# Copies of one row re-created per task when expanding counted rows.
EXPAND_CHUNK = 50_000

TRAIN, VAL, TEST = "train", "val", "test"


def _seeded_hash(key_cols: Sequence[str], seed: int, *extra: Column) -> Column:
    return F.xxhash64(F.lit(f"split-seed:{seed}"), *[F.col(c) for c in key_cols], *extra)


def expand_counts(df: DataFrame, count_col: str, index_col: str | None = None,
                  spread_cols: Sequence[str] = ()) -> DataFrame:
    """Turn each row with count ``n`` into ``n`` rows (optionally numbered 0..n-1).

    Rows with small counts are expanded in place.  Larger counts are cut into
    chunks of ``EXPAND_CHUNK`` that are shuffled apart before expansion, so no
    single task re-creates a huge group.
    """
    n = F.col(count_col)
    positive = df.where(n > 0)
    small = positive.where(n <= EXPAND_CHUNK).withColumn("_first", F.lit(0).cast("long"))
    large = positive.where(n > EXPAND_CHUNK)
    chunks = large.withColumn(
        "_first", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / EXPAND_CHUNK).cast("long")))
    ).withColumn("_first", F.col("_first") * EXPAND_CHUNK)
    chunks = chunks.withColumn(count_col, F.least(n - F.col("_first"), F.lit(EXPAND_CHUNK).cast("long")))
    chunks = chunks.repartition(*[F.col(c) for c in spread_cols], F.col("_first"))
    pieces = small.unionByName(chunks)
    if index_col is None:
        out = pieces.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int"))))
    else:
        out = pieces.withColumn(
            index_col,
            F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col(count_col) - 1)))
    return out.drop("_copy", "_first", count_col)


def split_sizes(total: Column) -> tuple[Column, Column, Column]:
    """(train, val, test) sizes for ``total`` rows."""
    holdout = F.ceil(total / F.lit(5)).cast("long")
    test = F.ceil(holdout / F.lit(2)).cast("long")
    return total - holdout, holdout - test, test


def _cut_points(hashes: DataFrame) -> list[tuple[int, int, int]]:
    """Where train and val end in the order of hashes (``_h``), rows counted from the least hash.

    For each of the two: the hash at that place, how many of its rows come before the place, and the row
    number at which its rows begin.  Only hashes are looked at.
    """
    bucket = F.shiftright(F.col("_h"), 64 - BUCKET_BITS).cast("int")
    counts = hashes.groupBy(bucket.alias("_b")).agg(F.count("*").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    n_train, n_val, _ = split_sizes(total)

    def holding_a_cut(counted: DataFrame, order: Window, start: Column) -> DataFrame:
        first = start + F.sum("_n").over(order) - F.col("_n")
        cuts = counted.withColumn("_first", first).withColumn("_cut", F.explode("_cuts"))
        return cuts.where((F.col("_cut") >= F.col("_first")) & (F.col("_cut") < F.col("_first") + F.col("_n")))

    # At most 2^BUCKET_BITS rows are put in order here, and then the distinct hashes of one or two buckets.
    edges = holding_a_cut(counts.withColumn("_cuts", F.array(n_train, n_train + n_val)),
                          Window.orderBy("_b"), F.lit(0)).collect()
    if not edges:
        return []
    first_rows = {r["_b"]: r["_first"] for r in edges}
    start = F.create_map(*[F.lit(x) for item in first_rows.items() for x in item])
    within = (hashes.withColumn("_b", bucket).where(F.col("_b").isin(list(first_rows)))
              .groupBy("_b", "_h").agg(F.count("*").alias("_n"))
              .withColumn("_cuts", F.array(*[F.lit(r["_cut"]) for r in edges])))
    found = holding_a_cut(within, Window.partitionBy("_b").orderBy("_h"), start[F.col("_b")]).collect()
    return sorted((r["_h"], r["_cut"] - r["_first"], r["_first"]) for r in found)


def exact_split(df: DataFrame, key_cols: Sequence[str], seed: int = SPLIT_SEED,
                split_col: str = "split") -> DataFrame:
    """Add ``split_col`` with exact 80/10/10 sizes (see module notes).

    Rows that share the key columns should be copies of one another; rows that
    differ elsewhere are still kept apart and ordered by their content.  Two passes
    over the key columns run at once, to find where the splits end; ``df`` must give the same rows each time.
    """
    cols, h = df.columns, _seeded_hash(key_cols, seed)
    points = _cut_points(df.select(h.alias("_h")))
    if not points:
        return df.withColumn(split_col, F.lit(TRAIN))
    (train_end, _, _), (val_end, _, _) = points
    side = F.when(h < train_end, F.lit(TRAIN)).when(h < val_end, F.lit(VAL)).otherwise(F.lit(TEST))
    divided = {key: first for key, before, first in points if before}
    if not divided:
        return df.withColumn(split_col, side)
    whole = df.where(~h.isin(list(divided))).withColumn(split_col, side)

    # Copies of a row that lie on both sides of an end: collapsed, ranked by content and made anew.
    cuts = [first + before for _, before, first in points]
    start = F.create_map(*[F.lit(x) for item in divided.items() for x in item])
    groups = df.withColumn("_h", h).where(F.col("_h").isin(list(divided))).groupBy("_h", *cols).agg(
        F.count("*").alias("_c"))
    order = Window.partitionBy("_h").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_g", start[F.col("_h")] + F.coalesce(F.sum("_c").over(order), F.lit(0)))
    g, c = F.col("_g"), F.col("_c")
    in_train = F.greatest(F.lit(0), F.least(c, cuts[0] - g))
    in_val = F.greatest(F.lit(0), F.least(g + c, F.lit(cuts[1])) - F.greatest(g, F.lit(cuts[0])))
    parts = F.array(*[F.struct(F.lit(name).alias(split_col), n.cast("long").alias("_k"))
                      for name, n in ((TRAIN, in_train), (VAL, in_val), (TEST, c - in_train - in_val))])
    again = expand_counts(groups.select(*cols, "_h", F.inline(parts)), "_k", spread_cols=("_h",))
    return whole.unionByName(again.select(*cols, split_col))


def approx_split(df: DataFrame, key_cols: Sequence[str], seed: int = SPLIT_SEED,
                 split_col: str = "split", train: float = 0.8, val: float = 0.1) -> DataFrame:
    """One independent draw per row, 80/10/10 by default, reproducible from ``seed``.

    Copies of a row are numbered after a count per distinct row, so each copy
    draws on its own and a heavily repeated row is spread like any other.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    numbered = expand_counts(counted.withColumn("_h", _seeded_hash(cols, seed)), "_c",
                             index_col="_copy_no", spread_cols=("_h",))
    draw = F.xxhash64(F.col("_h"), F.col("_copy_no"))
    u = (draw.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return numbered.select(
        *cols,
        F.when(u < train, F.lit(TRAIN)).when(u < train + val, F.lit(VAL)).otherwise(F.lit(TEST)).alias(split_col))
