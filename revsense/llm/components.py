"""Connected components of a graph given as links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.llm.work import Stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least key it is connected with) for all keys in ``a`` and ``b``.

    Alternates two steps until nothing changes: each node hands its greater
    neighbours to the least key it knows, then its smaller ones.  Both only take
    minima per node and join them back, so a node with very many links is summed
    before it moves and its links can be split over tasks.  Links to oneself and
    repeated links do no harm; without links the result is empty.
    """
    edges = Stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    while True:
        both = edges.df.union(edges.df.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Minima are stored before they are joined: Spark can then split a node with very many links.
        least = Stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least")), "components")
        large = Stored(both.where("v > u").join(least.df, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .union(least.df.select("u", F.col("least").alias("v"))).distinct(), "components")
        down = large.df.where("v <= u")
        lower = Stored(down.groupBy("u").agg(F.min("v").alias("least")), "components")
        small = Stored(down.join(lower.df, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .union(lower.df.select("u", F.col("least").alias("v"))).where("v <= u").distinct(), "components")
        same = small.df.exceptAll(edges.df).isEmpty() and edges.df.exceptAll(small.df).isEmpty()
        for table in (edges, least, large, lower):
            table.drop()
        edges = small
        if same:
            return edges.df.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
