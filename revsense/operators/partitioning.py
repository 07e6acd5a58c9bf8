"""Partition sizing for CPU-heavy per-row work.

Text cleaning, JSON decoding and model scoring cost far more per row than a
scan.  A table stored as one Parquet row group scans as one task, whatever the number
of cores.  A session that works on such tables can name a least number of partitions in
``spark.revsense.minPartitions``; input with fewer is then dealt out evenly first.
Without the setting nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MIN_PARTITIONS_CONF = "spark.revsense.minPartitions"


def has_shuffle(df: DataFrame) -> bool:
    """True when the physical plan holds an exchange (its partitions come from a shuffle)."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.nodeName() == "AdaptiveSparkPlan" or "Exchange" in plan.toString()


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal ``df`` out to at least ``min_partitions`` tasks, by default what the session asks for.

    Only a plan without a shuffle is inspected: its partition count is known
    from planning alone (for a shuffled plan, asking would run the shuffle
    early), and a shuffled plan already has the shuffle's parallelism.
    """
    target = min_partitions or int(df.sparkSession.conf.get(MIN_PARTITIONS_CONF, "0"))
    if not target or df.isStreaming or has_shuffle(df) or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
