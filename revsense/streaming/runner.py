"""Running streaming queries and reading what they wrote.

Live results are written by ``foreachBatch`` under the trigger's batch id:

* a **snapshot** (``<path>/batch_id=N``) holds the whole result after
  trigger N; the latest snapshot is the current answer;
* a **changelog** (``<path>/batch_id=N``) holds only the keys trigger N
  updated, with their new values; the current answer is, per key, the row
  of the highest batch id.

Each write replaces exactly the folder of its batch id, so a trigger that is
replayed after a failure writes the same folder again instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsense.session import join_path, path_exists

AVAILABLE_NOW = {"availableNow": True}
LIVE_REFRESH = {"processingTime": "2 seconds"}

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return join_path(path, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one trigger's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def start(stream: DataFrame, name: str | None, checkpoint: str, trigger: dict | None = None,
          output_mode: str = "append", sink_path: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start a query with its checkpoint; a file sink or a ``foreachBatch`` function."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").start(sink_path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids written under ``path``, from the folder names alone."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{BATCH_COL}="
    ids = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return spark.read.parquet(batch_folder(path, batch_id)).select(*columns)


def latest_batch_below(spark: SparkSession, path: str, batch_id: int | None = None) -> int | None:
    """The newest batch id under ``path`` (below ``batch_id`` when given).

    Triggers are numbered without gaps, so the previous trigger's folder is
    tried first; the folder listing is only a fallback.
    """
    if batch_id is not None and batch_id > 0 and path_exists(
            spark, join_path(batch_folder(path, batch_id - 1), "_SUCCESS")):
        return batch_id - 1
    ids = [i for i in batch_ids(spark, path) if batch_id is None or i < batch_id]
    return ids[-1] if ids else None


def read_latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The newest snapshot under ``path``, or None when no trigger has written one."""
    latest = latest_batch_below(spark, path)
    return None if latest is None else read_batch(spark, path, latest, schema)


# Triggers between two compactions of a changelog.
COMPACT_EVERY = 100


def _changes(path: str) -> str:
    return join_path(path, "changes")


def _compacted(path: str) -> str:
    return join_path(path, "compacted")


def changelog_writer(path: str, keys: Sequence[str], values: Sequence[str], schema: str,
                     compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each trigger's changed keys.

    Every ``compact_every`` triggers the log up to that trigger is folded into
    a compacted snapshot, so readers never go through more than
    ``compact_every`` change folders.
    """
    every = compact_every or COMPACT_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*keys, *values), _changes(path), batch_id)
        if batch_id > 0 and batch_id % every == 0:
            spark = batch.sparkSession
            merged = read_changelog(spark, path, keys, values, schema, upto=batch_id)
            write_batch(merged, _compacted(path), batch_id)
    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                   schema: str, upto: int | None = None) -> DataFrame:
    """Per key, the values of the latest trigger (up to ``upto``) that changed it."""
    columns = [field.split()[0] for field in schema.split(", ")]
    base_id = latest_batch_below(spark, _compacted(path), None if upto is None else upto)
    change_ids = [i for i in batch_ids(spark, _changes(path))
                  if (base_id is None or i > base_id) and (upto is None or i <= upto)]
    parts = []
    if base_id is not None:
        parts.append(read_batch(spark, _compacted(path), base_id, schema).withColumn(BATCH_COL, F.lit(base_id)))
    for i in change_ids:
        parts.append(read_batch(spark, _changes(path), i, schema).withColumn(BATCH_COL, F.lit(i)))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*columns)
