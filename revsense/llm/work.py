"""Intermediate tables in the cluster's shared folder, and joins with tables of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsense.session import fresh_dir

BROADCAST_ROWS = 50_000


BATCH_BYTES = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH = "67108864b"


def with_small_batches(df: DataFrame) -> DataFrame:
    """The same table, whose session hands Python at most ``BATCH_BYTES`` of rows at a time.

    Texts are long, and by default a batch holds 64 MB, several times over in each task.
    A session that sets another size keeps it.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_CONF) == DEFAULT_BATCH:
        conf.set(BATCH_CONF, str(BATCH_BYTES))
    return df


class Stored:
    """A table written once, so that losing an executor repeats none of what led to it."""

    def __init__(self, df: DataFrame, purpose: str):
        self.spark, self.path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
        df.write.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Remove the table, once no DataFrame that is still to run reads it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it from there."""
    return Stored(df, purpose).df


def with_bound(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small; else Spark shuffles and splits hot keys."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def extended(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with further fields after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``source`` and ``lang`` as far as there, beside all columns as one ``document``.

    Operators can then add columns of any name without touching the documents' own.
    """
    own = [c for c in ("doc_id", "text", "source", "lang") if c in docs.columns]
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), *own)
