"""The prediction store as a typed table partitioned by scoring day.

The store the reports read keeps ``scored_at`` as local ISO text.  The
archive keeps the same fields with ``scored_at`` as a timestamp of the same
wall-clock time and a ``day`` partition column, so reports that filter by day
read only those days' files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from revsense.functions.times import iso_session_time
from revsense.session import path_exists

ARCHIVE_COLUMNS = ("review_id", "product_id", "user_id", "score", "text", "real_label",
                   "predicted_label", "scored_at", "day")
REPORT_COLUMNS = ARCHIVE_COLUMNS[:-1]


def typed_predictions(store: DataFrame) -> DataFrame:
    """Store rows without the storage id, ``scored_at`` parsed and ``day`` added."""
    ts = iso_session_time("scored_at")
    return store.select("review_id", "product_id", "user_id", "score", "text", "real_label",
                        "predicted_label", ts.alias("scored_at"), F.to_date(ts).alias("day"))


def report_rows(store: DataFrame) -> DataFrame:
    """Stored predictions as the reports take them, with ``scored_at`` as ISO text.

    The stream scorer stores the time as a timestamp and no storage id; other stores
    hold text.
    """
    time = F.col("scored_at")
    if isinstance(store.schema["scored_at"].dataType, TimestampType):
        time = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return store.select(*REPORT_COLUMNS[:-1], time.alias("scored_at"))


def stored_schema(spark: SparkSession, path: str) -> str:
    """The columns that reports read from a store, with the type its times are stored in."""
    time = "string"
    if path_exists(spark, path):
        try:
            time = spark.read.parquet(path).schema["scored_at"].dataType.simpleString()
        except AnalysisException as error:  # a folder that the scorer hasn't filled yet
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            time = "timestamp"
    return ("review_id string, product_id string, user_id string, score double, text string, "
            f"real_label string, predicted_label string, scored_at {time}")


def changed_days(typed: DataFrame, archive: DataFrame) -> list:
    """Days, null included, that don't have as many rows in the archive as in the store."""
    now = typed.groupBy("day").agg(F.count("*").alias("now"))
    then = archive.groupBy(F.col("day").alias("archived")).agg(F.count("*").alias("then"))
    both = now.join(then, F.col("day").eqNullSafe(F.col("archived")), "left")
    return [r.day for r in both.where("then is null or now != then").collect()]


def archive_by_day(store: DataFrame, path: str) -> DataFrame:
    """Write the store into the day-partitioned archive and return the archive.

    Predictions are only ever added to the store, so a day whose number of rows is
    unchanged is left as it is.  All others are replaced: new days, days between
    archived ones, and old days that got late rows.
    """
    spark = store.sparkSession
    typed = typed_predictions(store)
    if path_exists(spark, path):
        days = changed_days(typed, read_archive(spark, path))
        dated = [d for d in days if d is not None]
        typed = typed.where(F.col("day").isin(dated) | (F.col("day").isNull() & F.lit(None in days)))
    (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return read_archive(spark, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast("date").alias(c) if c == "day" else F.col(c) for c in ARCHIVE_COLUMNS])
