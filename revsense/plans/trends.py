"""Changes and groups among products and reviewers: alarms, distinct reviewers, coordinated reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.functions.times import day_key
from revsense.session import fresh_dir, join_path
from revsense.sources import tables

USUAL_SHARE = 0.25     # negative predictions that a product may have on any day
ALARM_LEVEL = 3.0      # surplus of negative predictions at which a product is reported
SKETCH_BITS = 14       # log2 of a sketch's registers; its usual error is below 1 percent


# --- the day a product's reviews turned bad --------------------------------------------------

def product_sentiment_alarms(store: DataFrame) -> DataFrame:
    """Per product, the highest surplus of negative predictions, and when it became an alarm.

    A day adds its negative predictions beyond the usual share to the product's level, which never falls
    below 0.  That level is the running sum of all days less the least it has been so far, 0 included, so
    no loop is needed.  What is put in order is one short row per product and day.
    """
    days = store.where("product_id != ''").groupBy("product_id", day_key("scored_at").alias("day")).agg(
        (F.count_if(F.col("predicted_label") == "negative") - USUAL_SHARE * F.count("*")).alias("surplus"))
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("sum") - F.least(F.lit(0.0), F.min("sum").over(so_far))
    levels = days.withColumn("sum", F.sum("surplus").over(so_far)).withColumn("level", level)
    # The first day above 0 since the level was last at 0.
    at_zero = F.max(F.when(F.col("level") <= 0, F.col("day"))).over(so_far)
    runs = levels.withColumn("last_zero", F.coalesce(at_zero, F.lit("")))
    run = Window.partitionBy("product_id", "last_zero")
    turned = runs.withColumn("turned", F.min(F.when(F.col("level") > 0, F.col("day"))).over(run))
    alarm = F.min(F.when(F.col("level") >= ALARM_LEVEL, F.struct("day", "turned")))
    return turned.groupBy("product_id").agg(F.max("level").alias("peak"), alarm.alias("alarm")).select(
        "product_id", "peak", F.col("alarm.day").alias("alarm_date"), F.col("alarm.turned").alias("turned_date"))


# --- distinct reviewers from stored summaries ------------------------------------------------

def reviewer_summaries(reviews: DataFrame) -> DataFrame:
    """A sketch of the reviewers of each product and UTC day of review."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("review_time") / 86_400_000_000).cast("int"))
    return reviews.where(F.col("user_id").isNotNull()).groupBy("product_id", day.alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("reviewers"))


def distinct_reviewers(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Estimated number of different reviewers for each value of the keys, from summaries alone."""
    return summaries.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"))


def reviewers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated number of different reviewers of each product from one day to another, both included."""
    return distinct_reviewers(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))),
                              "product_id")


def distinct_reviewers_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated reviewers of each product in every calendar year, and in ``all`` of the time."""
    periods = F.explode(F.array(F.date_format("day", "yyyy"), F.lit("all"))).alias("period")
    return distinct_reviewers(summaries.select("product_id", "reviewers", periods), "product_id", "period")


# --- reviewers who keep reviewing the same products --------------------------------------------

def _h_index(edges: DataFrame, values: DataFrame, of: str, by: str) -> DataFrame:
    """For each ``by``, the largest k such that k of its neighbours (``of``) have a value of k or more.

    Neighbours are counted per value before they move, so a node with a million neighbours is a few short rows.
    The values are shuffled and not broadcast, as each of many steps would send all of them through the driver.
    """
    counts = edges.join(values.hint("merge"), of).groupBy(by, "value").agg(F.count("*").alias("n"))
    from_top = Window.partitionBy(by).orderBy(F.desc("value"))
    reached = F.least(F.col("value"), F.sum("n").over(from_top))
    return counts.withColumn("reached", reached).groupBy(by).agg(F.max("reached").alias("value"))


def coordinated_reviewers(reviews: DataFrame) -> DataFrame:
    """Per reviewer, products reviewed and ``strength``, the k of the densest group of reviews they belong to.

    In such a group every reviewer has reviewed k of its products, and every product has k of its reviewers.
    Each node starts from its number of neighbours, and takes what its neighbours' values support until nothing changes;
    values only fall, so equal sums mean that none did.  Every step is written out, and reads only the one before it.
    """
    spark, root = reviews.sparkSession, fresh_dir(reviews.sparkSession, "reviewer-groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = join_path(root, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    edges = stored(reviews.where(F.col("user_id").isNotNull()).select("user_id", "product_id").distinct(), "pairs")
    reviewed = stored(edges.groupBy("user_id").agg(F.count("*").alias("value")), "reviewed")
    users, total, step = reviewed, None, 0
    while True:
        step += 1
        products = stored(_h_index(edges, users, "user_id", "product_id"), f"products-{step}")
        users = stored(_h_index(edges, products, "product_id", "user_id"), f"reviewers-{step}")
        now = users.agg(F.sum("value")).first()[0]
        if now == total:
            break
        total = now
    return reviewed.withColumnRenamed("value", "products").join(users, "user_id").select(
        "user_id", "products", F.col("value").cast("int").alias("strength"))


# --- jobs over the tables ----------------------------------------------------------------------

def product_sentiment_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_sentiment_alarms(tables.scored_reviews(spark, tables_dir))


def distinct_reviewers_by_period_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the summaries per product and day, and answer all years and the whole time from them."""
    path = join_path(out_dir or fresh_dir(spark, "reviewers"), "reviewers_by_day")
    reviewer_summaries(tables.food_reviews(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return distinct_reviewers_by_period(spark.read.parquet(path))


def coordinated_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coordinated_reviewers(tables.food_reviews(spark, tables_dir))
