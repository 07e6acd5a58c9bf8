"""Reports over the prediction store.

Each report is a function from the store (a DataFrame with the prediction
fields and ``scored_at`` as an ISO string) to a small DataFrame, plus a
``*_job(spark, tables_dir)`` wrapper that reads the store table.

All of them are one scan and at most one shuffle: counts use partial
(map-side) aggregation, so a hot product or day adds one row per task to the
shuffle, not one per prediction.  Top-k reports use ``orderBy().limit()``,
which Spark plans as a per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.config import CLASS_NAMES, DEFAULT_PRODUCT, FEED_SIZE
from revsense.functions.text import text_preview
from revsense.functions.times import day_key, iso_local_time
from revsense.session import fresh_dir, join_path
from revsense.sources import store as prediction_store
from revsense.sources import tables

PREDICTION_FIELDS = ("review_id", "product_id", "user_id", "score", "text",
                     "real_label", "predicted_label", "scored_at")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_store.report_rows(tables.scored_reviews(spark, tables_dir))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, already limited result from 1."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _newest_first() -> list[Column]:
    return [F.col("_t").desc_nulls_last(), F.col("review_id").desc(), F.col("product_id").desc(),
            F.col("user_id").desc(), F.col("text").desc(), F.col("predicted_label").desc(),
            F.col("scored_at").desc()]


# --- latest predictions and the live feed -------------------------------------

def latest_predictions(store: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """The ``n`` most recently scored predictions, position 1 the newest."""
    timed = store.select(*PREDICTION_FIELDS, iso_local_time("scored_at").alias("_t"))
    order = _newest_first()
    top = timed.orderBy(*order).limit(n)
    return _positions(top, order).select("position", *PREDICTION_FIELDS).orderBy("position")


def latest_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_predictions(_store(spark, tables_dir))


def feed_cards(store: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """The live feed's cards: product, upper-case label, text preview, time."""
    latest = latest_predictions(store, n)
    return latest.select(
        "position", "product_id",
        F.upper("predicted_label").alias("badge"),
        text_preview("text").alias("preview"),
        "scored_at").orderBy("position")


def feed_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_cards(_store(spark, tables_dir))


# --- counts ----------------------------------------------------------------------

def daily_sentiment(store: DataFrame) -> DataFrame:
    """Predictions per scoring day and predicted label, by date; absent pairs have no row.

    The result has a few rows per day, so sorting it after the aggregation
    is cheap.
    """
    return (store.groupBy(day_key("scored_at").alias("date"), F.col("predicted_label").alias("label"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("date", "label"))


def daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sentiment(_store(spark, tables_dir))


def product_sentiment(store: DataFrame, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """One product's predictions per label; an unknown product gives no rows."""
    return (store.where(F.col("product_id") == F.lit(product_id))
            .groupBy(F.col("predicted_label").alias("label"))
            .agg(F.count(F.lit(1)).alias("count")))


def product_sentiment_job(spark: SparkSession, tables_dir: str, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    return product_sentiment(_store(spark, tables_dir), product_id)


def _class_counts(label: Column) -> list[Column]:
    return [_count_if(label == F.lit(name)).alias(name) for name in ("positive", "neutral", "negative")]


def sentiment_totals(store: DataFrame) -> DataFrame:
    """One row: all predictions, and the positive, neutral and negative ones."""
    return store.agg(F.count(F.lit(1)).alias("total"), *_class_counts(F.col("predicted_label")))


def sentiment_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_totals(_store(spark, tables_dir))


def daily_sentiment_pivot(store: DataFrame) -> DataFrame:
    """One row per scoring day, by date, with the three class counts side by side."""
    return (store.groupBy(day_key("scored_at").alias("date")).agg(*_class_counts(F.col("predicted_label")))
            .orderBy("date"))


def daily_sentiment_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sentiment_pivot(_store(spark, tables_dir))


def distinct_days(store: DataFrame) -> DataFrame:
    """The scoring days that have predictions, in order."""
    return store.select(day_key("scored_at").alias("date")).distinct().orderBy("date")


def distinct_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_days(_store(spark, tables_dir))


def predicted_share(store: DataFrame, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """Class shares overall (three classes) and for one product (every label present).

    Both scopes come from one aggregate over the store.
    """
    in_product = F.coalesce(F.col("product_id") == F.lit(product_id), F.lit(False))
    label = F.col("predicted_label")
    counts = (store.where(in_product | label.isin(list(CLASS_NAMES))).groupBy(label.alias("label"))
              .agg(F.count(F.lit(1)).alias("all_count"), _count_if(in_product).alias("product_count")))
    # The three classes are there even if nothing was predicted to be in them.
    totals = counts.agg(*[F.coalesce(F.sum(F.when(F.col("label") == name, F.col("all_count"))), F.lit(0)).alias(name)
                          for name in CLASS_NAMES])
    overall = totals.select(F.lit("all").alias("scope"), F.explode(F.array(
        *[F.struct(F.lit(name).alias("label"), F.col(name).alias("count")) for name in CLASS_NAMES])).alias("class")).select(
        "scope", "class.*")
    product = (counts.where(F.col("product_count") > 0)
               .select(F.lit("product").alias("scope"), "label", F.col("product_count").alias("count")))
    both = overall.unionByName(product)
    scope_total = F.sum("count").over(Window.partitionBy("scope"))
    return both.select("scope", "label", "count", _ratio(F.col("count"), scope_total).alias("share"))


def predicted_share_job(spark: SparkSession, tables_dir: str, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    return predicted_share(_store(spark, tables_dir), product_id)


def product_sentiment_all(store: DataFrame) -> DataFrame:
    """Per product: total, the three class counts and the positive and negative shares."""
    counts = store.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total"), *_class_counts(F.col("predicted_label")))
    return counts.select(
        "product_id", "total", "positive", "neutral", "negative",
        _ratio(F.col("positive"), F.col("total")).alias("positive_share"),
        _ratio(F.col("negative"), F.col("total")).alias("negative_share"))


def product_sentiment_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_sentiment_all(_store(spark, tables_dir))


def top_negative_products(store: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most negative predictions, with their totals."""
    counts = (store.where(F.col("product_id") != F.lit(""))
              .groupBy("product_id")
              .agg(_count_if(F.col("predicted_label") == F.lit("negative")).alias("negative"),
                   F.count(F.lit(1)).alias("total"))
              .where(F.col("negative") > 0))
    order = [F.col("negative").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return _positions(top, order, "rank").select("rank", "product_id", "negative", "total").orderBy("rank")


def top_negative_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_negative_products(_store(spark, tables_dir))


def product_daily_sentiment(store: DataFrame) -> DataFrame:
    """Predictions per product, scoring day and label."""
    return (store.groupBy("product_id", day_key("scored_at").alias("date"),
                          F.col("predicted_label").alias("label"))
            .agg(F.count(F.lit(1)).alias("count")))


def product_daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_daily_sentiment(_store(spark, tables_dir))


def sentiment_by_score(store: DataFrame) -> DataFrame:
    """Cross-count of the star rating against the predicted label."""
    return store.groupBy("score", "predicted_label").agg(F.count(F.lit(1)).alias("count"))


def sentiment_by_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_by_score(_store(spark, tables_dir))


def daily_label_mix(store: DataFrame) -> DataFrame:
    """Per day and class: rows truly of the class and rows predicted as it, zeros written."""
    aggs = []
    for name in CLASS_NAMES:
        aggs.append(_count_if(F.col("real_label") == F.lit(name)).alias(f"real_{name}"))
        aggs.append(_count_if(F.col("predicted_label") == F.lit(name)).alias(f"predicted_{name}"))
    per_day = store.groupBy(day_key("scored_at").alias("date")).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("label"), F.col(f"real_{name}").alias("real"),
                              F.col(f"predicted_{name}").alias("predicted")) for name in CLASS_NAMES])
    return per_day.select("date", F.inline(rows)).orderBy("date", "label")


def daily_label_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_label_mix(_store(spark, tables_dir))


# --- accuracy ----------------------------------------------------------------------

def _labelled(store: DataFrame) -> DataFrame:
    return store.where(F.col("real_label").isin(list(CLASS_NAMES)))


def prediction_accuracy(store: DataFrame) -> DataFrame:
    """Accuracy of the stored predictions against the message labels."""
    agg = _labelled(store).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("predicted_label") == F.col("real_label")).alias("correct"))
    return agg.select("rows", "correct", _ratio(F.col("correct"), F.col("rows")).alias("accuracy"))


def prediction_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_accuracy(_store(spark, tables_dir))


def daily_accuracy(store: DataFrame) -> DataFrame:
    """Accuracy per scoring day."""
    agg = _labelled(store).groupBy(day_key("scored_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("predicted_label") == F.col("real_label")).alias("correct"))
    return agg.select("date", "rows", "correct",
                      _ratio(F.col("correct"), F.col("rows")).alias("accuracy")).orderBy("date")


def daily_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_accuracy(_store(spark, tables_dir))


def confusion_matrix(store: DataFrame) -> DataFrame:
    """Counts for every (true, predicted) label pair that occurs."""
    return store.groupBy("real_label", "predicted_label").agg(F.count(F.lit(1)).alias("count"))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(_store(spark, tables_dir))


def class_precision_recall(store: DataFrame) -> DataFrame:
    """Precision, recall and F1 per class, from one aggregate."""
    real, pred = F.col("real_label"), F.col("predicted_label")
    aggs = []
    for name in CLASS_NAMES:
        aggs += [_count_if((real == name) & (pred == name)).alias(f"tp_{name}"),
                 _count_if(pred == name).alias(f"predicted_{name}"),
                 _count_if(real == name).alias(f"actual_{name}")]
    agg = _labelled(store).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("label"), F.col(f"tp_{name}").alias("tp"),
                              F.col(f"predicted_{name}").alias("predicted"),
                              F.col(f"actual_{name}").alias("actual")) for name in CLASS_NAMES])
    per_class = agg.select(F.inline(rows))
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("actual"))
    with_pr = per_class.select("label", "tp", "predicted", "actual",
                               precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when((p + r) != 0, 2 * p * r / (p + r))
    return with_pr.withColumn("f1", f1)


def class_precision_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_precision_recall(_store(spark, tables_dir))


# --- repeated predictions ----------------------------------------------------------

REVIEW_FIELDS = ("review_id", "product_id", "user_id", "score", "text", "real_label", "predicted_label")


def distinct_review_sentiment(store: DataFrame) -> DataFrame:
    """Totals counting each distinct stored version of a review once."""
    # Only a digest of each version is shuffled, not its text.
    version = F.sha2(F.to_json(F.struct(*REVIEW_FIELDS), {"ignoreNullFields": "false"}), 256)
    versions = (store.where(F.col("review_id") != F.lit(""))
                .select(version.alias("version"), "predicted_label").distinct())
    return versions.agg(F.count(F.lit(1)).alias("reviews"), *_class_counts(F.col("predicted_label")))


def distinct_review_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_review_sentiment(_store(spark, tables_dir))


def duplicate_predictions(store: DataFrame) -> DataFrame:
    """Reviews stored two or more times, with the first and last scoring time."""
    timed = store.where(F.col("review_id") != F.lit("")).select(
        "review_id", "predicted_label", "scored_at", iso_local_time("scored_at").alias("_t"))
    per_review = timed.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("scored_at", "_t").alias("first_scored_at"),
        F.max_by("scored_at", "_t").alias("last_scored_at"),
        (F.min("predicted_label") != F.max("predicted_label")).alias("labels_differ"))
    return per_review.where(F.col("copies") >= 2)


def duplicate_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_predictions(_store(spark, tables_dir))


def reviewer_sentiment(store: DataFrame) -> DataFrame:
    """Per reviewer: predictions per class, and how often the prediction contradicts the label."""
    labelled = F.col("real_label").isin(list(CLASS_NAMES))
    counts = store.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), *_class_counts(F.col("predicted_label")),
        _count_if(labelled).alias("labelled"),
        _count_if(labelled & (F.col("predicted_label") != F.col("real_label"))).alias("disagree"))
    return counts.select("user_id", "rows", "positive", "neutral", "negative", "labelled", "disagree",
                         _ratio(F.col("disagree"), F.col("labelled")).alias("disagree_share"))


def reviewer_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_sentiment(_store(spark, tables_dir))


def product_label_drift(store: DataFrame) -> DataFrame:
    """Per product and scoring week (starting Monday): predicted-positive share
    against the positive share the star ratings imply (rating above 3)."""
    day = F.to_date(day_key("scored_at"))
    week = F.date_sub(F.next_day(day, "Mon"), 7)
    counts = store.groupBy("product_id", F.date_format(week, "yyyy-MM-dd").alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("predicted_label") == F.lit("positive")).alias("predicted_positive"),
        _count_if(F.col("score") > 3).alias("rated_positive"))
    predicted = F.col("predicted_positive") / F.col("rows")
    rated = F.col("rated_positive") / F.col("rows")
    return counts.select("product_id", "week", "rows", "predicted_positive", "rated_positive",
                         (predicted - rated).alias("drift"))


def product_label_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_label_drift(_store(spark, tables_dir))


def product_complaint_words(store: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """Per product, the ``n`` words most typical of its negative reviews.

    A word's excess is the share of the product's negative reviews that hold it, less the
    share of its other reviews that do.  Ranking compares these fractions as whole numbers,
    so that rounding doesn't break ties.
    """
    negative = F.col("predicted_label").eqNullSafe("negative")
    rows = store.where(F.col("product_id") != "")
    totals = rows.groupBy("product_id").agg(_count_if(negative).alias("_bad"), _count_if(~negative).alias("_rest"))
    words = rows.select("product_id", negative.alias("_negative"),
                        F.explode(F.array_distinct(F.split("text", " +"))).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("product_id", "word").agg(
        _count_if(F.col("_negative")).alias("complaints"), _count_if(~F.col("_negative")).alias("others"))
    complaints, others, bad, rest = [F.col(c).cast("decimal(18,0)") for c in ("complaints", "others", "_bad", "_rest")]
    # Within a product, (complaints / bad - others / rest) orders words as its multiple by bad * rest does.
    lead = F.when(F.col("_rest") == 0, complaints).otherwise(complaints * rest - others * bad)
    typical = (counts.where(F.col("complaints") > 0).join(totals, "product_id")
               .withColumn("_lead", lead).where(F.col("_lead") > 0))
    order = Window.partitionBy("product_id").orderBy(F.col("_lead").desc(), F.col("complaints").desc(), "word")
    excess = F.col("complaints") / F.col("_bad") - F.coalesce(_ratio(F.col("others"), F.col("_rest")), F.lit(0.0))
    return typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "product_id", "rank", "word", "complaints", "others", excess.alias("excess"))


def product_complaint_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_complaint_words(_store(spark, tables_dir))


# --- archive -------------------------------------------------------------------------------

def archive_predictions_by_day_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the prediction store as a typed table partitioned by scoring day."""
    path = path or join_path(fresh_dir(spark, "archive"), "predictions_by_day")
    return prediction_store.archive_by_day(_store(spark, tables_dir), path)
