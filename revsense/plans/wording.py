"""Words of the reviews: likely misspellings, phrases that single words miss, and drift away from the training texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.operators.cleaning import clean_corpus
from revsense.operators.features import term_frequencies
from revsense.operators.validation import kept_rows
from revsense.operators.vocabulary import MODEL_LIST, Vocabulary, stop_words, vocabulary_from_tables
from revsense.plans.messages import decode_records
from revsense.sources import tables

LEAST_LETTERS = 4      # of a word that can be misspelt
TIMES_AS_FREQUENT = 20 # a correction, compared with the misspelt word
LEAST_SCORE = 10.83    # log-likelihood ratio that chance exceeds once in 1,000


def misspelt_words(reviews: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Rare words one letter away from a frequent one, with the most frequent such word.

    Words one edit apart are equal once the right letter, or none, is taken out of each.  So each word is joined on all
    its forms with at most one letter less, and only what meets there is compared in full.
    """
    words = clean_corpus(reviews.select("text"), vocab).select(F.explode(F.split("clean_text", " ")).alias("word"))
    counts = words.where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    shorter = F.expr("transform(sequence(1, length(word)), i -> concat(left(word, i - 1), substring(word, i + 1)))")
    forms = F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("form")
    rare = counts.where(F.length("word") >= LEAST_LETTERS).select("word", "n", forms)
    frequent = counts.where(F.col("n") >= TIMES_AS_FREQUENT).select("word", "n", forms).toDF("correction", "times", "form")
    near = rare.join(frequent, "form").where(
        (F.col("times") >= TIMES_AS_FREQUENT * F.col("n")) & (F.levenshtein("word", "correction") == 1))
    best = F.min(F.struct((-F.col("times")).alias("order"), "correction")).alias("best")
    return near.groupBy("word", F.col("n").alias("occurrences")).agg(best).select(
        "word", "occurrences", F.col("best.correction").alias("correction"),
        (-F.col("best.order")).alias("correction_occurrences"))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(F.lit(0.0))


def characteristic_phrases(labeled: DataFrame) -> DataFrame:
    """Pairs of neighbouring words that are far more frequent than chance, by their log-likelihood ratio.

    Pairs are counted first, and their words from these counts.  Pairs that occur once only count towards these sums;
    they are gone before any word meets its pairs again.
    """
    words = labeled.select(F.filter(F.split(F.coalesce("clean_text", F.lit("")), " "), lambda w: w != "").alias("words"))
    pairs = words.where(F.size("words") > 1).select(F.explode(F.arrays_zip(
        F.expr("slice(words, 1, size(words) - 1)").alias("first_word"),
        F.expr("slice(words, 2, size(words) - 1)").alias("second_word"))).alias("pair")).select("pair.*")
    counts = pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("occurrences"))
    firsts = counts.groupBy("first_word").agg(F.sum("occurrences").alias("first"))
    seconds = counts.groupBy("second_word").agg(F.sum("occurrences").alias("second"))
    total = firsts.agg(F.sum("first").alias("all"))  # one row
    rows = (counts.where("occurrences >= 2").join(firsts, "first_word").join(seconds, "second_word")
            .crossJoin(F.broadcast(total)))
    a, first, second, n = (F.col(c).cast("double") for c in ("occurrences", "first", "second", "all"))
    score = 2 * (_surprise(a, first * second / n) + _surprise(first - a, first * (n - second) / n)
                 + _surprise(second - a, (n - first) * second / n)
                 + _surprise(n - first - second + a, (n - first) * (n - second) / n))
    together = F.col("occurrences").cast("decimal(19,0)") * F.col("all") > F.col("first").cast("decimal(19,0)") * F.col("second")
    return rows.where(together).select("first_word", "second_word", "occurrences", score.alias("score")).where(
        F.col("score") >= LEAST_SCORE)


# --- jobs over the tables ------------------------------------------------------------------------

def misspelt_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspelt_words(tables.food_reviews(spark, tables_dir), vocabulary_from_tables(spark, tables_dir))


def characteristic_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return characteristic_phrases(tables.labeled_splits(spark, tables_dir))


# --- drift of incoming words -------------------------------------------------------------------

def model_words(rows: DataFrame, model_stop_words, *keep: str) -> DataFrame:
    """Each occurrence of a word that the model sees in ``clean_text``, and a null word as the end of each text.

    A null text has no words, only an end.
    """
    texts = rows.select(*keep, F.coalesce("clean_text", F.lit("")).alias("clean_text"))
    tokens = term_frequencies(texts, model_stop_words)
    words = F.array_append("filtered", F.lit(None).cast("string"))
    return tokens.select(*keep, F.explode(words).alias("word")).where("word is null or word != ''")


def weekly_text_drift(labeled: DataFrame, records: DataFrame, model_stop_words) -> DataFrame:
    """Per week (from Monday, UTC), how far the words of usable messages are from the training texts.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 for equal shares of all words, 1 if none is shared.
    A training word that a week lacks adds half its share, so only the week's own words are joined, and the rest follows from
    what they leave of the training shares.  Words are counted before they are shuffled.

    Messages are counted by the ends of their texts, beside the words, so that one pass decodes each payload once.  For the same
    reason unusable messages are counted as 0 and not filtered: Spark would move the filter below the decoding and repeat that in it.
    """
    train = kept_rows(labeled.where("split = 'train'"))
    known = (model_words(train, model_stop_words).where("word is not null")
             .groupBy("word").agg(F.count("*").alias("trained")))
    # Null if nothing was trained on, as is then the divergence.
    trained = known.agg(F.sum("trained").alias("all_trained"))

    day = F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / 86_400_000_000).cast("int"))
    monday = F.date_sub(F.next_day(day, "Mon"), 7)
    decoded = decode_records(records.where(F.col("sent_at").isNotNull()), ["sent_at"])
    incoming = decoded.select(monday.alias("week"), "accepted", "clean_text")
    counts = model_words(incoming, model_stop_words, "week", "accepted").groupBy("week", "word").agg(
        F.count_if("accepted").alias("n"))
    is_word = F.col("word").isNotNull()
    totals = counts.groupBy("week").agg(F.sum(F.when(is_word, F.col("n")).otherwise(0)).alias("words"),
                                        F.sum(F.when(is_word, 0).otherwise(F.col("n"))).alias("messages")).where("messages > 0")

    # An end has no share, and sums pass over it.
    shares = (counts.join(known, "word", "left").join(F.broadcast(totals), "week")  # a row for each week
              .withColumn("all_trained", trained.scalar())
              .withColumn("p", F.coalesce("trained", F.lit(0)) / F.col("all_trained"))
              .withColumn("q", F.when(is_word, F.col("n") / F.col("words"))))
    middle = (F.col("p") + F.col("q")) / 2
    gained = F.col("q") * F.log2(F.col("q") / middle) + F.when(F.col("p") > 0, F.col("p") * F.log2(F.col("p") / middle)).otherwise(0)
    divergence = (F.sum(gained) + 1 - F.sum("p")) / 2
    return shares.groupBy("week").agg(
        F.first("messages").alias("messages"), F.first("words").alias("words"),
        F.sum(F.when(is_word & F.col("trained").isNull(), F.col("n")).otherwise(0)).alias("unseen_words"),
        F.when(F.first("all_trained").isNotNull() & F.sum(gained).isNotNull(),
               F.least(F.greatest(divergence, F.lit(0.0)), F.lit(1.0))).alias("divergence"))


def weekly_text_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_text_drift(tables.labeled_splits(spark, tables_dir), tables.review_messages(spark, tables_dir),
                             stop_words(tables.word_lists(spark, tables_dir), MODEL_LIST))
