"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight, but never more than
``MOST_COPIES`` times its own words; what it can't use goes to the others.  Within
a source a document is expected in the mix a number of times: the whole part of
that number is certain, and the rest is its inclusion probability in a sample of
fixed size in words.  The sample takes documents in the order of their random
odds divided by their inclusion odds, up to the words still missing.

Documents are drawn by a hash of id and text, so reruns agree whatever the order
or partitioning of the rows, and repeated rows are taken or left together.  A null
text has no words and adds none; a null source is a source of its own, the last
one.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.work import stored, whole_rows, with_bound
from revsense.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)   # of the sources in code-point order, repeating
STEPS = 4096          # divisions of the sampling order in which its end is searched
SETTLED = 1e-9
SOURCE = "__source"   # the source as a key that is never null


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from its key and its ``source_size``.

    Sources that are not full get words in proportion to their weights.  That
    proportion is the largest that follows from taking any number of the first
    sources to fill up as full.
    """
    order = Window.orderBy(F.col(SOURCE) == "", SOURCE)
    fill = Window.orderBy(F.col("most") / F.col("weight"), SOURCE)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    everyone = Window.partitionBy()
    return (sizes
            .withColumn("weight", weights[(F.row_number().over(order) - 1) % len(WEIGHTS)])
            .withColumn("most", F.col("source_size") * float(MOST_COPIES))
            .withColumn("all_words", F.sum("source_size").over(everyone))
            .withColumn("rest_weight", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("level", F.max((F.col("all_words") - F.col("full")) / F.col("rest_weight")).over(everyone))
            .select(SOURCE, "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def preference(size: Column) -> Column:
    """How much a document is preferred within its source: longer ones somewhat more."""
    return F.log(size + 2.0)


def _copies_expected(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Sources with ``rate``: a document is expected rate x preference times, ``MOST_COPIES`` at most."""
    rates = sources.withColumn("rate", F.lit(0.0))
    while True:
        full = F.col("rate") * F.col("preference") >= MOST_COPIES
        free = F.sum(F.when(~full, F.col("size") * F.col("preference")).otherwise(0.0))
        spare = F.first("target") - F.sum(F.when(full, F.col("size") * float(MOST_COPIES)).otherwise(0.0))
        new = stored(docs.join(with_bound(rates), SOURCE).groupBy(SOURCE).agg(
            F.first("source_size").alias("source_size"), F.first("target").alias("target"),
            F.first("rate").alias("before"),
            F.when(free > 0, spare / free).otherwise(F.first("rate")).alias("rate")), "mixing")
        rates = new.drop("before")
        if new.where(F.col("rate") > F.col("before") * (1 + SETTLED)).isEmpty():
            return rates


def _slim(docs: DataFrame, *keep: str) -> DataFrame:
    """What a draw needs to know of each document, beside the columns ``keep``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(*keep, F.xxhash64("doc_id", "text", "source").alias("draw"), size.alias("size"),
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(SOURCE))


def _ranked(slim: DataFrame, rates: DataFrame) -> DataFrame:
    """Documents with ``certain`` copies and their ``rank`` for one more, from 0 to 1."""
    expected = F.least(F.col("rate") * preference(F.col("size")), F.lit(float(MOST_COPIES)))
    chance = F.least(F.greatest(F.col("expected") - F.col("certain"), F.lit(1e-12)), F.lit(1 - 1e-12))
    random = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = random / (1 - random) * (1 - chance) / chance
    return (slim.join(with_bound(rates), SOURCE)
            .withColumn("expected", expected).withColumn("certain", F.floor("expected"))
            # A document that has all its copies already isn't drawn.
            .withColumn("rank", F.when(F.col("certain") < MOST_COPIES, odds / (1 + odds))))


def mix(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep``, ``size`` in words, ``source_size``, ``target`` of the source and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``.
    """
    slim = stored(_slim(docs, "doc_id"), "mixing")
    sizes = slim.groupBy(SOURCE).agg(F.sum("size").alias("source_size"))
    rates = _copies_expected(slim.withColumn("preference", preference(F.col("size"))),
                             stored(source_targets(sizes), "mixing"))
    ends = stored(_sample_ends(_ranked(slim, rates)), "mixing")
    extra = F.coalesce((F.col("rank") <= F.col("end")) | (F.col("rank") == F.col("last")), F.lit(False))
    rows = slim if keep == ("doc_id",) else _slim(docs, *keep)
    return (_ranked(rows, rates).join(with_bound(ends), SOURCE, "left")
            .select(*keep, "size", "source_size", "target", (F.col("certain") + extra.cast("long")).alias("copies")))


def _sample_ends(ranked: DataFrame) -> DataFrame:
    """Where each source's sample ends: rank ``end``, and the rank of one ``last`` document.

    The end is searched in word counts per step of the order first and then only
    among the documents of one step.  The last document is the one beyond the end
    whose size comes closest to the words still missing.
    """
    step = F.floor(F.col("rank") * STEPS)
    missing = ranked.groupBy(SOURCE).agg(
        (F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("missing"))
    steps = ranked.where("rank is not null").groupBy(SOURCE, step.alias("step")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy(SOURCE).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    cut = (steps.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
           .join(missing, SOURCE)
           .where("before <= missing").groupBy(SOURCE)
           .agg(F.max(F.struct("step", "before", "missing")).alias("cut")).select(SOURCE, "cut.*"))
    cut = stored(cut, "mixing")
    upto = Window.partitionBy(SOURCE).orderBy("rank")
    within = (ranked.join(with_bound(cut), SOURCE).where(step == F.col("step"))
              .withColumn("upto", F.col("before") + F.sum("size").over(upto))
              .groupBy(SOURCE).agg(
                  F.first("step").alias("step"), F.first("missing").alias("missing"), F.first("before").alias("before"),
                  F.max(F.when(F.col("upto") <= F.col("missing"), F.struct("rank", "upto"))).alias("in")))
    ends = stored(within.select(
        SOURCE, F.coalesce("in.rank", F.col("step") / float(STEPS)).alias("end"),
        (F.col("missing") - F.coalesce("in.upto", "before")).alias("gap")), "mixing")
    off = F.abs(F.col("size") - F.col("gap"))
    last = (ranked.join(with_bound(ends), SOURCE).where((F.col("rank") > F.col("end")) & (off < F.col("gap")))
            .groupBy(SOURCE).agg(F.min(F.struct(off.alias("off"), "rank")).alias("last")))
    return ends.join(last, SOURCE, "left").select(SOURCE, "end", F.col("last.rank").alias("last"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return mix(read_table(spark, tables_dir, "documents"), "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents themselves, each as often as the mix takes it."""
    return (mix(whole_rows(docs), "document").where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))
