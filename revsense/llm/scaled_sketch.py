"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash of five consecutive words that lies below a quarter of
the range of hashes.  As the threshold is the same for all texts, the sketch of several
texts together is the union of theirs, and the share of one sketch found in
another estimates how much of a text another one holds, however different their
lengths.  A text of up to ``WHOLE`` different shingles keeps them all, and is thinned by the same threshold only to
be compared with a longer one.  A text of fewer than five words is one shingle.  Beside its hashes a sketch
has one of the whole text, so that equal texts, and no others, have equal fingerprints.  A null text counts as empty.

Everything here is a column expression or a join; texts move once per join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.work import stored, with_bound
from revsense.sources.tables import read_table

SHINGLE = 5
KEPT_FRACTION = 0.25
WHOLE = 128  # shingles up to which all are kept
WORD = r"[^\x20\x09-\x0D]+"
THRESHOLD = int((2 * KEPT_FRACTION - 1) * (1 << 63))  # hashes are signed 64-bit integers


def _thinned(hashes: Column) -> Column:
    return F.filter(hashes, lambda h: h < THRESHOLD)


def sketch(text: Column) -> Column:
    """Hash of the whole ``text``, whether all shingle hashes are kept (``full``), and the sorted ``hashes``."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))

    def kept(hashes: Column) -> Column:
        full = F.size(hashes) <= WHOLE
        return F.struct(F.xxhash64(text).alias("text"), full.alias("full"),
                        F.array_sort(F.when(full, hashes).otherwise(_thinned(hashes))).alias("hashes"))

    # The lambdas bind the words and hashes, so that they are made once and not once per use.
    return F.transform(F.transform(F.array(words), shingles), kept)[0]


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: the whole text's hash, then those of its shingles, least first, in hexadecimal."""
    hashes = F.concat(F.array(sketch["text"]), sketch["hashes"])
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def _on_one_scale(a: Column, b: Column) -> tuple[Column, Column]:
    """The hashes of two sketches, kept by the same threshold."""
    full = a["full"] & b["full"]
    return tuple(F.when(full | ~x["full"], x["hashes"]).otherwise(_thinned(x["hashes"])) for x in (a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts of two sketches."""
    x, y = _on_one_scale(a, b)
    common = F.size(F.array_intersect(x, y))
    return F.coalesce(F.try_divide(common, F.size(x) + F.size(y) - common), F.lit(0.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first sketch's text that is in the second's."""
    x, y = _on_one_scale(a, b)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(x, y)), F.size(x)), F.lit(0.0))


def merged(a: Column, b: Column) -> Column:
    """Hashes of two texts together, but for shingles over their border."""
    return F.array_sort(F.array_union(*_on_one_scale(a, b)))


def successors(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n_chars`` and ``next_key`` of each document in order of ``doc_id``.

    After the last document comes the first.  Ids are ordered in ranges, each in a
    task of its own; only the first document of each range is looked at together.
    Null ids come first, and equal ones follow each other by ``key``.
    """
    order = ["doc_id", "key"]
    ranges = stored(docs.select("doc_id", "key", F.length("text").cast("long").alias("n_chars"))
                    .dropDuplicates(["key"]).repartitionByRange(*order)
                    .withColumn("range", F.spark_partition_id()), "successors")
    heads = ranges.groupBy("range").agg(F.min(F.struct(*order)).alias("head"))
    all_ranges = Window.orderBy("range")
    follow = stored(heads.select("range", F.coalesce(
        F.lead("head.key").over(all_ranges),
        F.first("head.key").over(all_ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .alias("after")), "successors")
    within = Window.partitionBy("range").orderBy(*order)
    return (ranges.withColumn("next_key", F.lead("key").over(within)).join(with_bound(follow), "range")
            .select("key", "doc_id", "n_chars", F.coalesce("next_key", "after").alias("next_key")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are.

    In the edited text the last quarter of the characters gives way to as many from
    the start of the next document.  Repeated rows are one document in this order and come
    out as often as they went in.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", text).alias("key"), text.alias("text"), "doc_id")
    order = stored(successors(texts), "successors")
    texts = texts.select("key", "text")
    once = texts if order.count() == texts.count() else texts.dropDuplicates(["key"])
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    following = once.join(order.withColumnRenamed("key", "of"), F.col("key") == F.col("next_key")).select(
        "of", "doc_id", "n_chars", F.expr("left(text, cast(floor(n_chars / 4) as int))").alias("start"),
        sketch(F.col("text")).alias("next_sketch"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), "start")
    return (texts.join(following, F.col("key") == F.col("of"))
            .select("doc_id", "n_chars", "next_sketch", "text", edited.alias("edited"))
            .select("doc_id", "n_chars", "next_sketch", F.sha2("edited", 256).alias("edited_sha256"),
                    sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("new"))
            .select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                    fingerprint(F.col("new")).alias("edited_fingerprint"),
                    resemblance(F.col("own"), F.col("new")).alias("near_edited"),
                    resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
                    containment(F.col("own"), F.col("new")).alias("held_by_edited")))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and with the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
