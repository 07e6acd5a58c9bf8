"""Repeated passages by sparse suffix arrays.

Of all suffixes of the texts only those are kept that start at minimisers, so that
every passage of 50 words or more holds one at the same place wherever it occurs.
Suffixes whose first words occur once can't repeat and go.  Of the others, those with
the same words around them stand for each other.  The rest is sorted by its words, each
suffix is compared with its two neighbours, and what they share is extended to the
right and to the left of where they start.  Shared runs of 50 words or more are repeated.

A null text and one of fewer than 50 words have no repeated passage.  Rows that
repeat a document are copies of each other.  Ties in the order don't matter, as equal
suffixes share all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.minimisers import minimisers
from revsense.llm.words import run_hashes, slices
from revsense.llm.work import stored, with_bound, with_small_batches
from revsense.sources.tables import read_table

LEAST = 50        # words of a repeated passage
MINIMISER = 10    # words by which suffixes are selected
BEFORE, AFTER = LEAST - MINIMISER, LEAST  # words around a suffix's start that are compared


def _around(part, codes: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Codes of the words around each position, 0 outside its text, from AFTER words on to BEFORE words back."""
    steps = np.concatenate([np.arange(AFTER), -1 - np.arange(BEFORE)])
    place = at[:, None] + steps
    inside = (place >= part.first[text][:, None]) & (place < part.first[text + 1][:, None])
    return np.where(inside, codes[np.clip(place, 0, max(len(codes) - 1, 0))] if len(codes) else 0, 0)


def _selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes at the minimisers of all texts: hashes of their first words and of all words around."""
    for batch in batches:
        for part in slices(batch.column("text")):
            codes = part.hashes()
            text, _, _, at, hashes = minimisers(part, codes, LEAST, MINIMISER)
            new = np.ones(len(at), bool)
            new[1:] = at[1:] != at[:-1]
            text, at = text[new], at[new]
            doc = batch.column("doc").slice(part.begin, part.end - part.begin).to_numpy()
            context = np.concatenate([
                run_hashes(_around(part, codes, text[k:k + 4096], at[k:k + 4096]).ravel(), BEFORE + AFTER)[::BEFORE + AFTER]
                for k in range(0, len(at), 4096)]) if len(at) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [hashes[at].view(np.int64), context.view(np.int64), doc[text], (at - part.first[text]).astype(np.int32)],
                ["head", "context", "doc", "at"])


def _suffix_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after and before the start of given suffixes, as 32-bit codes that sort as bytes."""
    for batch in batches:
        for part in slices(batch.column("text")):
            codes = np.maximum(part.hashes() >> np.uint64(32), np.uint64(1))
            rows = batch.slice(part.begin, part.end - part.begin)
            of = np.repeat(np.arange(len(rows)), rows.column("at").value_lengths().to_numpy())
            at = rows.column("at").flatten().to_numpy()
            for k in range(0, len(at), 8192):
                text, start = of[k:k + 8192], at[k:k + 8192]
                words = _around(part, codes, text, start + part.first[text]).astype(">u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w.tobytes() for w in words]), pa.array(rows.column("doc").to_numpy()[text]), pa.array(start)],
                    ["words", "doc", "at"])


SUFFIX = "words binary, doc long, at int"
MATCH = f"{SUFFIX}, before int, after int, border boolean"


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that each suffix shares with its neighbours in the order, and the first and last suffix."""
    held = None
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        words = np.frombuffer(b"".join(batch.column("words").to_pylist()), ">u4").reshape(len(batch), -1)
        differ = (words[1:] != words[:-1]) | (words[1:] == 0)
        stop = np.ones((len(differ), 1), bool)
        after = np.concatenate([differ[:, :AFTER], stop], axis=1).argmax(axis=1)
        before = np.concatenate([differ[:, AFTER:], stop], axis=1).argmax(axis=1)
        long = np.flatnonzero(after + before >= LEAST)
        rows = np.concatenate([long, long + 1, [0] if first else []]).astype(np.int64)
        size = [np.concatenate([x[long], x[long], [0] if first else []]).astype(np.int32) for x in (before, after)]
        border = np.zeros(len(rows), bool)
        border[len(rows) - first:] = first
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *map(pa.array, size), pa.array(border)],
                                         ["words", "doc", "at", "before", "after", "border"])
        held, first = batch.slice(len(batch) - 1), False
    if held is not None:
        yield pa.RecordBatch.from_arrays(
            [*held.columns, pa.array([0], pa.int32()), pa.array([0], pa.int32()), pa.array([True])],
            ["words", "doc", "at", "before", "after", "border"])


def shared_runs(texts: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of runs of words in ``texts`` (``doc``, ``text``) that occur elsewhere too."""
    suffixes = stored(with_small_batches(texts).mapInArrow(_selected, "head long, context long, doc long, at int"), "suffixes")
    heads = stored(suffixes.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head"), "suffixes")
    some = stored(suffixes.join(with_bound(heads), "head"), "suffixes")
    kinds = stored(some.groupBy("context").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at")).alias("one")), "suffixes")
    # Equal surroundings are shared as far as they are looked at; the text's ends are applied later.
    equal = some.join(with_bound(kinds.where("copies > 1").select("context")), "context").select(
        "doc", (F.col("at") - BEFORE).alias("start"), (F.col("at") + AFTER).alias("end"))
    chosen = kinds.groupBy("one.doc").agg(F.sort_array(F.collect_list("one.at")).alias("at"))
    words = (texts.dropDuplicates(["doc"]).join(chosen, "doc").select("text", "doc", "at")
             .mapInArrow(_suffix_words, SUFFIX))
    order = ["words", "doc", "at"]
    found = stored(words.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_matches, MATCH), "suffixes")
    # Neighbours in different tasks meet once more: two suffixes from each task.
    borders = found.where("border").select(*order).coalesce(1).sortWithinPartitions(*order).mapInArrow(_matches, MATCH)
    return equal.union(found.union(borders).where("before + after > 0").select(
        "doc", F.col("at") - F.col("before"), F.col("at") + F.col("after")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first_word`` and ``n_words`` of every repeated passage; overlapping ones are one."""
    key = F.xxhash64("doc_id", "text")
    runs = shared_runs(docs.select(key.alias("doc"), "text").where("text is not null"))
    count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    ids = docs.select(key.alias("doc"), "doc_id", count.alias("words"))
    order = Window.partitionBy("doc").orderBy("start", "end")
    upto = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (runs.distinct().withColumn("new", F.coalesce((F.col("start") > upto).cast("int"), F.lit(1)))
              .withColumn("passage", F.sum("new").over(order))
              .groupBy("doc", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    start, end = F.greatest("start", F.lit(0)), F.least("end", "words")
    return (ids.join(merged, "doc").select("doc_id", start.alias("first_word"), (end - start).alias("n_words"))
            .where(F.col("n_words") >= LEAST))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once, in all documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
