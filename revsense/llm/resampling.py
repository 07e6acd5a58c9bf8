"""Importance resampling of documents towards the texts of a target.

A document's features are its runs of one to three words, hashed into 10,000 buckets.  A bucket's gain says how much more
often it occurs in the target than in the documents, as a logarithm in thousandths.  A document's weight is the sum of its
gains, and with random noise of a Gumbel distribution added, the highest scores are a sample without replacement in
proportion to the weights.

The texts of a slice are joined with a separator, and one pass finds all their words.  Where each document begins
tells which runs of words would reach from one document into the next; these are left out before anything is counted.

Only a-z and A-Z differ in case here.  A null text and one without words have no features and weigh 0, and documents
of fewer than ``LEAST_WORDS`` words are never drawn.  Rows that repeat a document are scored each, so ties between them go
to any.  A null id counts as an empty one for the noise and comes first among equal scores.  Without documents or
without a target the result is still defined: all counts are then 0.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.words import large_binary
from revsense.llm.work import extended, stored, with_bound, with_small_batches
from revsense.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 3           # words of the longest feature
LEAST_WORDS = 20      # words from which a document can be drawn
PERCENT = 5           # of these documents that are drawn
SEED = 42
SLICE_BYTES = 1 << 20
SEPARATOR = b"\n"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


def _shift_tables(bits: int = 40) -> np.ndarray:
    """For each power of two, what so many zero bytes make of every byte of a checksum."""
    byte, lanes = _byte_table(), np.arange(256, dtype=np.uint32)
    first = np.stack([lanes << np.uint32(8 * k) for k in range(4)])
    tables = [byte[first & 0xFF] ^ (first >> np.uint32(8))]
    for _ in range(bits - 1):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 0xFF] ^ table[1][(sums >> 8) & 0xFF] ^ table[2][(sums >> 16) & 0xFF] ^ table[3][sums >> 24]


SHIFTS = _shift_tables()


def joined_checksums(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two parts in a row, from those of both and the second's length in bytes."""
    left = left.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        on = np.flatnonzero(length >> k & 1)
        left[on] = _through(SHIFTS[k], left[on])
    return left ^ right


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every feature of some texts, and the number of words in each text."""
    data = SEPARATOR.join(texts).lower()
    begins = np.cumsum([0, *[len(t) + len(SEPARATOR) for t in texts]])
    found = [(m.start(), m.end(), zlib.crc32(m.group())) for m in WORD.finditer(data)]
    starts, ends, own = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 3).T
    lengths, own = ends - starts, own.astype(np.uint32)
    text = np.searchsorted(begins, starts, "right") - 1
    spaced = joined_checksums(np.full(len(own), zlib.crc32(b" "), np.uint32), own, lengths)
    of, sums, run = [text], [own], own
    for k in range(1, min(LONGEST, len(own))):
        run = joined_checksums(run[:-1], spaced[k:], lengths[k:] + 1)
        within = text[k:] == text[:-k]
        of.append(text[k:][within])
        sums.append(run[within])
    return np.concatenate(of), np.concatenate(sums) % BUCKETS, np.bincount(text, minlength=len(texts))


def _slices(column: pa.Array) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``SLICE_BYTES`` together, or one longer text."""
    some, size = [], 0
    for text in large_binary(column):
        value = text.as_py()
        if some and size + len(value) > SLICE_BYTES:
            yield some
            some, size = [], 0
        some.append(value)
        size += len(value)
    if some:
        yield some


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in _slices(batch.column("text")):
            total += np.bincount(features(texts)[1], minlength=BUCKETS)
    full = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(total[full])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket: a fixed number of sums, whatever the table's size."""
    sums = (with_small_batches(texts).select("text").mapInArrow(_count_buckets, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums:
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down, from its counts in the documents and in the target."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise of a document in thousandths, rounded down; the same in every run."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scores(docs: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts, weights = [], [], []
            for texts in _slices(batch.column("__text")):
                of, buckets, n_words = features(texts)
                words.append(n_words)
                counts.append(np.bincount(of, minlength=len(texts)))
                # Sums of whole numbers this small are exact in doubles.
                weights.append(np.bincount(of, gain[buckets], len(texts)).astype(np.int64))
            weight = np.concatenate(weights) if weights else np.zeros(0, np.int64)
            score = weight + np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64)
            columns = [np.concatenate(x) if x else weight for x in (words, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (*columns, weight, score))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return with_small_batches(docs).select("doc_id", F.col("text").alias("__text")).mapInArrow(
        run, extended(docs.select("doc_id"), "n_words long, n_features long, weight long, score long"))


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """Add ``rank``, from 1, in a given order over the whole table.

    Rows are dealt out by ranges of that order and numbered within each; only the number of rows in
    each range is looked at together.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "resampling")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(ranges.groupBy("range").agg(F.count("*").alias("n"))
                    .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "resampling")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (ranges.withColumn("rank", within).join(with_bound(counts), "range")
            .withColumn("rank", F.col("rank") + F.col("before")).drop("range", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Scores of all documents, and the ``rank`` of those that are drawn, ``percent`` of all long enough ones."""
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(scores(docs, gain, seed), "resampling")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = percent * scored.where(long_enough).count() // 100
    placed = ranked(scored.where(long_enough), [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")])
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents that are most like the benchmark texts, with their scores and ranks."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
