"""Removal of word sequences that occur more than once, by De Bruijn compaction.

Every run of 35 words is an edge between its first and its last 34 words.  An edge
that starts at two or more places is repeated, and all words on repeated edges are
removed, everywhere.

Edges aren't compared one by one.  Consecutive edges of a text that share their
minimiser (the 11 words in them with the least hash) form a path, about a
thirteenth as many rows.  A minimiser that occurs once proves its path unique.  If
it always lies on the same words, the path doesn't branch and is repeated as a
whole.  Only where it branches, one path of each kind is taken apart into its
edges, and those are counted.  What is repeated comes back to the documents as
spans of word positions.

All comparisons are over the input, not over what is left.  A null text, and one
of fewer than 35 words, loses nothing; rows that repeat a document are copies
of each other and lose all they can.  An empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.minimisers import minimisers
from revsense.llm.words import STEP, mix, run_hashes, slices
from revsense.llm.work import Stored, extended, stored, whole_rows, with_bound, with_small_batches
from revsense.sources.tables import read_table

SPAN = 35        # words of an edge
MINIMISER = 11   # words of the part that edges share along a path
PATHS = "anchor long, path long, doc long, start int, edges int"


def _path_hashes(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of the words from each start on, of each length."""
    total = np.zeros(len(start), np.uint64)
    for k in range(int(length.max(initial=0))):
        on = length > k
        total[on] = total[on] * STEP + codes[start[on] + k]
    return mix(total ^ length.astype(np.uint64))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            codes = part.hashes()
            text, start, edges, at, hashes = minimisers(part, codes, SPAN, MINIMISER)
            doc = batch.column("doc").slice(part.begin, part.end - part.begin).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [hashes[at].view(np.int64), _path_hashes(codes, start, edges + SPAN - 1).view(np.int64),
                 doc[text], (start - part.first[text]).astype(np.int32), edges.astype(np.int32)],
                ["anchor", "path", "doc", "start", "edges"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single edges of given paths, from their texts."""
    for batch in batches:
        for part in slices(batch.column("text")):
            hashes = run_hashes(part.hashes(), SPAN)
            rows = batch.slice(part.begin, part.end - part.begin)
            paths = rows.column("paths")
            text = np.repeat(np.arange(len(rows)), paths.value_lengths().to_numpy())
            start, edges, copies = (paths.flatten().field(k).to_numpy() for k in range(3))
            shift = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
            position = np.repeat(start, edges) + shift
            text = np.repeat(text, edges)
            yield pa.RecordBatch.from_arrays(
                [hashes[part.first[text] + position].view(np.int64), rows.column("doc").to_numpy()[text],
                 position.astype(np.int32), np.repeat(copies, edges)], ["edge", "doc", "start", "copies"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Repeated edges of ``texts`` (``doc``, ``text``): ``doc`` and ``spans`` of first word and number of edges."""
    paths = Stored(with_small_batches(texts).mapInArrow(_paths, PATHS), "paths")
    # Sums are stored before they are joined: Spark can then split a key with very many rows.
    anchors = stored(paths.df.groupBy("anchor")
                     .agg(F.count("*").alias("n"), (F.min("path") != F.max("path")).alias("branches"))
                     .where("n > 1").select("anchor", "branches"), "paths")
    shared = stored(paths.df.join(with_bound(anchors), "anchor"), "paths")
    paths.drop()
    whole = shared.where("not branches").select("doc", "start", "edges")
    branching = shared.where("branches")
    kinds = stored(branching.groupBy("path").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "edges")).alias("one")), "paths")
    repeated = with_bound(kinds.where("copies > 1").select("path"))
    again = branching.join(repeated, "path").select("doc", "start", "edges")
    chosen = (kinds.groupBy("one.doc").agg(F.collect_list(F.struct("one.start", "one.edges", "copies")).alias("paths")))
    edges = stored(texts.dropDuplicates(["doc"]).join(chosen, "doc").select("doc", "text", "paths")
                   .mapInArrow(_edges, "edge long, doc long, start int, copies long"), "paths")
    counts = stored(edges.groupBy("edge").agg(F.sum("copies").alias("n")).where("n > 1").select("edge"), "paths")
    single = edges.where("copies = 1").join(with_bound(counts), "edge").select("doc", "start", F.lit(1).alias("edges"))
    return (whole.union(again).union(single).groupBy("doc")
            .agg(F.collect_list(F.struct("start", "edges")).alias("spans")))


def _removal(digest: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept_columns, text, found = batch.schema.names
            for part in slices(batch.column(text)):
                rows = batch.slice(part.begin, part.end - part.begin)
                spans = rows.column(found)
                lengths = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                base = np.repeat(part.first[:-1], lengths)
                start, edges = (spans.flatten().field(k).to_numpy() for k in range(2))
                change = np.zeros(len(part.starts) + 1, np.int64)
                np.add.at(change, base + start, 1)
                np.add.at(change, base + start + edges + SPAN - 1, -1)
                keep = np.cumsum(change)[:-1] == 0
                texts, removed = [], np.zeros(len(rows), np.int64)
                data = part.data.tobytes()
                for i in range(len(rows)):
                    a, b = part.first[i], part.first[i + 1]
                    own = np.flatnonzero(keep[a:b]) + a
                    removed[i] = b - a - len(own)
                    texts.append(b" ".join([data[s:e] for s, e in zip(part.starts[own].tolist(), part.ends[own].tolist())])
                                 if digest or removed[i] else None)
                out = (pa.array([hashlib.sha256(t).hexdigest() for t in texts]) if digest
                       else pa.array([None if t is None else t.decode() for t in texts], pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*rows.select(kept_columns).columns, pa.array(np.diff(part.first).astype(np.int64)), pa.array(removed), out],
                    [*kept_columns, "n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, keep: list[str], digest: bool = False) -> DataFrame:
    """Columns ``keep``, ``n_words``, ``n_removed`` and ``kept``, what is left of ``text``.

    ``kept`` joins the words left by single spaces and is null if none was removed;
    with ``digest`` it is the SHA-256 of the words left, always.
    """
    doc = F.xxhash64("doc_id", "text")
    spans = repeated_spans(docs.select(doc.alias("doc"), "text").where("text is not null"))
    rows = docs.select(*keep, F.col("text").alias("__text"), doc.alias("__doc"))
    return (rows.join(spans.toDF("__doc", "__spans"), "__doc", "left").select(*keep, "__text", "__spans")
            .mapInArrow(_removal(digest), extended(docs.select(*keep), "n_words long, n_removed long, kept string")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with what is left of their texts; those without a word left go."""
    left = remove_repeats(whole_rows(docs), ["document"]).where("n_removed < n_words or n_words = 0")
    text = F.coalesce("kept", "document.text")
    changed = {"text": text, "n_chars": F.when(F.col("kept").isNotNull(), F.length(text)).otherwise(F.col("document.n_chars"))}
    return left.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("document")[c].alias(c)
                         for c in docs.columns])


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses to repeated passages, and a digest of the words it keeps."""
    return (remove_repeats(read_table(spark, tables_dir, "documents"), ["doc_id"], digest=True)
            .withColumnRenamed("kept", "kept_sha256"))
