"""Near-duplicate documents by ProbMinHash.

Two texts are near duplicates if the probability Jaccard similarity of their
five-word shingles is 0.8 or more.  By default every distinct shingle weighs the
same, which makes it the plain Jaccard similarity; shingles can also weigh as
often as they occur.

Each shingle arrives again and again at times of a Poisson process whose rate is
its weight, every time in a random one of a text's registers, and a register
keeps the shingle that came first.  Arrivals are drawn up to the time by which
all registers are filled, not beyond.  The share of equal registers estimates
the similarity.  Texts that agree in all registers of a band meet in a bucket,
where each is compared with the bucket's most connected text, and what the
comparison of whole texts confirms is a link.  Documents connected by links form
a class.  Where texts of different classes still meet in a bucket, they are compared if
they share a shingle that is rare enough: two texts that are alike share so many that not
all of these can be among their most frequent.  What is found then links whole classes.

Equal texts are one text throughout, however many copies there are.  A text of
fewer than five words is one shingle.  A null text and one without words are like
nothing else: each such document is a class of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.components import components
from revsense.llm.words import STEP, TextSlice, mix, run_hashes, slices
from revsense.llm.work import Stored, stored, whole_rows, with_bound, with_small_batches
from revsense.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5       # a pair at the threshold misses all bands once in 14,000 times
MOST_COUNTED = (1 << 31) - 1  # a counter stops here; the order beyond it changes no result
SLOTS = 1 << 20           # counters that shingles share, by hash, to be put in order of frequency
DRAWS = 1 << 12           # arrivals that are drawn at once at least


def shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle of a slice, in order."""
    codes = part.hashes()
    counts = np.diff(part.first)
    starts, hashes = part.windows(codes, SHINGLE)
    of = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [run_hashes(codes[part.first[i]:part.first[i + 1]], int(counts[i]))[0] for i in short]
    of, hashes = np.concatenate([of, short]), np.concatenate([hashes[starts], np.array(whole, np.uint64)])
    order = np.argsort(of, kind="stable") if len(short) else slice(None)
    return of[order], hashes[order]


def registers(of: np.ndarray, items: np.ndarray, weights: np.ndarray | None, texts: int, size: int) -> np.ndarray:
    """The item that comes first in each of ``size`` registers of each text; 0 without items.

    ``weights`` of None lets all items weigh 1, and repeated items count once.
    """
    first = np.full(texts * size, np.inf)
    kept = np.zeros(texts * size, np.uint64)
    total = np.bincount(of, weights, texts)
    horizon = size * (np.log(size) + 4) / np.maximum(total, 1e-300)
    waiting = np.flatnonzero(total[of] > 0)
    time = np.zeros(len(of))
    count = np.zeros(len(of), np.uint64)
    while len(waiting):
        now = waiting
        while len(now):
            # The next arrivals of every item that may still come within its text's horizon; few items get several at once.
            ahead = np.arange(1, max(1, DRAWS // len(now)) + 1, dtype=np.uint64)
            steps = (count[now, None] + ahead) * STEP
            draw = mix(items[now, None] + steps)
            gaps = -np.log1p(-(draw >> np.uint64(11)).astype(np.float64) / (1 << 53))
            gaps /= 1 if weights is None else weights[now, None]
            gaps[:, 0] += time[now]
            times = np.cumsum(gaps, axis=1)
            within = times <= horizon[of[now], None]
            row, column = np.nonzero(within)
            came, at = now[row], times[row, column]
            place = of[came] * size + (mix(items[came] ^ steps[row, column]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(first, place, at)
            won = first[place] == at
            kept[place[won]] = items[came[won]]
            count[now] += np.uint64(len(ahead))
            time[now] = times[:, -1]
            now = now[within[:, -1]]
        # Where a register is still empty the same goes on for twice as long.
        open_ = np.isinf(first.reshape(texts, size)).any(axis=1) & (total > 0)
        horizon[open_] *= 2
        waiting = waiting[open_[of[waiting]]]
        if len(waiting):
            again = np.repeat(open_, size)
            first[again], kept[again] = np.inf, 0
            time[waiting], count[waiting] = 0, 0
    return kept.reshape(texts, size)


def _sketch(by_count: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                n = part.end - part.begin
                of, items = shingles(part)
                weights = None
                if by_count:
                    of, items, weights = counted(of, items)
                kept = registers(of, items, weights, n, BANDS * ROWS)
                band = np.arange(BANDS, dtype=np.uint64) * STEP
                keys = band + kept.reshape(n, BANDS, ROWS)[:, :, 0]
                for k in range(1, ROWS):
                    keys = mix(keys) + kept.reshape(n, BANDS, ROWS)[:, :, k]
                some = np.diff(part.first) > 0
                bounds = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(mix(keys)[some].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(part.begin, n), bands], ["node", "bands"])
    return run


def counted(of: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct items of each text and how often they occur."""
    order = np.lexsort((items, of))
    of, items = of[order], items[order]
    new = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (items[1:] != items[:-1])])) if len(of) else order
    return of[new], items[new], np.diff(np.append(new, len(of))).astype(np.float64)


def similarity(a: np.ndarray, b: np.ndarray, by_count: bool = False) -> float:
    """Exact probability Jaccard similarity of two texts' shingles."""
    x, m = np.unique(a, return_counts=True)
    y, n = np.unique(b, return_counts=True)
    both, at, bt = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not by_count:
        return len(both) / max(1, len(x) + len(y) - len(both))
    p, q = np.concatenate([m, np.zeros(len(y) - len(both))]), np.zeros(len(x) + len(y) - len(both))
    q[at], q[len(x):] = n[bt], np.delete(n, bt)
    return float(sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in at))


def _confirm(by_count: bool, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, bool)
            at = 0
            while at < batch.num_rows:
                left = next(slices(batch.column("text").slice(at)))
                n = left.end
                right = list(slices(batch.column("other_text").slice(at, n), 1 << 62))[0]
                (of, items), (other_of, others) = shingles(left), shingles(right)
                a, b = np.searchsorted(of, np.arange(n + 1)), np.searchsorted(other_of, np.arange(n + 1))
                near[at:at + n] = [similarity(items[a[i]:a[i + 1]], others[b[i]:b[i + 1]], by_count) >= least for i in range(n)]
                at += n
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def with_both_texts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (``node``, ``other``, ``root``, ``other_root``) as classes ``a`` and ``b`` with ``text`` and ``other_text``.

    Both joins read the texts under the same column names, so that Spark shuffles them once for both.
    """
    texts = nodes.select("node", "text")
    both = (pairs.alias("pairs").join(texts.alias("x"), F.col("pairs.node") == F.col("x.node"))
            .join(texts.alias("y"), F.col("pairs.other") == F.col("y.node")))
    return both.select(F.col("root").alias("a"), F.col("other_root").alias("b"), "x.text", F.col("y.text").alias("other_text"))


def links(pairs: DataFrame, nodes: DataFrame, by_count: bool, least: float) -> DataFrame:
    """Classes ``a`` and ``b`` of the pairs (``node``, ``other``, ``root``, ``other_root``) whose texts are alike."""
    return stored(with_both_texts(pairs.distinct(), nodes)
                  .mapInArrow(_confirm(by_count, least), "a binary, b binary").distinct(), "near-duplicates")


def text_key(text: Column) -> Column:
    """Key of a whole text; equal texts share it."""
    return F.unhex(F.md5(text.cast("binary")))


def pairs_with_heads(placed: DataFrame) -> DataFrame:
    """Pairs of the most connected text of each bucket with all others in it; each text is its own class."""
    heads = stored(placed.groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("head"))
                   .select("bucket", F.col("head.node").alias("other")), "near-duplicates")
    pairs = placed.join(with_bound(heads), "bucket").where("node != other").select(
        F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other"))
    return pairs.select("node", "other", F.col("node").alias("root"), F.col("other").alias("other_root"))


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            _, items, _ = counted(*shingles(part))
            slots, n = np.unique(items % np.uint64(SLOTS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(n)], ["slot", "n"])


def leading(of: np.ndarray, items: np.ndarray, weights: np.ndarray, frequency: np.ndarray, by_count: bool,
            least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each text's rarest items, as many as one that is ``least`` alike can lack all but the last of.

    Beside it, how much of the text is left from that item on, and the text's size.  By count, what is left is a
    share of the text and sizes are 0.
    """
    order = np.lexsort((items, frequency[(items % np.uint64(SLOTS)).astype(np.int64)], of))
    of = of[order]
    weights = weights[order] if by_count else np.ones(len(of))
    total = np.bincount(of, weights)[of] if len(of) else weights
    before = np.cumsum(weights) - weights
    heads = np.searchsorted(of, of)
    left = total - (before - before[heads])
    kept = left >= least * total - 1e-6
    return order[kept], (left / total if by_count else left)[kept], (np.zeros(len(of)) if by_count else total)[kept]


def _leading(by_count: bool, least: float, frequency: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                of, items, weights = counted(*shingles(part))
                at, left, size = leading(of, items, weights, frequency.value, by_count, least)
                rows = batch.slice(part.begin, part.end - part.begin).select(["node", "root"]).take(pa.array(of[at]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(items[at].view(np.int64)), pa.array(left), pa.array(size)],
                    ["node", "root", "item", "left", "size"])
    return run


def pairs_by_rare_shingles(texts: DataFrame, by_count: bool, least: float) -> DataFrame:
    """Pairs of different classes among ``texts`` (``node``, ``root``, ``text``), with all that are ``least`` alike.

    All texts have their shingles in one order, rare ones first.  From the first shingle that two texts share, each
    has at least as many left as they share, so pairs with fewer left there are not alike.
    """
    spark = texts.sparkSession
    counts = (with_small_batches(texts.select("text")).mapInArrow(_slot_counts, "slot int, n long")
              .groupBy("slot").agg(F.least(F.sum("n"), F.lit(MOST_COUNTED)).cast("int").alias("n")).toArrow())
    frequency = np.zeros(SLOTS, np.int32)
    frequency[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    rare = stored(texts.select("node", "root", "text").mapInArrow(
        _leading(by_count, least, spark.sparkContext.broadcast(frequency)),
        "node binary, root binary, item long, left double, size double"), "near-duplicates")
    # What lies in one class only has no one to meet.
    mixed = stored(rare.groupBy("item").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low < high").select("item"), "near-duplicates")
    rare = stored(rare.join(with_bound(mixed), "item"), "near-duplicates")
    shared = least if by_count else least / (1 + least) * (F.col("x.size") + F.col("y.size"))
    return (rare.alias("x").join(rare.alias("y"), (F.col("x.item") == F.col("y.item")) & (F.col("x.node") < F.col("y.node"))
                                 & (F.col("x.root") != F.col("y.root"))
                                 & (F.least("x.left", "y.left") >= shared - F.lit(1e-6)))
            .select("x.node", F.col("y.node").alias("other"), "x.root", F.col("y.root").alias("other_root")))


def with_degree(texts: DataFrame, degree: DataFrame) -> DataFrame:
    """One row of each text that has a degree; copies are reduced within each task before any text moves."""
    return texts.dropDuplicates(["node"]).join(degree, "node")


def near_duplicate_classes(docs: DataFrame, by_count: bool = False, least: float = SIMILARITY) -> DataFrame:
    """``node`` (key of a text) and ``root`` (key of its class) of all texts that may have a near duplicate."""
    texts = docs.select(text_key(F.col("text")).alias("node"), "text").where("node is not null")
    sketches = Stored(with_small_batches(texts).mapInArrow(_sketch(by_count), "node binary, bands array<long>"), "near-duplicates")
    members = Stored(sketches.df.dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket")), "near-duplicates")
    # Sums are stored before they are joined: Spark can then split a key with very many rows.
    sizes = stored(members.df.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "near-duplicates")
    shared = stored(members.df.join(with_bound(sizes), "bucket"), "near-duplicates")
    sketches.drop()
    members.drop()
    # A text that meets many others is the best one to compare them with.
    degree = shared.groupBy("node").agg(F.sum("size").alias("degree"))
    nodes = stored(with_degree(texts, degree), "near-duplicates")
    keys = nodes.select("node", "degree")
    found = components(links(pairs_with_heads(shared.join(keys, "node")), nodes, by_count, least))
    roots = stored(keys.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "near-duplicates")

    placed = stored(shared.select("bucket", "node").join(roots, "node"), "near-duplicates")
    mixed = stored(placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low < high").select("bucket"), "near-duplicates")
    apart = stored(placed.join(with_bound(mixed), "bucket").select("node", "root").distinct(), "near-duplicates")
    pairs = pairs_by_rare_shingles(nodes.select("node", "text").join(apart, "node"), by_count, least)
    joined = stored(components(links(pairs, nodes, by_count, least)).toDF("root", "joined"), "near-duplicates")
    return roots.join(with_bound(joined), "root", "left").select("node", F.coalesce("joined", "root").alias("root"))


def document_classes(docs: DataFrame, by_count: bool = False, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``node`` (key of the text) and ``root`` (key of its class) of every document."""
    roots = near_duplicate_classes(docs, by_count, least)
    alone = F.md5(F.concat(F.lit("#"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"))
    keys = docs.select("doc_id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), text_key(F.col("text")))
                       .otherwise(F.unhex(alone)).alias("node"))
    return stored(keys.join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root")),
                  "near-duplicates")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the least id of each class, null first, and all documents without words."""
    placed = document_classes(docs)
    first = stored(placed.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("one")), "near-duplicates")
    gone = placed.join(with_bound(first), "root").where(~F.struct("doc_id", "node").eqNullSafe(F.col("one")))
    gone = stored(gone.select("doc_id", "node").distinct(), "near-duplicates")
    rows = whole_rows(docs).withColumn("key", text_key(F.col("text")))
    same = (F.col("key") == F.col("gone.node")) & F.col("rows.doc_id").eqNullSafe(F.col("gone.doc_id"))
    left = rows.alias("rows").join(with_bound(gone).alias("gone"), same, "left_anti")
    repeated = placed.groupBy("doc_id", "node").count().where("count > 1")
    return (left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])).select("document.*")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document, named by its least id, and the number of documents in it."""
    placed = document_classes(read_table(spark, tables_dir, "documents"))
    classes = stored(placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")),
                     "near-duplicates")
    return placed.join(with_bound(classes), "root").select("doc_id", "class_id", "class_size")
