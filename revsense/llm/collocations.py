"""Mining of phrases whose words belong together, for each language.

A phrase is two to five words in a row that occur at least 100 times, without a punctuation mark or line break between
them.  Its score says how much more often they meet than their parts would by chance, at the cut where that is least.

No phrase is more frequent than a part of it.  So words are counted first, then pairs of frequent words, then longer runs
of frequent pairs.  These sums go by hashes; what reaches the threshold is a candidate.  Most runs of frequent parts
are rare themselves.  So tasks first count them in buckets, by hash, and then sum only the runs of buckets that reach the
threshold over all tasks; each frequent run is in one.  The candidates become a
double-array trie, in which each state is a phrase.  Every task walks it from all places in its texts at once, one word
further at a time, and counts in which states it arrives.  The sums over all tasks are the exact counts.  Tasks hand on
their counts in blocks of states, and spell single words only.

Frequent words and pairs are only sent to the tasks up to ``MOST_CODES``; beyond that runs are summed without that
filter, which takes more shuffling but changes no result.  Candidates beyond ``TRIE_PHRASES`` are dealt out to several tries,
each with its own pass over the texts.

Only a-z and A-Z differ in case here.  A null text counts as empty and a null language as ``und``.  Repeated rows count as
often as they are there.  Equal scores are ordered by occurrences, then by spelling; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.words import STEP, SortedHashes, TextSlice, inner_starts, large_binary, mix, slices
from revsense.llm.work import stored, with_bound, with_small_batches
from revsense.sources.tables import read_table

LEAST = 100              # occurrences of a phrase
LONGEST = 5              # words of the longest phrase
BEST = 2000              # phrases that are kept for each language
MOST_CODES = 4_000_000   # frequent words or pairs that are sent to every task
TRIE_PHRASES = 2_000_000 # phrases of one trie
TALLY_ROWS = 1 << 20     # different runs that a task sums before it hands them on
BLOCK = 64               # states of a trie whose counts share a row
BUCKET_BITS = 26         # log2 of the most buckets, a byte each in every task
BUCKET_BLOCK = 1 << 16   # buckets whose counts share a row

# Every byte in lower case, with one sign for all that ends a piece and one for what parts words.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[list(b".,;:!?\n\v\f\r")] = 10
PLAIN[9] = 32


def plain(texts: pa.Array) -> pa.Array:
    """Texts with their bytes replaced as in ``PLAIN``."""
    texts = large_binary(texts)
    _, offsets, data = texts.buffers()
    data = PLAIN[np.frombuffer(data, np.uint8)] if data else np.empty(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
    """Slices of a batch (``language``, ``text``), with a code for each word in its language and the bounds of pieces."""
    languages = batch.column("language").to_numpy().view(np.uint64)
    for part in slices(plain(batch.column("text"))):
        text = np.repeat(np.arange(part.begin, part.end), np.diff(part.first))
        codes = mix(part.hashes() ^ languages[text])
        breaks = np.cumsum(part.data == 10)
        piece = breaks[part.starts] if len(part.starts) else part.starts
        new = np.flatnonzero((piece[1:] != piece[:-1]) | (text[1:] != text[:-1])) + 1
        yield part, codes, np.concatenate([[0], new, [len(codes)]])


class Tally:
    """Sums of runs, with the labels of each run."""

    def __init__(self):
        self.keys, self.counts, self.labels = [], [], []

    def add(self, keys: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.labels.append(labels)

    def reduce(self) -> int:
        """Add up equal runs; how many different ones there are."""
        keys, first, at = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        counts = np.bincount(at, np.concatenate(self.counts), len(keys)).astype(np.int64)
        self.keys, self.counts, self.labels = [keys], [counts], [np.concatenate(self.labels)[first]]
        return len(keys)

    def rows(self, size: int, names: list[str]) -> pa.RecordBatch:
        """The size of the runs, a column for each label, and the sums."""
        labels = self.labels[0].view(np.int64)
        columns = [pa.array(labels[:, k]) if k < labels.shape[1] else pa.nulls(len(labels), pa.int64()) for k in range(len(names))]
        sizes = pa.array(np.full(len(labels), size, np.int32))
        return pa.RecordBatch.from_arrays([sizes, *columns, pa.array(self.counts[0])], ["size", *names, "n"])


class KnownRuns:
    """Frequent runs of one size.  A longer run is named by the places of the known ones that cover it, two in a label."""

    def __init__(self, codes: np.ndarray):
        """``codes`` has a row for each run."""
        self.size = codes.shape[1]
        keys = run_keys(codes.ravel(), np.arange(0, codes.size, self.size), self.size)
        order = np.argsort(keys)
        self.codes, self.keys = codes[order], SortedHashes(keys[order])

    def offsets(self, size: int) -> list[int]:
        """Where the known runs begin that cover one of ``size`` words."""
        return [*range(0, size - self.size, self.size), size - self.size]

    def labels(self, places: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        parts = [places[starts + k].astype(np.uint64) for k in self.offsets(size)]
        parts += [np.zeros(len(starts), np.uint64)] * (len(parts) % 2)
        return np.stack([a << np.uint64(32) | b for a, b in zip(parts[::2], parts[1::2])], axis=1)

    def words(self, labels: np.ndarray, size: int) -> np.ndarray:
        """The codes of runs of ``size`` words from their labels."""
        out = np.empty((len(labels), size), np.uint64)
        for i, k in enumerate(self.offsets(size)):
            places = labels[:, i // 2] >> np.uint64(0 if i % 2 else 32) & np.uint64(0xFFFFFFFF)
            out[:, k:k + self.size] = self.codes[places.astype(np.int64)]
        return out


def run_keys(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` codes from each start on."""
    total = codes[starts]
    for k in range(1, size):
        total = total * STEP + codes[starts + k]
    return mix(total)


class Buckets:
    """Runs dealt out by the leading bits of their hashes.  ``busy`` has a bit for each bucket that may hold a frequent run."""

    def __init__(self, runs: int, least: int):
        """For so many runs, with a quarter of the threshold in a bucket on average.  A count stops there, or at what a byte holds."""
        self.top = min(least, 255)
        self.bits = min(max(BUCKET_BLOCK.bit_length() - 1, (4 * runs // self.top).bit_length()), BUCKET_BITS)
        self.busy = np.zeros(0, np.uint8)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def fill(self, blocks: Iterator[tuple[int, bytes]]) -> None:
        self.busy = np.zeros((1 << self.bits) // 8, np.uint8)
        for block, busy in blocks:
            at = block * BUCKET_BLOCK // 8
            self.busy[at:at + len(busy)] = np.frombuffer(busy, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        buckets = self.of(keys)
        return (self.busy[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def _runs_of_known(batch: pa.RecordBatch, sizes: tuple[int, ...], known: KnownRuns | None) -> Iterator[tuple]:
    """Each size with the codes, the places of known parts, and the starts of runs; with ``known``, of those made of such parts."""
    for _, codes, bounds in words_of(batch):
        places = np.zeros(len(codes), np.int64)
        if known is not None:
            good = np.zeros(len(codes), bool)
            inner = inner_starts(bounds, known.size)
            places[inner], good[inner] = known.keys.find(run_keys(codes, inner, known.size))
        for size in sizes:
            starts = inner_starts(bounds, size)
            if known is not None:
                for k in range(size - known.size + 1):
                    starts = starts[good[starts + k]]
            if len(starts):
                yield size, codes, places, starts


def _count_buckets(sizes: tuple[int, ...], known: KnownRuns | None, buckets: Buckets) -> Callable:
    """How many runs of a task are in each bucket, in compressed blocks; most counts are 0, and the rest small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << buckets.bits, np.uint8)
        for batch in batches:
            for size, codes, _, starts in _runs_of_known(batch, sizes, known):
                mine, counts = np.unique(buckets.of(run_keys(codes, starts, size)), return_counts=True)
                total[mine] = np.minimum(total[mine] + counts, buckets.top)
        for block, counts in enumerate(total.reshape(-1, BUCKET_BLOCK)):
            if counts.any():
                small = pa.compress(counts, "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([small])], ["block", "counts"])
    return run


def _busy_buckets(top: int) -> Callable:
    """A bit for each bucket of a block that reaches ``top`` over all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(pa.decompress(counts.as_buffer(), BUCKET_BLOCK, "zstd"), np.uint8)
                sums[block] = np.minimum(sums[block] + counts.astype(np.int32), top).astype(np.uint8) if block in sums else counts
        bits = [np.packbits(counts >= top, bitorder="little").tobytes() for counts in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["block", "busy"])
    return run


def _count_runs(sizes: tuple[int, ...], known: KnownRuns | None, buckets: Buckets | None, names: list[str]) -> Callable:
    """Sums over a task of all runs of some sizes; with ``known``, only of those all of whose parts are in it.

    With ``buckets``, runs of those that aren't busy are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {size: Tally() for size in sizes}
        waiting = dict.fromkeys(sizes, 0)
        for batch in batches:
            for size, codes, places, starts in _runs_of_known(batch, sizes, known):
                keys = run_keys(codes, starts, size)
                if buckets is not None:
                    busy = buckets.may_hold(keys)
                    starts, keys = starts[busy], keys[busy]
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                starts = starts[first]
                labels = codes[starts[:, None] + np.arange(size)] if known is None else known.labels(places, starts, size)
                tallies[size].add(keys, counts, labels)
                waiting[size] += len(keys)
                if waiting[size] > 2 * TALLY_ROWS:
                    waiting[size] = tallies[size].reduce()
                    if waiting[size] > TALLY_ROWS:
                        yield tallies[size].rows(size, names)
                        tallies[size], waiting[size] = Tally(), 0
        for size, tally in tallies.items():
            if tally.keys:
                tally.reduce()
                yield tally.rows(size, names)
    return run


def _words_of_runs(known: KnownRuns | None, names: list[str]) -> Callable:
    """The codes of the words of labelled runs, as ``words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            labels = np.stack([batch.column(name).fill_null(0).to_numpy() for name in names], axis=1).view(np.uint64)
            for size in np.unique(sizes).tolist():
                mine = sizes == size
                words = labels[mine, :size] if known is None else known.words(labels[mine], size)
                bounds = pa.array(np.arange(0, words.size + 1, size, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(bounds, pa.array(words.ravel().view(np.int64))), batch.column("n").filter(pa.array(mine))],
                    ["words", "n"])
    return run


def frequent_runs(texts: DataFrame, sizes: tuple[int, ...], least: int, parts: DataFrame | None = None) -> DataFrame:
    """``words`` (codes) and ``n`` of the runs that occur ``least`` times; ``parts`` are the frequent runs of one size less.

    With ``parts`` the texts are read twice, and runs are only summed if their bucket reaches the threshold.
    """
    known = buckets = None
    if parts is not None:
        # At most one run of each size begins with each occurrence of a part.
        buckets = Buckets(len(sizes) * (parts.agg(F.sum("n")).first()[0] or 0), least)
        rows = parts.select("words").limit(MOST_CODES + 1).toArrow().column("words").combine_chunks()
        if len(rows) <= MOST_CODES:
            known = KnownRuns(rows.flatten().to_numpy().view(np.uint64).reshape(-1, sizes[0] - 1))
    shared = texts.sparkSession.sparkContext.broadcast(known)
    if buckets is not None:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count_buckets(sizes, shared.value, buckets)(batches)

        blocks = texts.mapInArrow(deal, "block int, counts binary").repartition("block")
        buckets.fill(blocks.mapInArrow(_busy_buckets(buckets.top), "block int, busy binary").collect())
    chosen = texts.sparkSession.sparkContext.broadcast(buckets)
    columns = sizes[-1] if known is None else (len(known.offsets(sizes[-1])) + 1) // 2
    names = [f"label_{k}" for k in range(1, columns + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_runs(sizes, shared.value, chosen.value, names)(batches)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _words_of_runs(shared.value, names)(batches)

    sums = texts.mapInArrow(count, ", ".join(["size int", *[f"{name} long" for name in names], "n long"]))
    frequent = sums.groupBy("size", *names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(frequent.mapInArrow(spell, "words array<long>, n long"), "collocations")


class PhraseTrie:
    """A double-array trie of word codes.  Every part of a phrase from its start on is a phrase too.

    From state ``s`` the word numbered ``w`` leads to state ``base[s] + w`` if that has ``s`` as its ``check``.
    State 0 is the root, and where no phrase goes on.  Frequent words have low numbers, so that
    the words behind a state lie close together.
    """

    def __init__(self, phrases: list[np.ndarray]):
        """``phrases`` holds a matrix of codes for each length, from one word on."""
        words = np.sort(np.unique(phrases[0][:, 0]))
        self.words = SortedHashes(words)
        uses = np.bincount(np.searchsorted(words, np.concatenate([p[:, -1] for p in phrases])), minlength=len(words))
        self.number = np.empty(len(words) + 1, np.int32)  # a search may end behind the last word
        self.number[np.append(np.argsort(-uses, kind="stable"), len(words))] = np.arange(len(words) + 1)
        self.end = len(words) + 1
        self.base = np.zeros(self.end + sum(map(len, phrases)), np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.base[0], self.check[1:self.end] = 1, 0
        for size in range(2, len(phrases) + 1):
            if len(phrases[size - 1]):
                numbers = self.number[np.searchsorted(words, phrases[size - 1])]
                states = self.walk(numbers[:, :-1])
                order = np.lexsort((numbers[:, -1], states))
                self._add(states[order], numbers[order, -1])
        # Any word may be tried from any state.
        self._reserve(self.end + len(words) + 1)

    def numbers(self, phrases: np.ndarray) -> np.ndarray:
        """The numbers of words that are all in the trie."""
        return self.number[self.words.find(phrases.ravel())[0]].reshape(phrases.shape)

    def walk(self, numbers: np.ndarray) -> np.ndarray:
        """The state behind each row of word numbers."""
        state = numbers[:, 0] + 1
        for k in range(1, numbers.shape[1]):
            state = self.base[state] + numbers[:, k]
        return state

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, len(self.check) * 5 // 4) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def _add(self, states: np.ndarray, words: np.ndarray) -> None:
        """Put the children of each state where all their places are free, states with the most children first."""
        heads = np.flatnonzero(np.concatenate([[True], states[1:] != states[:-1]]))
        counts = np.diff(np.append(heads, len(states)))
        block, at, last = np.arange(4096), 1, 0
        for i in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())]:
            own = words[heads[i]:heads[i] + counts[i]]
            places = own - own[0]
            # Where a state did not fit, others with as many children are not tried again.
            at, last = (at if counts[i] == last else 1), counts[i]
            while True:
                self._reserve(at + len(block) + int(places[-1]) + 1)
                fits = at + block
                for k in range(0, len(places), 4):  # most places are ruled out by the first children
                    fits = fits[(self.check[fits[:, None] + places[k:k + 4]] == -1).all(axis=1)]
                    if not len(fits):
                        break
                if len(fits):
                    at = int(fits[0])
                    break
                at += len(block)
            self.base[states[heads[i]]] = at - own[0]
            self.check[at + places] = states[heads[i]]
            self.end = max(self.end, at + int(places[-1]) + 1)
        only = heads[counts == 1]
        self._reserve(self.end + len(only) + 1)
        free = np.flatnonzero(self.check[1:] == -1)[:len(only)] + 1
        self.base[states[only]] = free - words[only]
        self.check[free] = states[only]
        self.end = max(self.end, int(free.max(initial=0)) + 1)

    def advance(self, codes: np.ndarray, bounds: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Start and state of every place that is still on a phrase after one word, two words and so on."""
        at, found = self.words.find(codes)
        numbers = np.where(found, self.number[at], -1)
        start = np.flatnonzero(found)
        state = numbers[start] + 1
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))  # words from here to the end of the piece
        yield start, state
        for k in range(1, longest):
            on = left[start] > k
            start, state = start[on], state[on]
            word = numbers[start + k]
            to = self.base[state] + np.maximum(word, 0)
            on = (word >= 0) & (to > 0)
            on &= self.check[np.where(on, to, 0)] == state
            start, state = start[on], to[on]
            yield start, state


def _count_states(trie: PhraseTrie, longest: int) -> Callable:
    """How often a task arrives in each state, in blocks, and the language and spelling of each single word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-len(trie.check) // BLOCK) * BLOCK, np.int64)
        spelled: dict[int, tuple[str, str]] = {}
        for batch in batches:
            for part, codes, bounds in words_of(batch):
                for size, (start, state) in enumerate(trie.advance(codes, bounds, longest), 1):
                    if size == 1:
                        new, first = np.unique(state[total[state] == 0], return_index=True)
                        first = start[total[state] == 0][first]
                        texts = np.searchsorted(part.first, first, "right") - 1 + part.begin
                        for s, i, t in zip(new.tolist(), first.tolist(), texts.tolist()):
                            word = part.data[part.starts[i]:part.ends[i]].tobytes().decode()
                            spelled[s] = batch.column("lang")[t].as_py(), word
                    total += np.bincount(state, minlength=len(total))
        blocks = total.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        bounds = pa.array(np.arange(0, len(used) * BLOCK + 1, BLOCK, dtype=np.int32))
        counts = pa.ListArray.from_arrays(bounds, pa.array(blocks[used].ravel()))
        names = ["block", "counts", "state", "lang", "word"]
        none = pa.nulls(len(used), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), counts, pa.nulls(len(used), pa.int32()), none, none], names)
        languages, words = zip(*spelled.values()) if spelled else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(words), pa.int32()), pa.nulls(len(words), counts.type), pa.array(list(spelled), pa.int32()),
             pa.array(languages, pa.string()), pa.array(words, pa.string())], names)
    return run


def _states_of_phrases(trie: PhraseTrie) -> Callable:
    """The state of each phrase, and those of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = batch.column("words")
            sizes = np.diff(phrases.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                codes = phrases.filter(pa.array(sizes == size)).flatten().to_numpy().view(np.uint64).reshape(-1, size)
                numbers = trie.numbers(codes)
                bounds = pa.array(np.arange(0, codes.size + 1, size, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trie.walk(numbers).astype(np.int32)),
                     pa.ListArray.from_arrays(bounds, pa.array((numbers.ravel() + 1).astype(np.int32)))], ["state", "words"])
    return run


def phrase_counts(texts: DataFrame, candidates: list[DataFrame]) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and exact ``n`` of candidates and their words, given as tables of two words, three and so on."""
    longest = len(candidates) + 1
    shards = max(1, -(-sum(c.count() for c in candidates) // TRIE_PHRASES))
    counted = None
    for shard in range(shards):
        # Phrases go by their first word, so that all their beginnings are in the same trie.
        mine = [c.where(F.pmod(F.xxhash64(F.get("words", 0)), F.lit(shards)) == shard).select("words") for c in candidates]
        rows = [c.toArrow().column("words").combine_chunks().flatten() for c in mine]
        phrases = [r.to_numpy().view(np.uint64).reshape(-1, size) for size, r in enumerate(rows, 2)]
        words = np.unique(np.concatenate([p.ravel() for p in phrases]))
        shared = texts.sparkSession.sparkContext.broadcast(PhraseTrie([words[:, None], *phrases]))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return _count_states(shared.value, longest)(batches)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return _states_of_phrases(shared.value)(batches)

        tasks = stored(texts.mapInArrow(count, "block int, counts array<long>, state int, lang string, word string"), "collocations")
        sums = (tasks.where("block is not null").groupBy("block")
                .agg(*[F.sum(F.get("counts", F.lit(k))).alias(f"n_{k}") for k in range(BLOCK)])
                .select("block", F.posexplode(F.array(*[f"n_{k}" for k in range(BLOCK)])).alias("k", "n"))
                .where("n > 0").select((F.col("block") * BLOCK + F.col("k")).alias("state"), "n"))
        single = stored(tasks.where("state is not null").groupBy("state").agg(F.first("lang").alias("lang"), F.first("word").alias("word")),
                        "collocations")
        found = reduce(DataFrame.union, mine).mapInArrow(find, "state int, words array<int>")
        spelled = (found.select(F.col("state").alias("to"), F.posexplode("words").alias("k", "state"))
                   .join(with_bound(single), "state").groupBy(F.col("to").alias("state"))
                   .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("k", "word"))).alias("words"))
                   .select("state", "lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("size")))
        part = spelled.union(single.select("state", "lang", "word", F.lit(1))).join(sums, "state").drop("state")
        counted = part if counted is None else counted.union(part)
    # A word can be in several tries, with the same count in each.
    return stored(counted if shards == 1 else counted.distinct(), "collocations")


def scored_phrases(counts: DataFrame, totals: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language, from exact counts of all frequent phrases and words.

    A phrase that lies in a longer one and never occurs without it is left out.
    """
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", "size",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("first"),
                       F.expr("array_join(slice(words, cut + 1, size), ' ')").alias("rest"))
    part = counts.select("lang", "phrase", "n")
    cuts = (cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(F.broadcast(totals), "lang"))  # one row for each language
    exact = "(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("low")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest)

    inner = phrases.where("size > 2").select(
        "lang", "n", F.explode(F.expr("""flatten(transform(sequence(2, size - 1), k ->
            transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))""")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), F.asc("phrase"))
    return (alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score"))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of its parts, all words ``n``, and ``score``."""
    lang = F.coalesce(docs["lang"], F.lit("und"))
    texts = with_small_batches(docs).select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    words = frequent_runs(texts, (1,), least)
    totals = stored(texts.mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")), "collocations")
    pairs = frequent_runs(texts, (2,), least, words)
    longer = frequent_runs(texts, tuple(range(3, LONGEST + 1)), least, pairs)
    candidates = [pairs, *[longer.where(F.size("words") == k) for k in range(3, LONGEST + 1)]]
    return scored_phrases(phrase_counts(texts, candidates), totals, best)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words in each language, without hashing them."""
    for batch in batches:
        n = np.concatenate([np.diff(part.first) for part in slices(plain(batch.column("text")))] or [np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(n.astype(np.int64))], ["lang", "n"])


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
