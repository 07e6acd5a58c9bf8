"""Language identification with character language models.

One interpolated Kneser-Ney model per language is learned from a bounded sample
of labelled documents.  The models of all languages share sorted arrays of
n-gram hashes, each with one column of log-probabilities per language, so a
text is scored for every language by the same searches.  The language with the
lowest cross-entropy per character wins; a text that is further from its best
language than labelled texts of its length are is rejected.

Case and everything but letters are ignored.  A text that is null or holds no
letter gets the language ``und``, score 0 and is not accepted.  Documents are
predicted one by one, so repeated rows get equal results, and an empty table
gives an empty one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.words import STEP, SortedHashes, TextSlice, mix, slices
from revsense.llm.work import extended, stored, whole_rows, with_small_batches
from revsense.sources.tables import read_table

UNDETERMINED = "und"
ORDER = 4                 # characters of the longest n-grams
SAMPLE_PER_LANGUAGE = 600  # labelled documents that a language's model is learned from
ALPHABET = 1 << 12        # characters that share the probability left for unseen ones
SCORE_CHARACTERS = 20     # length at which the score weighs the evidence
FEW = 50                  # documents below which a language's own are held out in turn
FOLDS = 5
PART = 1 << 18            # characters scored at a time, so that long texts take no column per language
LEAST_APART = 0.1         # cross-entropy that texts of one language may differ by, however long they are


@dataclass
class Level:
    """N-grams of one length, with a column of each table per language."""

    grams: SortedHashes
    log_p: np.ndarray
    contexts: SortedHashes
    log_backoff: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]           # by length, from 1
    mean: np.ndarray              # cross-entropy of each language's own texts
    apart: np.ndarray             # how far long ones lie above it, by topic and style
    spread: np.ndarray            # how far all lie above it, times the root of their length

    def predict(self, entropy: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Index of the best language, score and acceptance for rows of cross-entropies."""
        best = entropy.argmin(axis=1)
        low = entropy[np.arange(len(best)), best]
        score = 1 / np.exp(SCORE_CHARACTERS * (low[:, None] - entropy)).sum(axis=1)
        limit = self.mean[best] + self.apart[best] + self.spread[best] / np.sqrt(np.maximum(length, 1))
        return best, score, low <= limit


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or a space."""
    table = np.full(sys.maxunicode + 1, 32, np.uint64)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _characters(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of the texts with single spaces around words, each text's bounds and letter count."""
    raw = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    codes = _letters()[raw]
    # Each text starts with a space of its own, which is also the end of the one before.
    codes = np.insert(codes, heads, 32)
    heads = heads + np.arange(len(heads))
    letter = codes != 32
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[heads] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], place[heads], np.diff(np.concatenate([[0], np.cumsum(letter)])[heads])


def _gram_hashes(codes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters up to each end."""
    total = codes[ends - size + 1]
    for k in range(size - 2, -1, -1):
        total *= STEP
        total += codes[ends - k]
    return mix(total + np.uint64(size))


def cross_entropies(part: TextSlice, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text under each language, and its number of letters."""
    codes, heads, letters = _characters(part)
    # The first characters of a text are scored with the shorter contexts they have.
    since = _since(heads, len(codes))
    total = np.zeros((len(letters), len(model.languages)))
    for low in range(0, len(codes), PART):
        cost = _costs(codes, since, low, min(low + PART, len(codes)), model)
        first = np.searchsorted(heads[:-1], low, "right") - 1
        last = np.searchsorted(heads[:-1], low + len(cost))
        starts = np.maximum(heads[first:last], low) - low
        total[first:last] += np.add.reduceat(cost, starts, axis=0, dtype=np.float64)
    return total / np.maximum(np.diff(heads) - 1, 1)[:, None], letters


def _costs(codes: np.ndarray, since: np.ndarray, low: int, high: int, model: LanguageModel) -> np.ndarray:
    """Negative log-probability of the characters from ``low`` to ``high`` under each language."""
    cost = np.zeros((high - low, len(model.languages)), np.float32)
    open_ = np.flatnonzero(since[low:high] > 0) + low
    for size in range(len(model.levels), 0, -1):
        level = model.levels[size - 1]
        ready = since[open_] >= size - 1
        now, later = open_[ready], open_[~ready]
        at, found = level.grams.find(_gram_hashes(codes, now, size))
        cost[now[found] - low] -= level.log_p[at[found]]
        rest = now[~found]
        if size > 1 and len(rest):
            at, known = level.contexts.find(_gram_hashes(codes, rest - 1, size - 1))
            cost[rest[known] - low] -= level.log_backoff[at[known]]
        elif len(rest):
            cost[rest - low] -= level.log_backoff[0]
        open_ = np.sort(np.concatenate([later, rest]))
    return cost


def _since(heads: np.ndarray, size: int) -> np.ndarray:
    """Distance of each position from the start of its text; the closing space counts as none."""
    since = np.zeros(size, np.int64)
    since[:heads[-1]] = np.arange(heads[-1]) - np.repeat(heads[:-1], np.diff(heads))
    return since


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of the longest order with their counts, as code points, by language."""
    for batch in batches:
        for part in slices(batch.column("text")):
            codes, heads, _ = _characters(part)
            ends = np.flatnonzero(_since(heads, len(codes)) >= ORDER - 1)
            languages = batch.column("lang").slice(part.begin, part.end - part.begin).to_numpy(zero_copy_only=False)
            frame = pd.DataFrame({f"c{k}": codes[ends - ORDER + 1 + k].astype(np.int32) for k in range(ORDER)})
            frame["lang"] = languages[np.searchsorted(heads, ends, "right") - 1]
            counts = frame.groupby(list(frame.columns), sort=False).size().reset_index(name="n")
            yield pa.RecordBatch.from_pandas(counts, preserve_index=False)


def _learn_levels(counts: pd.DataFrame, languages: list[str]) -> list[Level]:
    """Interpolated Kneser-Ney probabilities of all n-grams for all languages."""
    columns = [f"c{k}" for k in range(ORDER)]
    seen = {ORDER: counts.groupby(["lang", *columns])["n"].sum()}
    for size in range(ORDER - 1, 0, -1):
        # Below the longest order an n-gram counts by how many characters it follows.
        kept = columns[ORDER - size:]
        seen[size] = seen[size + 1].reset_index().groupby(["lang", *kept]).size()
    levels: list[Level] = []
    for size in range(1, ORDER + 1):
        kept = columns[ORDER - size:]
        frame = seen[size].rename("n").reset_index()
        grams = frame[kept].drop_duplicates().sort_values(kept).reset_index(drop=True)
        contexts = grams[kept[:-1]].drop_duplicates().reset_index(drop=True) if size > 1 else pd.DataFrame(index=[0])
        codes = grams.to_numpy(np.uint64)
        log_p = np.empty((len(grams), len(languages)), np.float32)
        backoff = np.zeros((len(contexts), len(languages)), np.float32)
        if size > 1:
            shorter = levels[-1]
            at, _ = shorter.grams.find(_row_hashes(codes[:, 1:]))
            lower = np.exp(shorter.log_p[at].astype(np.float64))
        else:
            lower = np.full(log_p.shape, 1 / ALPHABET)
        for k, language in enumerate(languages):
            own = frame[frame["lang"] == language]
            once, twice = (own["n"] == 1).sum(), (own["n"] == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            n = grams.merge(own, on=kept, how="left")["n"].fillna(0).to_numpy()
            if size > 1:
                by = own.groupby(kept[:-1])["n"].agg(["sum", "count"]).reset_index()
                total = grams.merge(by, on=kept[:-1], how="left")
                known = contexts.merge(by, on=kept[:-1], how="left")
            else:
                total = pd.DataFrame({"sum": own["n"].sum(), "count": len(own)}, index=grams.index)
                known = total.iloc[:1]
            share = lambda t: np.where(t["sum"] > 0, discount * t["count"] / t["sum"].clip(lower=1), 1.0)
            p = np.maximum(n - discount, 0) / np.maximum(total["sum"].fillna(0), 1) + share(total.fillna(0)) * lower[:, k]
            log_p[:, k] = np.log(p)
            backoff[:, k] = np.log(share(known.fillna(0)) / (1 if size > 1 else ALPHABET))
        order = np.argsort(hashes := _row_hashes(codes))
        context_hashes = _row_hashes(contexts.to_numpy(np.uint64)) if size > 1 else np.zeros(1, np.uint64)
        by_context = np.argsort(context_hashes)
        levels.append(Level(SortedHashes(hashes[order]), log_p[order],
                            SortedHashes(context_hashes[by_context]), backoff[by_context]))
    return levels


def _row_hashes(codes: np.ndarray) -> np.ndarray:
    total = codes[:, 0].copy()
    for k in range(1, codes.shape[1]):
        total = total * STEP + codes[:, k]
    return mix(total + np.uint64(codes.shape[1]))


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language.

    The sample is chosen by a hash of the text, so it is the same on every run; copies count once.
    A fifth of it isn't counted but sets how far a text may lie from its
    language before it is rejected.  A language of fewer than ``FEW`` documents is learned
    from all of them, and each is also scored by a model of the others to set that limit.
    Without any labelled text there is no model.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in rows.select("lang", F.xxhash64("text").alias("key")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    few = F.col("lang").isin([k for k, n in sizes.items() if n < FEW])
    sample = stored(rows.where(part < share[F.col("lang")]).distinct(), "languages")
    check = ~few & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0)
    model = _learn(sample.where(~check), languages)
    if model is None:
        return None
    scored = _scored(sample.where(check), model)
    if min(sizes.values()) < FEW:
        scored = pd.concat([scored, _scored_in_turn(sample.where(few))])
    for k, language in enumerate(languages):
        own = scored[scored["lang"] == language]
        if len(own):
            model.mean[k] = own["entropy"].median()
            above = own["entropy"] - model.mean[k]
            long = own["letters"] >= own["letters"].median()
            model.apart[k] = max(2 * _nearly_highest(above[long]), LEAST_APART)
            model.spread[k] = 2 * max(_nearly_highest(above * np.sqrt(own["letters"])), 5.0)
        else:
            model.mean[k] = np.inf
    return model


def _learn(texts: DataFrame, languages: list[str]) -> LanguageModel | None:
    """A model of ``text`` by ``lang``, still without limits; none if all texts are too short."""
    schema = "".join(f"c{k} int, " for k in range(ORDER)) + "lang string, n long"
    counts = (with_small_batches(texts).mapInArrow(_count_grams, schema)
              .groupBy("lang", *[f"c{k}" for k in range(ORDER)]).agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    return LanguageModel(languages, _learn_levels(counts, languages), *np.zeros((3, len(languages))))


def _scored(texts: DataFrame, model: LanguageModel) -> pd.DataFrame:
    """``lang``, ``entropy`` under its model and number of ``letters`` of each text."""
    return texts.select("lang", "text").mapInArrow(
        _own_entropies(texts.sparkSession, model), "lang string, entropy double, letters long").toPandas()


def _scored_in_turn(texts: DataFrame) -> pd.DataFrame:
    """The same for languages of few texts, each text under a model of others; a single text is cut in half."""
    by_language = Window.partitionBy("lang")
    half = F.ceil(F.length("text") / 2).cast("int")
    halves = F.array(F.substring("text", F.lit(1), half), F.substring("text", half + 1, F.length("text")))
    parts = (texts.withColumn("alone", F.count("*").over(by_language) == 1)
             .select("lang", F.explode(F.when(F.col("alone"), halves).otherwise(F.array("text"))).alias("text")))
    turns = stored(parts.select("lang", "text", F.least(F.count("*").over(by_language), F.lit(FOLDS)).alias("turns"),
                                F.row_number().over(by_language.orderBy(F.xxhash64("text"))).alias("place"))
                   .select("lang", "text", "turns", (F.col("place") % F.col("turns")).alias("turn")), "languages")
    # The texts that are left in a turn are a language of their own.
    others = (turns.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1))).where("other != turn")
              .select(F.concat_ws("#", "lang", "other").alias("lang"), "text"))
    names = sorted(r["lang"] for r in others.select("lang").distinct().collect())
    model = _learn(others, names)
    if model is None:
        return pd.DataFrame({"lang": [], "entropy": [], "letters": []})
    scored = _scored(turns.select(F.concat_ws("#", "lang", "turn").alias("lang"), "text"), model)
    return scored.assign(lang=scored["lang"].str.rsplit("#", n=1).str[0])


def _nearly_highest(values: pd.Series) -> float:
    """A high quantile that a single odd text doesn't move."""
    return float(values.quantile(0.99, interpolation="lower"))


def _own_entropies(spark: SparkSession, model: LanguageModel) -> Callable:
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch.column("text")):
                own = batch.column("lang").slice(part.begin, part.end - part.begin)
                entropy, letters = cross_entropies(part, model)
                column = [model.languages.index(x) for x in own.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [own.cast(pa.string()), pa.array(entropy[np.arange(len(own)), column]), pa.array(letters)],
                    ["lang", "entropy", "letters"])
    return run


def predict(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for part in slices(texts):
                n = part.end - part.begin
                names, score, accepted = np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n, bool)
                if model:
                    entropy, letters = cross_entropies(part, model)
                    best, value, near = model.predict(entropy, letters)
                    some = letters > 0
                    names[some] = np.array(model.languages, object)[best[some]]
                    score[some], accepted[some] = value[some], near[some]
                kept = batch.slice(part.begin, n)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns[:-1], pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                    [*kept.schema.names[:-1], "lang_pred", "score", "accepted"])

    return with_small_batches(docs).select(*keep, F.col("text").alias("__text")).mapInArrow(
        run, extended(docs.select(*keep), "lang_pred string, score double, accepted boolean"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents that are in one of the languages of their labels."""
    rows = whole_rows(docs)
    return predict(rows, fit(rows), ["document"]).where("accepted").select("document.*")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (predict(docs, model, ["doc_id"])
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted"))
