"""Line-first cleaning of documents.

Each line is judged on its own: it goes if it is a navigation bar, mostly
punctuation, a known boilerplate phrase, a copy of an earlier line, or a long line
before the last that doesn't end like a sentence.  A document that loses more than half of its words this
way is rejected, as is one that fails the basic rules: fewer than ten words, or
over a fifth of its words in five-word sequences that it repeats.

A null or empty text has no words and is rejected.  Documents are judged one by
one, so repeated rows get equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.words import SPACE, STEP, TextSlice, mix, slices
from revsense.llm.work import extended, with_small_batches
from revsense.sources.tables import read_table

LEAST_WORDS = 10
REPEAT_WINDOW, MOST_REPEATED = 5, 20   # words; percent of all words
MOST_LOST = 0.5                        # share of words that cleaning may remove
OPEN_ENDED = 30                        # words from which a line must end like a sentence
BOILERPLATE_WORDS = 25                 # longest line that a boilerplate phrase removes
BOILERPLATE = re.compile("|".join((
    "accept (all )?cookies", "this (web)?site uses cookies", "cookie policy", "privacy policy", "terms of (use|service)",
    "all rights reserved", "enable javascript", "sign up for our newsletter", "subscribe to our", "click here to",
    "log ?in to (comment|reply)", "share (this )?on (facebook|twitter)", "lorem ipsum")).encode())


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
SEPARATORS = _bytes("|<>*\\")
PUNCTUATION = _bytes("!?#*$%&|<>=+~^_{}[]\\/@.,;:-")
# ASCII sentence ends and closing marks; beyond ASCII, punctuation such as quotes ends a sentence too.
SENTENCE_ENDS = _bytes(".!?\"'):;")
WIDE_ENDS = ("…", "”", "»", "。", "！", "？", "’", "।", "؟")


def _counts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def repeated_words(part: TextSlice, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a sequence of ``size`` words found twice or more in it."""
    starts, hashes = part.windows(part.hashes(), size)
    text = (np.searchsorted(part.first, starts, "right") - 1).astype(np.uint64)
    keys = mix(hashes[starts] ^ (text + np.uint64(1)) * STEP)
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]] if len(keys) else starts
    change = np.zeros(len(part.starts) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + size, -1)
    return _counts(np.cumsum(change)[:-1] > 0, part.first[:-1], part.first[1:])


def lines_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that holds a word, in order."""
    breaks = np.flatnonzero(part.data == 10)
    heads = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    heads = heads[heads < len(part.data)]
    if not len(heads):
        return heads, heads, heads
    ends = np.append(heads[1:], len(part.data))
    ends = ends - (part.data[ends - 1] == 10)
    text = np.searchsorted(part.offsets, heads, "right") - 1
    full = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, heads)
    return heads[full], ends[full], text[full]


def assess(part: TextSlice) -> dict[str, np.ndarray]:
    """Counts and verdicts of each text, and ``lines``: start, end and text of the lines that stay."""
    bounds, n_words = part.offsets, np.diff(part.first)
    solid = ~SPACE[part.data]
    characters = (part.data & 0xC0) != 0x80
    start, end, text = lines_of(part)
    line_words = np.searchsorted(part.starts, end) - np.searchsorted(part.starts, start)

    keys = mix(part.hashes(start, end) ^ (text.astype(np.uint64) + np.uint64(1)) * STEP)
    copy = np.ones(len(keys), bool)
    copy[np.unique(keys, return_index=True)[1]] = False

    last = part.ends[np.searchsorted(part.starts, end) - 1]
    closed = SENTENCE_ENDS[part.data[last - 1]]
    wide = np.flatnonzero(part.data[last - 1] >= 0x80)
    closed[wide] = [part.data[max(0, e - 3):e].tobytes().decode("utf-8", "ignore")[-1:] in WIDE_ENDS for e in last[wide].tolist()]
    closed |= text != np.append(text[1:], -1)  # a text may be cut off in its last line
    menu = _counts(SEPARATORS[part.data], start, end)
    marks = _counts(PUNCTUATION[part.data], start, end)
    boilerplate = np.zeros(len(start), bool)
    found = np.array([m.span() for m in BOILERPLATE.finditer(part.data.tobytes().lower())], np.int64).reshape(-1, 2)
    if len(found) and len(start):
        at = np.searchsorted(start, found[:, 0], "right") - 1
        # Texts lie end to end here: a phrase may begin in one and end in the next.
        boilerplate[at[(at >= 0) & (found[:, 1] <= end[at])]] = True
    drop = (copy | ((menu >= 2) & (5 * menu >= line_words)) | (4 * marks > _counts(solid, start, end))
            | (boilerplate & (line_words <= BOILERPLATE_WORDS)) | (~closed & (line_words >= OPEN_ENDED)))

    repeated = repeated_words(part)
    lost = np.bincount(text, line_words * drop, len(n_words)).astype(np.int64)
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
    return {
        "n_words": n_words.astype(np.int64),
        "word_chars": _counts(solid & characters, bounds[:-1], bounds[1:]),
        "n_symbols": _counts(SYMBOLS[part.data], bounds[:-1], bounds[1:]),
        "n_dup_lines": np.bincount(text, copy, len(n_words)).astype(np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & (lost <= MOST_LOST * n_words),
        "n_lost_words": lost,
        "lines": (start[~drop], end[~drop], text[~drop]),
    }


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, n_lost_words long")


def _judge(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(batch.num_columns - 1)):
                found = assess(part)
                start, end, text = found.pop("lines")
                rows = batch.slice(part.begin, part.end - part.begin)
                columns, names = [pa.array(v) for v in found.values()], list(found)
                if with_text:
                    data, at = part.data.tobytes(), np.searchsorted(text, np.arange(len(rows) + 1))
                    pieces = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
                    columns.append(pa.array([b"\n".join(pieces[a:b]).decode() for a, b in zip(at, at[1:])], pa.string()))
                    names.append("clean_text")
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *columns], [*rows.schema.names[:-1], *names])
    return run


def judge(docs: DataFrame, keep: list[str], with_text: bool = False) -> DataFrame:
    """Columns ``keep`` of all documents with counts and verdicts, and ``clean_text`` if asked for."""
    return with_small_batches(docs).select(*keep, F.col("text").alias("__text")).mapInArrow(
        _judge(with_text), extended(docs.select(*keep), COLUMNS + ", clean_text string" * with_text))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return judge(read_table(spark, tables_dir, "documents"), ["doc_id"])
