"""Token counts by a byte-level byte-pair vocabulary, with a shortcut for words that are one token.

Texts are split into pre-tokens (words with the space before them, numbers, runs of signs or spaces).  Most of these are
tokens themselves.  Before any text is read, every string of the vocabulary is encoded once on its own; those that come
out whole are counted as one token from then on, without merging.  Only the other pre-tokens are merged, all new ones of
some texts at once, and short ones are remembered.

Special strings inside a text, such as an end mark, count as one token each, as they do by the tokenizer library's
default.  No begin, end or other tokens are added, and texts are neither cut nor padded.  A null text counts as
empty and has no tokens.  Texts are counted one by one, so repeated rows get equal counts, and an
empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revsense.llm.merges import PairMerges
from revsense.llm.pieces import texts_within
from revsense.llm.words import large_binary
from revsense.llm.work import extended, with_small_batches
from revsense.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512              # tokens that a document may have before it is over the limit
KNOWN_WORDS = 300_000    # pre-tokens beyond the whole ones whose counts a task keeps; then it starts anew
KNOWN_LENGTH = 32        # characters of the longest that is kept
# How byte-level vocabularies split a text.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def recent_letters() -> np.ndarray:
    """Whether each character is a letter or number that one Unicode edition has and an older one lacks.

    The tokenizer library may know them or not, so texts with one of them are split by the library itself.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known = "".join(regex.findall(r"[\p{L}\p{N}]+", everything))
    recent = np.zeros(0x110000, bool)
    recent[[ord(c) for c in known if unicodedata.category(c) == "Cn"]] = True
    return recent


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the library does with a tokenizer file, given as its JSON text."""

    def __init__(self, file: bytes):
        settings = json.loads(file)
        model, split = settings["model"], settings["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or model.get("ignore_merges") or settings["normalizer"] or split.get("type") != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]
                or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"])):
            raise ValueError("only plain byte-level byte-pair tokenizers are supported")
        vocabulary, characters = model["vocab"], byte_characters()
        pairs, made = [], []
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made.append(vocabulary[left + right])
            pairs.append((vocabulary[left], vocabulary[right], made[-1]))
        self.of_byte = np.array([vocabulary[c] for c in characters])
        self.merges = PairMerges(max(vocabulary.values()) + 1, np.array(pairs), np.array(made), max(map(len, vocabulary)))
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.whole = self._whole_tokens(vocabulary, {c: b for b, c in enumerate(characters)})
        self.known = dict(self.whole)
        self.recent, self.splitter = recent_letters(), Tokenizer.from_str(file.decode()).pre_tokenizer

    def _whole_tokens(self, vocabulary: dict[str, int], bytes_of: dict[str, int]) -> dict[str, int]:
        """The strings of the vocabulary that are one token when they stand alone, each with a count of 1."""
        texts = []
        for token in vocabulary:
            try:
                texts.append(bytes(map(bytes_of.get, token)).decode())
            except UnicodeDecodeError:
                continue  # a part of a character is never a pre-token
        return {text: 1 for text, n in zip(texts, self.merged_counts(texts)) if n == 1}

    def merged_counts(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token, by merging its bytes."""
        encoded = [w.encode() for w in words]
        word = np.repeat(np.arange(len(words)), [len(w) for w in encoded])
        _, left = self.merges.merge(self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)], word)
        return np.bincount(left, minlength=len(words)).tolist()

    def pre_tokens(self, text: str) -> list[str]:
        """The parts of a text that are merged each on its own."""
        if text.isascii() or not self.recent[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        split, marks = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            split.append(self.pre_tokens(text) if len(parts) == 1 else [*chain(*map(self.pre_tokens, parts))])
            marks.append(len(parts) - 1)
        if len(self.known) > len(self.whole) + KNOWN_WORDS:
            self.known = dict(self.whole)
        found = [list(map(self.known.get, words)) for words in split]
        fresh = list({w for words, counts in zip(split, found) if None in counts for w, n in zip(words, counts) if n is None})
        new = dict(zip(fresh, self.merged_counts(fresh)))
        self.known.update((w, n) for w, n in new.items() if len(w) <= KNOWN_LENGTH)
        return [m + sum([new[w] if n is None else n for w, n in zip(words, counts)] if None in counts else counts)
                for words, counts, m in zip(split, found, marks)]


def read_tokenizer(folder: str | None = None) -> bytes:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


_loaded: dict[bytes, TokenCounter] = {}


def load(file: bytes) -> TokenCounter:
    """The counter of a tokenizer file, built once in each Python process."""
    key = hashlib.sha256(file).digest()
    if key not in _loaded:
        _loaded[key] = TokenCounter(file)
    return _loaded[key]


def count_tokens(docs: DataFrame, keep: list[str], tokenizer: bytes | None = None, limit: int = LIMIT) -> DataFrame:
    """Columns ``keep`` with ``n_bytes`` and ``n_tokens`` of ``text``, and whether it is ``over_limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer or read_tokenizer())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(shared.value)
        for batch in batches:
            texts = large_binary(batch.column(batch.num_columns - 1))
            counts = np.array([n for part in texts_within(texts) for n in counter.count(part)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pc.binary_length(texts), pa.array(counts), pa.array(counts > limit)],
                [*batch.schema.names[:-1], "n_bytes", "n_tokens", "over_limit"])

    return with_small_batches(docs).select(*keep, F.col("text").alias("__text")).mapInArrow(
        run, extended(docs.select(*keep), "n_bytes long, n_tokens long, over_limit boolean"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), ["doc_id"])
