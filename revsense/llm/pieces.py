"""Encoding to sentencepiece ids, and decoding, with vectorised merges.

The vocabulary comes from a byte-pair model file of the sentencepiece library
that leaves text as it is apart from writing spaces as U+2581.  Pieces hold that
mark only at their start, so each word (with the spaces before it) is merged on
its own, all new words of a slice at once.  Short words that were merged before are looked up.
Texts without spaces are taken apart where two characters meet that no piece holds
side by side.

A null text counts as empty: it has only the begin and end ids.  Texts are
encoded whole, one by one, so repeated rows give equal ids and an empty table
gives an empty one.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revsense.llm.merges import PairMerges
from revsense.llm.words import SortedHashes, large_binary, mix
from revsense.llm.work import extended, with_small_batches
from revsense.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
KNOWN_WORDS = 300_000     # words whose ids a task keeps; beyond them it starts anew
KNOWN_LENGTH = 32         # characters of the longest word that is kept
ROUND_WORDS = 50_000      # new words merged together


class PieceVocabulary:
    """Pieces of a model as arrays, with the rank of every pair that merges."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize("A  ﬁ ") != f"{MARK}A{MARK}{MARK}ﬁ{MARK}":
            raise ValueError("only models that leave the text as it is are supported")
        self.library, size = library, library.get_piece_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not special[i] and not library.is_byte(i)}
        if any(MARK in p.lstrip(MARK) for p in ids):
            raise ValueError("pieces that reach over a word's start are not supported")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        # Characters without a piece get numbers above the pieces; no pair holds them.
        self.by_character = np.arange(size, size + sys.maxunicode + 1)
        pairs, beside = [], set()
        for piece, i in ids.items():
            if len(piece) == 1:
                self.by_character[ord(piece)] = i
            beside.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, i))
        order = sorted(ids.values(), key=lambda i: -library.get_score(i))
        self.size, self.merges = size, PairMerges(size, np.array(pairs), np.array(order), max(map(len, ids)))
        # Characters that lie side by side in some piece; between others no merge is possible.
        self.beside = SortedHashes(np.sort(mix(np.array([ord(a) << 32 | ord(b) for a, b in beside], np.uint64))))
        # What each id stands for when decoding.
        spelled = [b"" if special[i] else bytes([int(p[3:5], 16)]) if library.is_byte(i)
                   else p.replace(MARK, " ").encode() for i, p in enumerate(names)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled = np.array([len(s) for s in spelled], np.int64)
        self.spelled_at = np.cumsum(self.spelled) - self.spelled
        self.known: dict[str, bytes] = {}

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with its leading spaces, as little-endian 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        if not len(codes):
            return [b""] * len(words)
        first = np.cumsum([0, *map(len, words)])
        # Parts of a word that no piece can join are merged each on its own.
        cut = np.ones(len(codes), bool)
        cut[1:] = ~self.beside.find(mix(codes[:-1] << np.uint64(32) | codes[1:]))[1]
        cut[first[:-1]] = True
        symbols, part = self.merges.merge(self.by_character[codes], np.cumsum(cut) - 1)
        word = (np.searchsorted(first, np.flatnonzero(cut), "right") - 1)[part]
        symbols, word = self._spell_unknown(symbols, word)
        bounds = (np.searchsorted(word, np.arange(len(words) + 1)) * 4).tolist()
        ids = symbols.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _spell_unknown(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, word
        encoded = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
        times = np.ones(len(symbols), np.int64)
        times[odd] = [len(b) for b in encoded]
        at = np.repeat(np.arange(len(symbols)), times)
        out = symbols[at]
        out[out >= self.size] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return out, word[at]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text without begin and end, as little-endian 32-bit integers."""
        split = [_words(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        found = [list(map(known.get, words)) for words in split]
        fresh = list({w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None})
        new: dict[str, bytes] = {}
        for k in range(0, len(fresh), ROUND_WORDS):
            some = fresh[k:k + ROUND_WORDS]
            new.update(zip(some, self.merge_words([f"{MARK}{w}".replace(" ", MARK) for w in some])))
        known.update((w, ids) for w, ids in new.items() if len(w) <= KNOWN_LENGTH)
        for words, ids in zip(split, found):
            yield b"".join([new[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids, as the library's ``decode`` gives it."""
        sizes = self.spelled[ids]
        shift = self.spelled_at[ids] - (np.cumsum(sizes) - sizes)
        text = self.spelling[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()
        if text[:1] == b" " and ids[sizes > 0][0] != self.byte_ids[32]:
            text = text[1:]  # the space that encoding puts before the first word
        try:
            text.decode()
        except UnicodeDecodeError:  # ids that no text encodes to
            return self.library.decode(ids.tolist()).encode()
        return text


def _words(text: str) -> list[str]:
    """Words of a text, each with the spaces before it but one."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " ":
        return [w[1:] for w in re.findall(" +[^ ]*", f" {text}")]
    return text.split(" ")


def read_model(folder: str | None = None) -> bytes:
    """The model file in a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


_loaded: dict[bytes, PieceVocabulary] = {}


def load(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model, built once in each Python process."""
    key = hashlib.sha256(model).digest()
    if key not in _loaded:
        _loaded[key] = PieceVocabulary(model)
    return _loaded[key]


def encoder(spark: SparkSession, model: bytes, digest: bool) -> Callable:
    """Task function that replaces the last column, a text, by its encoding.

    ``digest`` gives the number of ids and the SHA-256 of ids and decoded text,
    else the columns are the ids and the decoded text themselves.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(shared.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.begin, pieces.end))
        for batch in batches:
            at = 0
            for part in texts_within(large_binary(batch.column(batch.num_columns - 1))):
                rows = len(part)
                ids = [begin + x + end for x in pieces.encode(part)]
                decoded = [pieces.decode(np.frombuffer(x, "<u4")) for x in ids]
                kept = batch.slice(at, rows)
                n_tokens = pa.array([len(x) // 4 for x in ids], pa.int64())
                if digest:
                    out = [pa.array([hashlib.sha256(x).hexdigest() for x in col]) for col in (ids, decoded)]
                else:
                    values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                    out = [pa.ListArray.from_arrays(pa.array(bounds), values),
                           pa.array([x.decode() for x in decoded], pa.string())]
                names = ["ids_sha256", "decoded_sha256"] if digest else ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays([*kept.columns[:-1], n_tokens, *out],
                                                 [*kept.schema.names[:-1], "n_tokens", *names])
                at += rows
    return run


def texts_within(texts: pa.Array, size: int = 1 << 21) -> Iterator[list[str]]:
    """Consecutive texts, of at most ``size`` bytes together or one longer text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield [t.decode("utf-8", "replace") for t in texts.slice(at, end - at).to_pylist()]
        at = end


def encode_documents(docs: DataFrame, keep: list[str], model: bytes | None = None, digest: bool = False) -> DataFrame:
    """Encode ``text``: the columns ``keep``, ``n_tokens``, then ``ids`` and ``decoded`` or their digests."""
    out = "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, decoded string"
    return with_small_batches(docs).select(*keep, F.col("text").alias("__text")).mapInArrow(
        encoder(docs.sparkSession, model or read_model(), digest),
        extended(docs.select(*keep), f"n_tokens long, {out}"))


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids and digests of ids and decoded text of every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"), ["doc_id"], digest=True)
