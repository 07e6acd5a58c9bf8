"""Token counts and merges against the tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from revsense.llm import pieces, token_counts

LETTERS = "etaoinshrdlucmfwygpbvkxqjz"


def long_words() -> list[str]:
    """Texts without a space, made up for the test."""
    draw = random.Random(5)
    chosen = "".join(draw.choices(LETTERS, weights=range(26, 0, -1), k=60_000))
    return [chosen, "a" * 20_001, "=" * 9_999, "日本語の文章には空白がない" * 3_000, "ab" * 5_000 + "…" * 500,
            "".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(20_000))]


def test_long_words_encode_as_the_library_does():
    vocabulary = pieces.load(pieces.read_model())
    for text, ids in zip(long_words(), vocabulary.encode(long_words())):
        assert np.frombuffer(ids, "<u4").tolist() == vocabulary.library.encode(text)
    assert max(map(len, vocabulary.known), default=0) <= pieces.KNOWN_LENGTH


@pytest.fixture(scope="module")
def counter():
    return token_counts.load(token_counts.read_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(token_counts.read_tokenizer().decode())


def test_counts_equal_the_library(counter, library):
    draw = random.Random(6)
    every = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["", " ", "don't  we'll\n\n x", "a<|endoftext|><|endoftext|> b", "<|endoftext", "½ ٣٤ 12,5 %", "\t \n" * 50, *long_words()]
    texts += ["".join(chr(draw.choice(every)) if draw.random() < 0.6 else draw.choice("ab1 .\n'") for _ in range(300))
              for _ in range(40)]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_whole_tokens_are_single_tokens(counter, library):
    for text in random.Random(7).sample(sorted(counter.whole), 2000):
        assert len(library.encode(text, add_special_tokens=False).ids) == 1


def test_every_document_is_counted(spark, odd_docs, odd_rows, no_docs, library):
    got = token_counts.count_tokens(odd_docs, ["doc_id", "copies"]).collect()
    want = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in odd_rows]
    key = repr
    assert sorted([(r.doc_id, r.n_bytes, r.n_tokens) for r in got], key=key) == sorted(want, key=key)
    assert all(r.over_limit == (r.n_tokens > 512) and r.copies == "own" for r in got)
    assert token_counts.count_tokens(no_docs, ["doc_id"]).count() == 0


def test_other_tokenizers_are_refused():
    file = token_counts.read_tokenizer().replace(b'"use_regex": true', b'"use_regex": false').replace(
        b'"use_regex":true', b'"use_regex":false')
    with pytest.raises(ValueError):
        token_counts.TokenCounter(file)
