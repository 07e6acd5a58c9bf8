"""The encoder gives the library's ids and text back, on made-up and random texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from revsense.llm.pieces import encode_documents, encoding_digests, load, read_model


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model())


ODD = ["", " ", "   ", "a", " a", "a  b ", "\n", "\ta\r\n b", "x▁ y", "aaaaaaaaaaaaaaaaaaaaaaa", "<s>hi</s><0x41>",
       "ﬁ²\x00​éé", "梦梦\U0001f600\U0001f600", "1234567890" * 50, "ab" * 3000, " " * 1000 + "b" + " " * 77,
       "======------======" * 20, "กำ" * 40]


def check(library, texts):
    pieces = load(read_model())
    for text, ids in zip(texts, pieces.encode(texts)):
        want = library.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert pieces.decode(np.array(want, np.int64)).decode() == library.decode(want)


def test_odd_texts(library):
    check(library, ODD)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("ab e▁tshni .,-=\n0"), st.characters(exclude_categories=["Cs"])), max_size=60), max_size=8))
def test_random_texts(library, texts):
    check(library, texts)


@given(st.lists(st.integers(3, 31999), max_size=12))
@settings(max_examples=100, deadline=None)
def test_any_ids_decode_as_in_the_library(library, ids):
    assert load(read_model()).decode(np.array(ids, np.int64)).decode() == library.decode(ids)


def test_whole_tables(spark, library, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        want = []
        for row in docs:
            ids = library.encode(row.text or "", add_bos=True, add_eos=True)
            want.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(library.decode(ids).encode()).hexdigest()))
        got = [tuple(r) for r in encoding_digests(spark, tables).collect()]
        key = lambda r: tuple(map(str, r))
        assert sorted(got, key=key) == sorted(want, key=key)


def test_ids_and_text_with_extra_columns(spark, library):
    docs = spark.createDataFrame([(1, "one  two", "x"), (1, None, None)], "n_tokens_before long, text string, ids_of string")
    rows = encode_documents(docs, ["n_tokens_before", "ids_of"]).collect()
    assert rows[0].ids == library.encode("one  two", add_bos=True, add_eos=True)
    assert rows[0].decoded == "one  two" and rows[1].decoded == "" and rows[1].ids == [1, 2]
    assert encode_documents(docs.limit(0), ["ids_of"]).count() == 0
