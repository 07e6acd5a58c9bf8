"""Small tables of made-up documents."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, node string, copies string"


def words(seed: int, n: int, vocabulary: int = 4000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty and very long texts, repeated rows and ids."""
    base, passage = words(1, 400).split(), words(2, 80)
    edited = base.copy()
    edited[200] = "changed"
    texts = [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited)), (4, words(3, 100) + " " + passage),
        (5, passage + "\n" + words(4, 90)), (6, words(5, 60)), (7, None), (8, ""), (9, " \t\n"), (10, "one two"), (11, "one two"),
        (12, words(6, 30000)), (13, "echo " * 300), (None, words(7, 50)), (None, None), (14, words(8, 45)), (14, words(8, 45)),
        (15, words(9, 34)), (16, words(9, 34) + " end"), (17, "日本語 ünïcode   x y " * 20), (18, words(3, 100)[::-1])]
    return [(i, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", len(t or ""), "own", "own", "own")
            for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tables(odd_docs, no_docs, tmp_path_factory):
    """Folders with the odd documents and with none."""
    root = tmp_path_factory.mktemp("documents")
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{root}/{name}/documents.parquet")
    return str(root / "odd"), str(root / "none")
