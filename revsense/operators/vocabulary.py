"""Stop-word lists and the noun lexicon as constants of the cleaning expression.

Both hold the words of a language and don't grow with the reviews: a few hundred stop
words, and about 120,000 nouns for English.  They are fetched once, and cleaning a
corpus of any size then needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import CLEANING_LIST, MODEL_LIST
from revsense.sources import tables


@dataclass(frozen=True)
class Vocabulary:
    """The word tables the cleaning and the model use."""

    cleaning_stop_words: tuple[str, ...]
    model_stop_words: tuple[str, ...]
    nouns: tuple[str, ...]
    exceptions: dict[str, str] = field(default_factory=dict)


def stop_words(word_lists: DataFrame, list_name: str) -> tuple[str, ...]:
    rows = word_lists.where(F.col("list_name") == list_name).select("word").collect()
    return tuple(sorted({r.word for r in rows if r.word is not None}))


def all_stop_words(word_lists: DataFrame) -> dict[str, tuple[str, ...]]:
    """Every list of the word_lists table, from one scan."""
    rows = word_lists.select("list_name", "word").collect()
    lists: dict[str, set[str]] = {}
    for r in rows:
        if r.word is not None and r.list_name is not None:
            lists.setdefault(r.list_name, set()).add(r.word)
    return {name: tuple(sorted(words)) for name, words in lists.items()}


def noun_tables(lexicon: DataFrame) -> tuple[tuple[str, ...], dict[str, str]]:
    """Known nouns and the irregular forms with their lemmas.

    Irregular forms are not nouns in their own right: a form such as 'mice'
    is only a way to reach its lemma 'mouse'.
    """
    rows = lexicon.select("word", "lemma", "kind").collect()
    nouns = tuple(sorted({r.word for r in rows if r.kind == "noun" and r.word}))
    exceptions = {r.word: r.lemma for r in sorted(rows, key=lambda r: (r.word or "", r.lemma or ""))
                  if r.kind == "exception" and r.word and r.lemma}
    return nouns, exceptions


def load_vocabulary(word_lists: DataFrame, lexicon: DataFrame | None) -> Vocabulary:
    nouns, exceptions = noun_tables(lexicon) if lexicon is not None else ((), {})
    lists = all_stop_words(word_lists)
    return Vocabulary(
        cleaning_stop_words=lists.get(CLEANING_LIST, ()),
        model_stop_words=lists.get(MODEL_LIST, ()),
        nouns=nouns,
        exceptions=exceptions,
    )


def vocabulary_from_tables(spark: SparkSession, tables_dir: str, with_lexicon: bool = True) -> Vocabulary:
    lex = tables.lexicon(spark, tables_dir) if with_lexicon else None
    return load_vocabulary(tables.word_lists(spark, tables_dir), lex)
