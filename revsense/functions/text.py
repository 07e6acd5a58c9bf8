"""Column expressions for review text.

Every function here returns a native Spark ``Column``; nothing calls back into
Python per row, so the whole cleaning chain runs in the JVM.  Word lists are
compiled into hash-set lookups (``InSet``).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.split()`` and ``re``'s ``\s`` treat as whitespace:
# TAB to CR, the four information separators U+001C to U+001F, NEXT LINE
# U+0085, and the Unicode space, line and paragraph separators (Zs, Zl, Zp).
WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A markup span: from '<' to the next '>' without crossing a line feed
# (a carriage return may lie inside).
MARKUP_PATTERN = r"<[^>\n]*>"

# Noun endings tried when a word has no listed irregular form, in order:
# (ending, replacement).
NOUN_ENDINGS = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """Null becomes ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def strip_markup(c: Column | str) -> Column:
    """Delete each shortest '<...>' span that holds no line feed."""
    return F.regexp_replace(_col(c), MARKUP_PATTERN, "")


def keep_letters(c: Column | str) -> Column:
    """Delete every character that is neither an ASCII letter nor whitespace."""
    return F.regexp_replace(_col(c), f"[^a-zA-Z{WHITESPACE_CLASS}]", "")


def split_words(c: Column | str) -> Column:
    """Lower-case and split on runs of whitespace; '' gives no words.

    Meant for text that ``keep_letters`` has reduced to letters and
    whitespace, where the words are exactly the runs of letters.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z]+"), 0)


def drop_words(words: Column, stop_words: Iterable[str]) -> Column:
    """Remove listed words, keeping order and repeats."""
    listed = sorted(set(stop_words))
    if not listed:
        return words
    return F.filter(words, lambda w: ~w.isin(listed))


def rule_candidates(word: str, exceptions: Mapping[str, str]) -> list[str]:
    """The lemma candidates of one word, in order (see ``noun_lemma``)."""
    if word in exceptions:
        return [word, exceptions[word]]
    return [word] + [word[:len(word) - len(ending)] + replacement
                     for ending, replacement in NOUN_ENDINGS if word.endswith(ending)]


def lemma_changes(nouns: Iterable[str], exceptions: Mapping[str, str]) -> dict[str, str]:
    """Every word whose noun lemma differs from itself, with that lemma.

    A word can only change if it is an irregular form or one of the rule's
    endings turns it into a known noun, so the candidates are found by running
    each rule backwards from each noun.  Their lemmas are then worked out by
    the rule itself.  The table is bounded by the lexicon size times the
    number of endings, whatever the corpus.
    """
    noun_set = set(nouns)
    words = set(exceptions)
    for noun in noun_set:
        for ending, replacement in NOUN_ENDINGS:
            if noun.endswith(replacement):
                words.add(noun[:len(noun) - len(replacement)] + ending)
    changes = {}
    for word in sorted(words):
        known = [c for c in rule_candidates(word, exceptions) if c in noun_set]
        lemma = min(known, key=len) if known else word
        if lemma != word:
            changes[word] = lemma
    return changes


def noun_lemma(word: Column, nouns: Iterable[str], exceptions: Mapping[str, str]) -> Column:
    """The noun lemma of one word.

    Candidates are the word and its listed irregular base when it has one,
    otherwise the word and each form with one ending replaced
    (``NOUN_ENDINGS``).  The shortest candidate that is a known noun wins,
    the earlier one on ties; with none, the word stays as it is.

    The words this changes are precomputed by ``lemma_changes``.  They are a single
    constant of the plan, divided by a hash of the word into maps of about two
    entries each, so planning doesn't slow down with the lexicon, nor does the lookup.
    """
    changes = lemma_changes(nouns, exceptions)
    if not changes:
        return word
    size = max(1, len(changes) // 2)
    maps: list[dict[str, str]] = [{} for _ in range(size)]
    for changed, lemma in changes.items():
        maps[crc32(changed.encode()) % size][changed] = lemma
    constant = F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")
    own = F.get(constant, (F.crc32(word.cast("binary")) % size).cast("int"))
    return F.coalesce(F.try_element_at(own, word), word)


def lemmatize_words(words: Column, nouns: Iterable[str], exceptions: Mapping[str, str]) -> Column:
    """Replace each word of an array with its noun lemma."""
    noun_list = sorted(set(nouns))
    exception_items = dict(exceptions)
    return F.transform(words, lambda w: noun_lemma(w, noun_list, exception_items))


def clean_text(c: Column | str, cleaning_stop_words: Iterable[str],
               nouns: Iterable[str], exceptions: Mapping[str, str]) -> Column:
    """The full cleaning of a review body.

    Null becomes ''; markup spans and non-letters are deleted; the rest is
    lower-cased and split on whitespace; stop words are dropped; each word is
    replaced by its noun lemma; words are joined with single spaces.
    """
    words = cleaning_words(c, cleaning_stop_words)
    return F.array_join(lemmatize_words(words, nouns, exceptions), " ")


def cleaning_words(c: Column | str, cleaning_stop_words: Iterable[str]) -> Column:
    """Words of a review body just before lemmatization."""
    letters = keep_letters(strip_markup(text_or_empty(c)))
    return drop_words(split_words(letters), cleaning_stop_words)


def sanitize_for_csv(c: Column | str) -> Column:
    """Delete double quotes and turn each CR and LF into a space."""
    return F.translate(F.regexp_replace(_col(c), '"', ""), "\r\n", "  ")


def text_preview(c: Column | str, width: int = 150) -> Column:
    """First ``width`` characters followed by '...'; '' for null or ''."""
    col = _col(c)
    return (F.when(col.isNull() | (F.length(col) == 0), F.lit(""))
            .otherwise(F.concat(F.substring(col, 1, width), F.lit("..."))))
