"""Property tests: Spark results against brute-force Python versions of the rules."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revsense.functions.text import NOUN_ENDINGS
from revsense.operators import splitting
from revsense.operators.cleaning import clean_corpus
from revsense.operators.vocabulary import Vocabulary
from revsense.plans import messages, reports

def _settings(examples: int):
    return settings(max_examples=examples, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

STOP = ("the", "of", "is", "not", "no", "a", "and", "don", "t", "s", "can", "it")
NOUNS = ("berry", "box", "can", "tea", "mouse", "loaf", "dish", "glass", "church", "city", "wolf", "man")
EXCEPTIONS = {"mice": "mouse", "men": "man"}
VOCAB = Vocabulary(STOP, (), NOUNS, EXCEPTIONS)


def brute_lemma(word):
    if word in EXCEPTIONS:
        candidates = [word, EXCEPTIONS[word]]
    else:
        candidates = [word] + [word[:len(word) - len(e)] + r for e, r in NOUN_ENDINGS if word.endswith(e)]
    known = [c for c in candidates if c in NOUNS]
    return min(known, key=len) if known else word


def brute_clean(text):
    if text is None:
        return ""
    text = re.sub(r"<[^>\n]*>", "", text)
    text = "".join(ch for ch in text if ("a" <= ch.lower() <= "z" and ch.isascii()) or ch.isspace())
    words = [w for w in text.lower().split() if w not in STOP]
    return " ".join(brute_lemma(w) for w in words)


# Words and characters chosen to hit markup, whitespace kinds, stop words,
# irregular and regular plurals, accents and punctuation.
PIECES = st.sampled_from([
    "The", "BOXES", "berries", "cans", "mice", "men", "loaves", "dishes", "glasses", "churches",
    "cities", "wolves", "tea", "don't", "it's", "café", "100%", "<br />", "<a href='x'>", "</a>",
    "<b\nc>", "<b\rc>", "&amp;", " ", "  ", "\t", "\n", "\r\n", " ", " ", " ", "\x1c",
    "\x85", "​", "!", ",", "é", "漢字", "😀", "x", "not", "of",
])
TEXTS = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=12).map("".join),
                           st.text(max_size=30)), min_size=1, max_size=40)


@_settings(15)
@given(texts=TEXTS)
def test_cleaning_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.clean_text for r in clean_corpus(df, VOCAB).collect()}
    for i, text in enumerate(texts):
        assert got[i] == brute_clean(text), repr(text)
        assert re.fullmatch(r"([a-z]+( [a-z]+)*)?", got[i])


@_settings(6)
@given(counts=st.lists(st.integers(min_value=1, max_value=40), min_size=0, max_size=60),
       hot=st.integers(min_value=0, max_value=400))
def test_exact_split_sizes_and_order_independence(spark, counts, hot):
    rows = [(k,) for k, c in enumerate(counts) for _ in range(c)] + [(-1,)] * hot
    df = spark.createDataFrame(rows, "review_id long")
    n = len(rows)
    a = splitting.exact_split(df, ["review_id"]).collect()
    b = splitting.exact_split(df.repartition(3), ["review_id"]).collect()
    assert sorted(a) == sorted(b)
    holdout = math.ceil(n / 5)
    test = math.ceil(holdout / 2)
    sizes = {"train": n - holdout, "val": holdout - test, "test": test}
    got = {s: sum(1 for r in a if r.split == s) for s in sizes}
    assert got == sizes
    assert sorted(r.review_id for r in a) == sorted(r[0] for r in rows)


def brute_decode(payload):
    if payload is None:
        return "empty", None
    try:
        value = json.loads(payload)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "malformed", None

    def number(key):
        raw = value[key]
        if raw is None or isinstance(raw, (bool, dict, list)):
            return None
        try:
            number = float(raw)
        except (TypeError, ValueError):
            return None
        return number if math.isfinite(number) else None

    for key, reason in (("label", "bad_label"), ("Score", "bad_score")):
        if key in value and number(key) is None:
            return reason, None
    return None, (number("label") if "label" in value else 0.0, number("Score") if "Score" in value else 0.0)


NUMBERS = st.one_of(st.none(), st.integers(-3, 9), st.floats(allow_nan=True, allow_infinity=True),
                    st.sampled_from(["2", " 1 ", "abc", "", "1e1", "nan"]))
PAYLOADS = st.one_of(
    st.none(),
    st.sampled_from(["oops", "[1]", "null", '{"Id": "1", "', "{}", '"text"', "{} x"]),
    st.fixed_dictionaries({}, optional={"label": NUMBERS, "Score": NUMBERS, "Id": st.text(max_size=5),
                                        "clean_text": st.one_of(st.none(), st.text(max_size=10))}).map(json.dumps),
)


@_settings(12)
@given(payloads=st.lists(PAYLOADS, min_size=1, max_size=15))
def test_decoding_matches_python_json(spark, payloads):
    rows = [(0, i, None, p) for i, p in enumerate(payloads)]
    got = messages.decode_records(spark.createDataFrame(
        rows, "partition_id int, msg_offset bigint, sent_at timestamp, payload string")).collect()
    by_offset = {r.msg_offset: r for r in got}
    for i, payload in enumerate(payloads):
        reason, numbers = brute_decode(payload)
        row = by_offset[i]
        assert row.reason == reason, payload
        if numbers is not None:
            assert (row.label, row.score) == numbers, payload


LABELS = st.sampled_from(["positive", "neutral", "negative", "unknown", "Positive", ""])


@_settings(8)
@given(rows=st.lists(st.tuples(st.sampled_from(["P1", "P2", ""]), LABELS, LABELS,
                               st.sampled_from(["2026-01-01T00:00:00", "2026-01-02T10:00:00.5",
                                                "2026-02-01T23:59:59.999999"])), max_size=30))
def test_report_totals_agree(spark, rows):
    data = [(str(i), f"r{i}", p, "u", 1.0, "t", real, pred, ts) for i, (p, real, pred, ts) in enumerate(rows)]
    store = spark.createDataFrame(data, "oid string, review_id string, product_id string, user_id string, "
                                        "score double, text string, real_label string, predicted_label string, "
                                        "scored_at string")
    totals = reports.sentiment_totals(store).first()
    daily = reports.daily_sentiment(store).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    pivot = reports.daily_sentiment_pivot(store).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("positive", "neutral", "negative")]).first()
    assert totals.total == daily == len(rows)
    assert (pivot.positive, pivot.neutral, pivot.negative) == (totals.positive, totals.neutral, totals.negative)
    per_product = reports.product_sentiment_all(store).agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    assert per_product == len(rows)
