"""Alarms, distinct and coordinated reviewers, misspellings and phrases against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revsense.operators.vocabulary import vocabulary_from_tables
from revsense.plans import trends, wording
from revsense.plans.prepare import clean_review_text
from revsense.sources import tables
from tests.oracle import assert_matches_oracle


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_alarms_equal_a_loop_over_days(spark, folder):
    days = defaultdict(lambda: defaultdict(list))
    for r in tables.scored_reviews(spark, folder).collect():
        if r.product_id:
            days[r.product_id][r.scored_at[:10]].append(r.predicted_label == "negative")
    # A product made up for the test: it turns bad, recovers and turns bad again.
    made_up = {"2026-01-01": [True] * 2, "2026-01-02": [False] * 9, "2026-01-03": [True], "2026-01-05": [True] * 4 + [False]}
    days["made-up"] = made_up
    want = set()
    for product, by_day in days.items():
        level = peak = 0.0
        alarm = turned = since = None
        for day, negative in sorted(by_day.items()):
            level = max(0.0, level + sum(negative) - len(negative) / 4)
            since = None if level == 0 else since or day
            if level >= 3 and alarm is None:
                alarm, turned = day, since
            peak = max(peak, level)
        want.add((product, peak, alarm, turned))
    store = tables.scored_reviews(spark, folder).select("product_id", "scored_at", "predicted_label")
    more = [("made-up", f"{day}T10:00:00", "negative" if x else "positive") for day, xs in made_up.items() for x in xs]
    got = trends.product_sentiment_alarms(store.union(spark.createDataFrame(more, store.schema)))
    assert set(map(tuple, got.collect())) == want
    assert next(w for w in want if w[0] == "made-up")[3] == "2026-01-03"


def test_alarms_match_oracle(spark, folder):
    assert_matches_oracle(trends.product_sentiment_alarms_job(spark, folder), folder, "product_sentiment_alarms")


def test_reviewers_are_estimated_from_summaries(spark, sf_medium, tmp_path):
    got = {(r.product_id, r.period): r.reviewers
           for r in trends.distinct_reviewers_by_period_job(spark, sf_medium, str(tmp_path)).collect()}
    rows = tables.food_reviews(spark, sf_medium).where("user_id is not null")
    want = defaultdict(set)
    for r in rows.select("product_id", "user_id", F.date_format("review_time", "yyyy").alias("year")).collect():
        want[r.product_id, r.year].add(r.user_id)
        want[r.product_id, "all"].add(r.user_id)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in want.items())
    # A new range of days needs the summaries only.
    between = trends.reviewers_between(spark.read.parquet(f"{tmp_path}/reviewers_by_day"), "2024-03-01", "2024-04-30")
    exact = rows.where("review_time >= '2024-03-01' and review_time < '2024-05-01'").groupBy("product_id").agg(
        F.count_distinct("user_id").alias("n"))
    near = between.join(exact, "product_id", "full").where("abs(reviewers - n) <= greatest(1, 0.05 * n)")
    assert near.count() == between.count() == exact.count()


def plain_strength(edges: set[tuple]) -> dict:
    """Take away the node with the fewest neighbours until none is left."""
    near = defaultdict(set)
    for user, product in edges:
        near["u", user].add(("p", product))
        near["p", product].add(("u", user))
    strength, k = {}, 0
    while near:
        node = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[node]))
        strength[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return {name: s for (kind, name), s in strength.items() if kind == "u"}


def test_coordinated_reviewers_equal_peeling(spark, folder):
    reviews = tables.food_reviews(spark, folder).select("user_id", "product_id")
    # A group made up for the test: five reviewers of the same four products.
    group = spark.createDataFrame([(f"u{i}", f"p{k}") for i in range(5) for k in range(4)] + [("u0", "alone"), (None, "p1")], reviews.schema)
    rows = reviews.union(group)
    edges = {(r.user_id, r.product_id) for r in rows.collect() if r.user_id is not None}
    degree = Counter(user for user, _ in edges)
    want = {(user, degree[user], strength) for user, strength in plain_strength(edges).items()}
    assert set(map(tuple, trends.coordinated_reviewers(rows).collect())) == want
    assert ("u0", 5, 4) in want


def test_values_of_neighbours_are_not_broadcast(spark):
    edges = spark.createDataFrame([("u1", "p1"), ("u2", "p1")], "user_id string, product_id string")
    values = spark.createDataFrame([("u1", 1), ("u2", 1)], "user_id string, value long")
    index = trends._h_index(edges, values, "user_id", "product_id")
    assert "Broadcast" not in index._jdf.queryExecution().executedPlan().toString()
    assert index.collect() == [("p1", 1)]


def within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_words_equal_brute_force(spark, folder):
    vocab = vocabulary_from_tables(spark, folder)
    reviews = tables.food_reviews(spark, folder).select("review_id", "text")
    # Misspellings made up for the test.
    reviews = reviews.union(spark.createDataFrame([(1, "delicius coffe"), (2, "cofee xcoffee"), (3, "coffee delicious " * 50)], reviews.schema))
    counts = Counter(w for r in clean_review_text(reviews, vocab).collect() for w in r.clean_text.split(" ") if w)
    want = set()
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if len(word) >= 4 and m >= 20 * n and within_one_edit(word, other)]
        if near:
            m, other = min(near)
            want.add((word, n, other, -m))
    assert set(map(tuple, wording.misspelt_words(reviews, vocab).collect())) == want
    assert {"delicius", "coffe", "cofee", "xcoffee"} <= {w[0] for w in want}


def test_characteristic_phrases_equal_plain_version(spark, folder):
    labeled = tables.labeled_splits(spark, folder)
    pairs = Counter()
    for r in labeled.select("clean_text").collect():
        words = [w for w in (r.clean_text or "").split(" ") if w]
        pairs.update(zip(words, words[1:]))
    first, second = Counter(), Counter()
    for (x, y), n in pairs.items():
        first[x] += n
        second[y] += n
    total = sum(pairs.values())
    want = {}
    for (x, y), a in pairs.items():
        b, c = first[x] - a, second[y] - a
        d = total - a - b - c
        cells = [(a, (a + b) * (a + c)), (b, (a + b) * (b + d)), (c, (a + c) * (c + d)), (d, (b + d) * (c + d))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if a >= 2 and a * total > (a + b) * (a + c) and score >= 10.83:
            want[x, y] = (a, score)
    got = {(r.first_word, r.second_word): (r.occurrences, r.score) for r in wording.characteristic_phrases(labeled).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == a and got[k][1] == pytest.approx(score) for k, (a, score) in want.items())
