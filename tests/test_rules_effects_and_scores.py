"""Association rules, fair item scores, running totals, word vectors and streamed sample scores against direct
calculations on small tables made up here."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reclab.operators.effects import fair_scores
from reclab.operators.ranking import totals_before
from reclab.operators.word_vectors import context_strengths, mean_vectors, word_vectors
from reclab.plans.baskets import association_rules, frequent_item_sets

PAIRS = "user_id long, item_id long"


def test_rules_equal_counting_every_set(spark):
    rng = np.random.default_rng(1)
    baskets = {u: {i for i in range(2, 14) if rng.random() < (0.7 if i % 3 == u % 3 else 0.25)} | {1}
               for u in range(40)}
    table = spark.createDataFrame([(u, i) for u, b in baskets.items() for i in b], PAIRS)
    sets = {}
    for size in range(1, 13):
        for items in combinations(range(1, 14), size):
            users = sum(set(items) <= basket for basket in baskets.values())
            if users >= 8:
                sets[items] = users
    assert max(map(len, sets)) >= 4
    found = frequent_item_sets(table, 8)
    assert {tuple(r["items"]): r["users"] for r in found.collect()} == sets
    rules = {}
    for items, users in sets.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != c)
            if users / sets[rest] >= 0.6:
                rules[",".join(map(str, rest)), c] = (
                    users, users / sets[rest], users / sets[rest] / (sets[(c,)] / 40))
    got = {(r[0], r[1]): r[2:] for r in association_rules(found, 40, 0.6).collect()}
    assert got.keys() == rules.keys()
    assert all(got[k] == pytest.approx(rules[k]) for k in rules)


def test_no_frequent_set(spark):
    for rows in ([], [(1, 1), (2, 2)]):
        sets = frequent_item_sets(spark.createDataFrame(rows, PAIRS), 2)
        assert sets.collect() == association_rules(sets, len(rows)).collect() == []


def test_fair_scores_minimise_the_damped_errors(spark):
    rng = np.random.default_rng(2)
    rows = [(u, i, float(rng.integers(1, 11)) / 2) for u in range(30) for i in range(12)
            if i == 0 or rng.random() < 0.3]
    mean = np.mean([r for _, _, r in rows])
    # One equation for each rating and one for each damped effect.
    a, b = np.zeros((len(rows) + 42, 42)), np.zeros(len(rows) + 42)
    for n, (u, i, r) in enumerate(rows):
        a[n, u] = a[n, 30 + i] = 1
        b[n] = r - mean
    a[len(rows):] = np.eye(42) * np.sqrt(10)
    effects = np.linalg.lstsq(a, b, rcond=None)[0]
    table = spark.createDataFrame(rows, PAIRS + ", rating double")
    got = {r["item_id"]: r for r in fair_scores(table).collect()}
    for i in range(12):
        own = [r for _, item, r in rows if item == i]
        assert (got[i]["ratings"], got[i]["mean_rating"]) == (len(own), pytest.approx(np.mean(own)))
        assert got[i]["fair_score"] == pytest.approx(mean + effects[30 + i], abs=1e-9)
    assert fair_scores(table.limit(0)).collect() == []
    assert [r["fair_score"] for r in fair_scores(table.where("item_id = 0").withColumn(
        "rating", F.lit(3.0))).collect()] == [3.0]


def test_totals_of_a_key_over_many_ranges(spark):
    rows = [("hot", t, t % 5) for t in range(0, 400, 2)] + [("a", 3, 1), ("a", 7, 2), ("z", 1, 9)]
    table = spark.createDataFrame(rows, "k string, t long, n long")
    for ranges in (1, 7):
        got = {(r["k"], r["t"]): (r["before_n"], r["before_t"])
               for r in totals_before(table, ["k"], "t", ["n"], ranges).collect()}
        assert len(got) == len(rows)
        for k, t, _ in rows:
            earlier = [(at, n) for key, at, n in rows if key == k and at < t]
            assert got[k, t] == (sum(n for _, n in earlier), max((a for a, _ in earlier), default=None))
    assert totals_before(table.limit(0), ["k"], "t", ["n"]).collect() == []


def test_rows_of_one_time_keep_their_columns_and_do_not_count_for_each_other(spark):
    rows = [("a", 1, 2, "x"), ("a", 1, 3, "y"), ("a", 2, 5, "z"), ("b", 1, 7, "x")]
    table = spark.createDataFrame(rows, "k string, t long, n long, name string")
    for ranges in (1, 3):
        got = totals_before(table, ["k"], "t", ["n"], ranges, kept=["name", "n"])
        assert sorted(map(tuple, got.collect())) == [
            ("a", 1, "x", 2, 0, None), ("a", 1, "y", 3, 0, None), ("a", 2, "z", 5, 5, 1),
            ("b", 1, "x", 7, 0, None)]


def test_context_strengths_count_words_near_each_other(spark):
    texts = [["a", "b", "a", "c"], ["b", "b"], ["c"], []]
    counts = {}
    for text in texts:
        for i, a in enumerate(text):
            for b in text[i + 1:i + 3]:
                for pair in {(a, b), (b, a)}:
                    counts[pair] = counts.get(pair, 0) + 1
    sizes = {w: sum(n for (a, _), n in counts.items() if a == w) for w in "abc"}
    expected = {pair: np.log(n * sum(sizes.values()) / (sizes[pair[0]] * sizes[pair[1]]))
                for pair, n in counts.items()}
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    got = {(r["word"], r["context"]): r["strength"] for r in context_strengths(docs, 2).collect()}
    assert got == pytest.approx({pair: s for pair, s in expected.items() if s > 0})


def test_words_of_one_topic_get_similar_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(n, [f"{n % 2}-{w}" for w in rng.integers(0, 8, 12)]) for n in range(120)]
    docs = spark.createDataFrame(rows + [(120, ["alone"]), (121, [])], "id long, tokens array<string>")
    table = word_vectors(docs)
    words = {r["word"]: np.array(r["vector"]) for r in table.collect()}
    assert len(words) == 17 and not words["alone"].any()

    def cosine(a, b):
        return words[a] @ words[b] / np.linalg.norm(words[a]) / np.linalg.norm(words[b])

    same = [cosine(f"{t}-{a}", f"{t}-{b}") for t in (0, 1) for a in range(8) for b in range(a)]
    other = [cosine(f"0-{a}", f"1-{b}") for a in range(8) for b in range(8)]
    assert np.mean(same) > np.mean(other) + 0.5
    means = {r["id"]: r["vector"] for r in mean_vectors(docs, table, "id").collect()}
    assert len(means) == 122 and means[121] == [0.0, 0.0, 0.0]
    assert np.allclose(means[5], np.mean([words[w] for w in rows[5][1]], axis=0))
    assert word_vectors(docs.where("id > 119")).collect()[0]["vector"] == [0.0, 0.0, 0.0]
    assert word_vectors(docs.limit(0)).collect() == []
