"""Small worked cases for the similarity and recommendation operators, and properties checked
against brute-force set arithmetic on random inputs. All inputs are made up for the tests."""

import itertools
import math
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from reclab.operators import similarity as sm
from reclab.operators.ratings import current_ratings, filter_item_support
from reclab.plans.genres import genre_rating_report

RATINGS = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 20, 5.0),
           (3, 40, 1.0), (4, 10, 2.0)]
EVENTS = [(1, 10, 100), (1, 20, 200), (1, 10, 300), (2, 10, 100), (2, 20, 100), (2, 30, 500),
          (2, 30, 500), (3, 30, 50)]


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double")


def as_dict(df, key=("item_a", "item_b"), value="sim"):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_smoothed_jaccard_default_filter(ratings):
    got = as_dict(sm.smoothed_jaccard(ratings))
    expected = {(10, 20): 2 / 103, (10, 30): 1 / 102, (20, 30): 1 / 103, (20, 40): 1 / 103}
    expected.update({(b, a): v for (a, b), v in expected.items()})
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_smoothed_jaccard_without_filter(ratings):
    got = as_dict(sm.smoothed_jaccard(ratings, None, None))
    assert got[(10, 20)] == pytest.approx(2 / 104)
    assert got[(10, 30)] == pytest.approx(1 / 103)
    assert got[(40, 20)] == pytest.approx(1 / 103)


def test_exact_jaccard_and_cosine(ratings):
    jac = as_dict(sm.jaccard_matrix(ratings))
    assert jac[(10, 20)] == pytest.approx(2 / 4)
    assert jac[(30, 10)] == pytest.approx(1 / 3)
    assert (10, 40) not in jac
    cos = as_dict(sm.item_cosine(current_ratings(ratings.withColumn("ts", F.lit(1)))))
    assert cos[(10, 20)] == pytest.approx(0.556198, abs=1e-6)
    assert cos[(10, 30)] == pytest.approx(0.745356, abs=1e-6)
    assert cos[(20, 30)] == pytest.approx(0.486664, abs=1e-6)
    assert cos[(40, 20)] == pytest.approx(0.811107, abs=1e-6)
    assert (10, 40) not in cos


def test_jaccard_top_k_pads_with_zero_scores(spark, ratings):
    top = sm.jaccard_top_k(ratings, k=3).collect()
    lists = {}
    for r in top:
        lists.setdefault(r["item_id"], []).append((r["rank"], r["neighbor_id"], r["sim"]))
    assert [n for _, n, _ in sorted(lists[40])] == [20, 10, 30]
    assert sorted(lists[40])[1][2] == 0.0
    assert [n for _, n, _ in sorted(lists[10])] == [20, 30, 40]


def test_directed_counts_and_scores(spark):
    events = spark.createDataFrame(EVENTS, "user_id long, item_id long, ts long")
    counts = as_dict(sm.directed_cooccurrence(events), value="n")
    assert counts == {(10, 10): 1, (10, 20): 2, (20, 10): 2, (10, 30): 1, (20, 30): 1,
                      (30, 10): 0, (30, 20): 0}
    sims = as_dict(sm.directed_similarity(events), key=("item_id", "neighbor_id"))
    assert sims[(10, 10)] == pytest.approx(1 / (2 + 1000))
    assert sims[(10, 20)] == pytest.approx(2 / (2 + 1000))
    assert sims[(10, 30)] == pytest.approx(1 / (math.sqrt(2) + 1000))
    assert sims[(30, 20)] == 0.0


def _random_ratings(seed, users=40, items=15):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        for _ in range(rnd.choice([1, 2, 3, 5, 8, 60])):
            rows.append((u, rnd.randrange(items), float(rnd.randint(1, 10)) / 2))
    return rows


def test_symmetrize_is_idempotent(spark):
    edges = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.5), (1, 3, 0.2), (3, 1, 0.4), (4, 1, 0.2)],
                                  "item_id long, neighbor_id long, sim double")
    once = sm.symmetrize_neighbors(edges)
    twice = sm.symmetrize_neighbors(once.drop("rank"))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {(r["item_id"], r["neighbor_id"], r["sim"]) for r in once.collect()} == {
        (1, 2, 0.5), (2, 1, 0.5), (1, 3, 0.2), (3, 1, 0.2), (1, 3, 0.4), (3, 1, 0.4),
        (4, 1, 0.2), (1, 4, 0.2)}


@pytest.mark.parametrize("value", [None, "rating"])
def test_pairs_of_ids_beyond_32_bits(spark, value):
    baskets = {1: [1, 2, -(1 << 31)], 2: [1, 2, (1 << 31) - 1], 3: [1, 2, 1 << 31], 4: [2, -(1 << 40), 1 << 40]}
    df = spark.createDataFrame([(u, i, 2.0) for u, items in baskets.items() for i in items],
                               "user_id long, item_id long, rating double")
    expected = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    found = sm.pair_statistics(df, value).collect()
    assert {(r.item_a, r.item_b): r.c for r in found} == expected
    assert value is None or all(r.dot == 4.0 * r.c for r in found)


def test_similarities_with_heavy_users_equal_plain_ones(spark, monkeypatch):
    df = spark.createDataFrame(sorted({(u, i): (u, i, r) for u, i, r in _random_ratings(5)}.values()),
                               "user_id long, item_id long, rating double")
    plain = [as_dict(measure(df)) for measure in (sm.jaccard_matrix, sm.item_cosine)]
    monkeypatch.setattr(sm, "user_slices", partial(sm.user_slices, slice_rows=5))
    apart = [as_dict(measure(df)) for measure in (sm.jaccard_matrix, sm.item_cosine)]
    assert all(plain) and apart == [pytest.approx(scores) for scores in plain]


def test_user_cosine_with_hot_items_in_slices(spark):
    rng = random.Random(3)
    schema = "user_id long, item_id long, rating double"
    users = spark.createDataFrame(sorted({(u, i): (u, i, float(rng.randint(1, 5))) for u in range(200)
                                          for i in [1, rng.randint(2, 9)]}.values()), schema)
    probes = spark.createDataFrame([(900 + p, i, float(i)) for p in range(3) for i in (1, 2 + p)], schema)
    whole, cut = (sorted((r["newcomer_id"], r["user_id"], round(r["sim"], 12), r["common"])
                         for r in sm.user_cosine(probes, users, slice_rows=rows).collect())
                  for rows in (10_000, 20))
    assert whole == cut and len(cut) == 600


def test_user_cosine_sums_terms_where_the_user_lies(spark):
    rng = random.Random(4)
    schema = "user_id long, item_id long, rating double"
    users = spark.createDataFrame(sorted({(u, i): (u, i, float(rng.randint(1, 5))) for u in range(100)
                                          for i in [1, rng.randint(2, 9)]}.values()), schema)
    probes = spark.createDataFrame([(900 + p, i, float(i)) for p in range(3) for i in (1, 2 + p)], schema)

    def rows(found):
        return sorted((r["newcomer_id"], r["user_id"], round(r["sim"], 12), r["common"])
                      for r in found.collect())

    near = sm.user_cosine(probes, users, terms_per_part=20)
    assert "hashpartitioning(newcomer_id#" not in near._jdf.queryExecution().toString()
    spark.conf.set("spark.reclab.broadcastMaxRows", "1")
    try:
        joined = [rows(sm.user_cosine(probes, users, slice_rows=n)) for n in (10_000, 20)]
    finally:
        spark.conf.unset("spark.reclab.broadcastMaxRows")
    assert joined == [rows(near)] * 2 and len(joined[0]) == 300


def test_pairs_are_added_up_where_they_are_made(spark, ratings):
    current = current_ratings(ratings.withColumn("ts", F.lit(1)))
    for found in (sm.item_cooccurrence(ratings), sm.jaccard_matrix(ratings), sm.item_cosine(current)):
        assert "hashpartitioning(item_a#" not in found._jdf.queryExecution().toString()
        assert found.count() == 8


def test_rows_of_popular_items_are_not_sorted(spark, ratings, scratch):
    ratings.withColumn("ts", F.lit(0)).write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([(10, "A", "x|y"), (20, "B", "")], "item_id long, title string, genres string"
                          ).write.parquet(f"{scratch}/movies.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, report = filter_item_support(ratings, 1, 2), genre_rating_report(spark, scratch)
        for found in (few, report):
            assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        assert sorted(r.item_id for r in few.collect()) == [30, 40]
        assert {(r.genre, r.ratings) for r in report.collect()} == {
            ("x", 3), ("y", 3), ("(no genres listed)", 3), (None, 6)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
