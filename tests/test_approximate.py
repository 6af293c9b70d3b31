"""Approximate similarity checked against the exact measures on rows built here: planted item
groups with shared audiences plus random background ratings (all made up for the test)."""

import random

import pytest
from pyspark.sql import functions as F

from reclab.operators.approximate import minhash_neighbors, minhash_signatures, sampled_cosine
from reclab.operators.ratings import current_ratings
from reclab.operators.similarity import item_cosine, jaccard_matrix


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(11)
    rows = []
    for group in range(5):
        audience = range(group * 200, group * 200 + 150)
        for item in range(group * 10, group * 10 + 4):
            rows += [(u, item, float(rnd.randint(3, 5)), 1) for u in audience if rnd.random() < 0.9]
    rows += [(rnd.randrange(2000), rnd.randrange(50, 400), float(rnd.randint(1, 5)), 1)
             for _ in range(6000)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")


def test_sampled_cosine_is_close_above_threshold(planted):
    current = current_ratings(planted)
    exact = item_cosine(current)
    est = sampled_cosine(current, threshold=0.5).withColumnRenamed("sim", "est")
    high = exact.where("sim >= 0.5").join(est, ["item_a", "item_b"], "left").toPandas()
    assert len(high) >= 60
    rel = (high.est.fillna(0) - high.sim).abs() / high.sim
    assert (rel <= 0.2).mean() >= 0.9
    assert est.count() < exact.count()


def test_minhash_finds_planted_neighbours(planted):
    exact = jaccard_matrix(planted).where("sim >= 0.5").select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "sim")
    found = minhash_neighbors(planted, k=10).withColumnRenamed("sim", "est")
    both = exact.join(found, ["item_id", "neighbor_id"], "left").toPandas()
    assert len(both) >= 60
    assert both.est.notna().mean() >= 0.95
    hit = both[both.est.notna()]
    assert ((hit.est - hit.sim).abs() <= 0.2).all()


def test_minhash_lists_match_all_signature_pairs(spark):
    """Fifty items share the one user who holds them; the lists must be the same as from comparing
    every two signatures."""
    rnd = random.Random(4)
    rows = {(0, i) for i in range(100, 150)} | {(rnd.randrange(1, 12), rnd.randrange(60)) for _ in range(250)}
    df = spark.createDataFrame(sorted(rows), "user_id long, item_id long")
    minima = {r[0]: r[1:] for r in minhash_signatures(df, 8, 12345).collect()}
    expected = set()
    for item, own in minima.items():
        agree = {other: [x == y for x, y in zip(own, theirs)] for other, theirs in minima.items()}
        near = sorted((-sum(same) / 8, other) for other, same in agree.items() if other != item
                      and any(same[b] and same[b + 1] for b in range(0, 8, 2)))
        expected |= {(item, rank, other, -sim) for rank, (sim, other) in enumerate(near[:5], 1)}
    assert {tuple(r) for r in minhash_neighbors(df, k=5, hashes=8, bands=4).collect()} == expected
