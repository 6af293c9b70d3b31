"""Metrics against brute force, ranking helpers, reproducible splits and laws of the fitted
models. Rows are built here or read from the smallest data folder."""

import math
import os
import random

import numpy as np
import pytest

from reclab.operators import metrics
from reclab.operators.ranking import ordinal_positions
from reclab.operators.splits import keyed_split
from reclab.plans import measurements, survey


def test_roc_auc_matches_pair_counting(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 9)), float(rnd.random() < 0.4)) for _ in range(300)]
    got = metrics.roc_auc(spark.createDataFrame(rows, "score double, label double"), "score").first()
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    empty = metrics.roc_auc(spark.createDataFrame([(1.0, 1.0)], "score double, label double"),
                            "score").first()
    assert empty["auc"] is None


def test_ordinal_positions_are_dense(spark):
    ids = random.Random(5).sample(range(10**12), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(4)
    got = {r["id"]: r["idx"] for r in ordinal_positions(df, "id", "idx", ranges=8).collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}


def test_weighted_f1_by_hand(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b"), ("A ", "a")]
    got = {r["class_name"]: (r["n"], r["f1"]) for r in metrics.weighted_f1(
        spark.createDataFrame(rows, "t string, p string"), "t", "p").collect()}
    f_a = 2 * (1 / 2) * (1 / 2) / 1.0
    f_b = 2 * (1 / 3) * 1.0 / (1 / 3 + 1.0)
    assert got["a"] == (2, pytest.approx(f_a)) and got["b"] == (1, pytest.approx(f_b))
    assert got["c"] == (1, 0.0) and got["A "] == (1, 0.0)
    assert got["*"] == (5, pytest.approx((2 * f_a + f_b) / 5))


def test_keyed_split_is_reproducible_and_near_its_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    one = keyed_split(df, "k", [0.8, 0.2], ["train", "test"], 12345)
    two = keyed_split(df.repartition(7), "k", [0.8, 0.2], ["train", "test"], 12345)
    a = {r["k"]: r["split"] for r in one.collect()}
    assert a == {r["k"]: r["split"] for r in two.collect()}
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / len(a))


def test_survey_features_by_hand(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = survey.survey_tabular_features(spark, data_dir).toPandas().set_index("respondent_id")
    raw = spark.read.parquet(f"{data_dir}/survey.parquet").toPandas()
    kept = raw[raw.gender.notna() & raw.children.notna()].set_index("respondent_id")
    parts = []
    for c in ["age", "yearsmarried", "education", "rating"]:
        lo, hi = kept[c].min(), kept[c].max()
        parts.append(((kept[c] - lo) / (hi - lo) if hi > lo else kept[c] * 0 + 0.5).values[:, None])
    for c in ["gender", "religiousness", "children", "occupation"]:
        text = kept[c].astype(str)
        counts = text.value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        parts.append(np.array([[1.0 if t == v else 0.0 for v in order] for t in text]))
    expected = np.hstack(parts)
    actual = np.array(got.loc[kept.index, "features"].tolist())
    assert np.allclose(actual, expected)
    assert (got.loc[kept.index, "label"].values == (kept.affairs > 0).astype(int).values).all()


def test_classifier_outputs_agree_with_threshold(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = measurements.logistic_param_override(spark, data_dir).toPandas()
    assert ((scored.myProbability > 0.55).astype(float) == scored.prediction).all()
    assert (scored.sample_id % 4 == 0).all()


def test_review_vectors_are_means_of_word_vectors(spark, data_root, scratch):
    from reclab.plans import text
    data_dir = os.path.join(data_root, "sf0.001")
    docs = text.review_word_vectors(spark, data_dir, out_dir=scratch).toPandas()
    words = {r.word: np.array(r.vector) for r in spark.read.parquet(f"{scratch}/words").collect()}
    reviews = spark.read.parquet(f"{data_dir}/reviews.parquet").toPandas().set_index("review_id")
    for rid, vector in zip(docs.review_id, docs.vector):
        tokens = [t for t in reviews.loc[rid, "text"].split(" ") if t]
        expected = np.mean([words[t] for t in tokens], axis=0) if tokens else np.zeros(3)
        assert len(vector) == 3 and np.allclose(vector, expected, atol=1e-6)


def test_positions_of_no_rows_one_value_and_many_ranges(spark):
    none = spark.createDataFrame([], "id long")
    assert ordinal_positions(none, "id", "idx").count() == 0
    same = spark.createDataFrame([(7,)], "id long")
    assert ordinal_positions(same, "id", "idx").first()["idx"] == 0
    ids = spark.range(0, 30000, 3).repartition(7)
    many = ordinal_positions(ids, "id", "idx", rows_per_range=100).collect()
    assert all(r["idx"] * 3 == r["id"] for r in many) and len(many) == 10000


def test_kmeans_reports_the_cost_of_its_centres(spark, data_root, scratch):
    import json

    data_dir = f"{data_root}/sf0.001"
    clusters = measurements.measurement_kmeans(spark, data_dir, f"{scratch}/k", iterations=2)
    report = json.loads("".join(r.value for r in spark.read.text(f"{scratch}/k/report").collect()))
    features = {r["sample_id"]: r["features"] for r in spark.read.parquet(
        f"{data_dir}/measurements.parquet").collect()}
    cost = sum(sum((x - c) ** 2 for x, c in zip(features[r["sample_id"]],
                                                report["centres"][r["cluster"]]))
               for r in clusters.collect())
    assert abs(cost - report["cost"]) < 1e-6 * cost
