"""Jobs whose output SQL cannot state exactly, checked against exact counterparts, round trips
and the laws their results must obey, on the smaller data folders."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reclab.plans import ratings, survey, text


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_summary_within_five_percent(spark, data_dir):
    approx = ratings.approx_rating_summary(spark, data_dir).first()
    exact = ratings.rating_summary(spark, data_dir).first()
    assert approx["n"] == exact["n"]
    for key in ("users", "items"):
        assert abs(approx[key] - exact[key]) <= 0.05 * exact[key]


def test_approximate_quantiles_have_the_right_rank(spark, data_dir):
    got = ratings.approx_item_rating_quantiles(spark, data_dir).toPandas().set_index("item_id")
    cur = ratings.current_ratings(spark, data_dir).toPandas()
    for item, values in cur.groupby("item_id")["rating"]:
        v = np.sort(values.values)
        row = got.loc[item]
        assert row["n"] == len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert row[col] in v
            lo, hi = np.mean(v < row[col]), np.mean(v <= row[col])
            assert lo - 0.01 <= q <= hi + 0.01


def test_survey_json_lines_parse_back(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = survey.survey_json_rows(spark, data_dir).toPandas()
    raw = spark.read.parquet(f"{data_dir}/survey.parquet").toPandas().set_index("respondent_id")
    for rid, line in zip(lines.respondent_id, lines.line):
        parsed = json.loads(line)
        expected = {k: v for k, v in raw.loc[rid].to_dict().items() if v is not None and v == v}
        expected["respondent_id"] = rid
        assert parsed.keys() == expected.keys()
        for k, v in expected.items():
            assert parsed[k] == v


def test_review_classifier_scores_unlabelled_reviews(spark, data_dir):
    scored = text.review_text_classifier(spark, data_dir).toPandas()
    reviews = spark.read.parquet(f"{data_dir}/reviews.parquet").toPandas()
    unlabelled = reviews[reviews.label.isna() & reviews.text.notna()]
    assert set(scored.review_id) == set(unlabelled.review_id)
    assert ((scored.probability > 0.5).astype(float) == scored.prediction).all()
