"""Readers and writers of the plain-text layouts: round trips through new folders and strict
failure on malformed lines. The file contents are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from reclab.functions.udfs import register_list_size
from reclab.plans.logins import ip_lists
from reclab.sources import text_formats as tf
from reclab.sources.text_files import read_similarity_text


def write_text(path, lines):
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_rating_and_catalog_layouts(spark, scratch):
    r = tf.read_ratings(spark, write_text(f"{scratch}/r", ["1::10::4.5::100", "2::11::3::200"]))
    assert [tuple(x) for x in r.collect()] == [(1, 10, 4.5, 100), (2, 11, 3.0, 200)]
    c = tf.read_item_catalog(spark, write_text(f"{scratch}/c", ["7::Up: A Film (2001)::Drama|War"]))
    assert [tuple(x) for x in c.collect()] == [(7, "Up: A Film (2001)", "Drama|War")]
    with pytest.raises(Exception):
        tf.read_ratings(spark, write_text(f"{scratch}/bad", ["1::x::4::1"])).collect()
    with pytest.raises(Exception):
        tf.read_ratings(spark, write_text(f"{scratch}/short", ["1::2"])).collect()


def test_interactions_personal_and_vectors(spark, scratch):
    i = tf.read_interactions(spark, write_text(f"{scratch}/i", ["1 10 2.0 extra", "2 11 1"]))
    assert [tuple(x) for x in i.collect()] == [(1, 10, 2.0), (2, 11, 1.0)]
    t = tf.read_interactions(spark, write_text(f"{scratch}/t", ["1,10,99"]), sep=",", value="ts",
                             value_type="long")
    assert t.columns == ["user_id", "item_id", "ts"] and t.first()["ts"] == 99
    p = tf.read_personal_ratings(spark, write_text(f"{scratch}/p", ["0::1::0", "0::2::4"]))
    assert [tuple(x) for x in p.collect()] == [(0, 2, 4.0)]
    with pytest.raises(ValueError):
        tf.read_personal_ratings(spark, write_text(f"{scratch}/p0", ["0::1::0"]))
    lp = tf.read_labeled_points(spark, write_text(f"{scratch}/lp", ["1,0.5 2 3", "0,1 1 1"]))
    assert [tuple(x) for x in lp.collect()] == [(1.0, [0.5, 2.0, 3.0]), (0.0, [1.0, 1.0, 1.0])]
    v = tf.read_vectors(spark, write_text(f"{scratch}/v", ["1 2", "3 4"]))
    assert [x.features for x in v.collect()] == [[1.0, 2.0], [3.0, 4.0]]
    vi = tf.read_vectors(spark, write_text(f"{scratch}/vi", ["5,1,2,3"]), with_id=True)
    assert tuple(vi.first()) == (5, [1.0, 2.0, 3.0])
    fc = tf.read_feature_csv(spark, write_text(f"{scratch}/fc", ["5.1,3.5,1.4,0.2,amber"]))
    assert tuple(fc.first()) == ([5.1, 3.5, 1.4, 0.2], "amber")


def test_similarity_and_json_round_trips(spark, scratch):
    edges = spark.createDataFrame([(1, 2, 1e-7), (2, 1, 0.123456789012345), (3, 3, 1.0)],
                                  "item_id long, neighbor_id long, sim double")
    tf.write_similarity_triples(edges, f"{scratch}/sim")
    back = read_similarity_text(spark, f"{scratch}/sim")
    assert sorted(back.collect()) == sorted(edges.collect())
    lines = [r.value for r in spark.read.text(f"{scratch}/sim").collect()]
    assert "1\t2\t0.0000001" in lines and all("E" not in x for x in lines)
    rows = spark.createDataFrame([(1, " Male", None, 2.5)], "id long, g string, c string, x double")
    tf.write_json_rows(rows, f"{scratch}/json")
    assert sorted(spark.read.schema(rows.schema).json(f"{scratch}/json").collect()) == rows.collect()
    text = tf.rating_lines_text(spark.createDataFrame([(1, 2, 4.0), (3, 4, None)],
                                                      "user_id long, item_id long, rating double"))
    assert sorted(r.line for r in text.collect()) == ["(1,2,4.0)", "(3,4,null)"]


def test_lines_containing_and_list_size(spark):
    lines = spark.createDataFrame([("hello",), ("jam",), ("Hj",), ("",)], "value string")
    got = tf.lines_containing(lines, ["h", "j"]).first()
    assert (got["h"], got["j"]) == (1, 2)
    name = register_list_size(spark)
    logins = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", None)],
                                   "user_id string, login_ip string")
    lists = ip_lists(logins)
    checked = lists.select("n_ips", F.expr(f"{name}(ip_list)").alias("parts")).collect()
    assert all(r.n_ips == r.parts for r in checked)
