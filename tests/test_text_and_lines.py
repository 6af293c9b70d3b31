"""Text splitting rules, hashed term counts and rating-line validation on rows built here.
The review texts and rating lines below are made up for the tests."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from reclab.functions.text import line_words, lower_tokens, text_lines, whitespace_runs_tokens
from reclab.plans import ratings, text


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, used as the brute-force check of the hashing step."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h, n = seed & mask, len(data)

    def rotl(x: int, r: int) -> int:
        return ((x << r) | (x >> (32 - r))) & mask

    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


TEXTS = ["", "  ", "One line", "a\nb\n", "a\r\nb\rc", "x  y \n\n", " lead\tTab  ", "\n",
         "Émile DIT  ÇA"]


def test_splitting_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", text_lines(F.col("t")).alias("lines"),
                     lower_tokens(F.col("t")).alias("tokens"),
                     whitespace_runs_tokens(F.col("t")).alias("runs")).collect()
    by_text = {r["t"]: r for r in rows}
    assert by_text[""]["lines"] == [] and by_text[""]["tokens"] == []
    assert by_text["a\nb\n"]["lines"] == ["a", "b"]
    assert by_text["a\r\nb\rc"]["lines"] == ["a", "b", "c"]
    assert by_text["x  y \n\n"]["lines"] == ["x  y ", ""]
    assert by_text["\n"]["lines"] == [""]
    assert by_text["  "]["tokens"] == []
    assert by_text[" lead\tTab  "]["tokens"] == ["", "lead", "tab"]
    assert by_text["Émile DIT  ÇA"]["tokens"] == ["émile", "dit", "", "ça"]
    assert by_text[" lead\tTab  "]["runs"] == ["lead", "Tab"]
    words = spark.createDataFrame([("x  y ",), ("   ",), (" a\tb",)], "l string").select(
        "l", line_words(F.col("l")).alias("w")).collect()
    assert {r["l"]: r["w"] for r in words} == {"x  y ": ["x", "", "y"], "   ": [], " a\tb": ["", "a\tb"]}


def test_hashed_term_counts_match_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    hashed = {r["review_id"]: dict(zip(r["indices"], r["counts"]))
              for r in text.review_hashed_term_counts(spark, data_dir).collect()}
    tokens = {r["review_id"]: r["tokens"] for r in text.tokenize_reviews(spark, data_dir).collect()}
    assert hashed.keys() == tokens.keys()
    for rid, toks in tokens.items():
        expected = collections.Counter(murmur3_32(t.encode("utf-8")) % 1000 for t in toks)
        assert hashed[rid] == {k: float(v) for k, v in expected.items()}


def test_title_predicate_forms_agree(spark, data_root):
    from reclab.functions.udfs import longer_than, longer_than_udf, register_title_longer_than
    from reclab.plans.ratings import title_length_filter
    movies = spark.read.parquet(os.path.join(data_root, "sf0.01", "movies.parquet"))
    name = register_title_longer_than(spark)
    via_sql = {r.item_id for r in movies.where(F.expr(f"{name}(title, 2)")).collect()}
    via_builtin = {r.item_id for r in movies.where(longer_than(F.col("title"), 2)).collect()}
    via_udf = {r.item_id for r in movies.where(longer_than_udf(F.col("title"), F.lit(2))).collect()}
    job = {r.item_id for r in title_length_filter(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert via_sql == via_builtin == via_udf == job
    short = spark.createDataFrame([("ab",), ("a b",), ("é",)], "title string")
    assert [r.title for r in short.where(longer_than(F.col("title"), 2)).collect()] == ["a b"]


def test_merged_ratings_are_the_base_of_the_next_merge(spark, scratch):
    # Made-up ratings and delivered lines, one of them invalid.
    old = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (2, 10, 5.0, 300), (3, 11, None, 50)]
    spark.createDataFrame(old, "user_id long, item_id long, rating double, ts long").write.parquet(
        f"{scratch}/data/ratings.parquet")

    def deliver(folder, lines):
        spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                              "file_name string, line_no long, value string").write.parquet(
            f"{scratch}/{folder}/rating_lines.parquet")

    start = 1735689600  # within the time span of deliveries
    deliver("data", [f"1::10::2::{start}", f"4::12::5::{start}", "broken"])
    deliver("next", [f"1::10::1::{start + 5}"])
    first = ratings.merge_rating_updates(spark, f"{scratch}/data", f"{scratch}/v1")
    expected = [(1, 10, 2.0, start), (2, 10, 5.0, 300), (4, 12, 5.0, start)]
    assert sorted(map(tuple, first.collect())) == expected
    again = ratings.merge_rating_updates(spark, f"{scratch}/data", f"{scratch}/v2", f"{scratch}/v1")
    assert sorted(map(tuple, again.collect())) == expected
    third = ratings.merge_rating_updates(spark, f"{scratch}/next", f"{scratch}/v3", f"{scratch}/v2")
    assert sorted(map(tuple, third.collect())) == [(1, 10, 1.0, start + 5), *expected[1:]]
