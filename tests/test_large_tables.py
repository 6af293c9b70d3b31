"""What keeps jobs within memory and disk on large tables, tried on small made-up ones."""

import threading
import time
from pyspark.sql import functions as F
from reclab.operators import joins
from reclab.operators import similarity as sm
from reclab.operators.ratings import current_ratings, distinct_pairs
from reclab.plans.plays import sessions


def test_partitions_of_groupings_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "GROUPED_ROWS", 50)
    rows = spark.range(1000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("item_id"),
                                    F.lit(3.0).alias("rating"), F.col("id").alias("ts"))
    twice = rows.unionByName(rows)
    for grouped in (distinct_pairs(twice), current_ratings(twice), sessions(twice)):
        assert grouped.rdd.getNumPartitions() >= 2000 / 50
        assert grouped.count() == 1000


def test_neighbour_lists_are_padded_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(item):
        read.add(1)
        return item

    lists = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.5)], "item_id long, neighbor_id long, sim double")
    lists = lists.withColumn("neighbor_id", F.udf(seen, "long")("neighbor_id"))
    items = spark.createDataFrame([(1,), (2,), (3,)], "item_id long")
    top = sm.pad_with_zero_scores(lists, items, 2).select("item_id", "rank", "neighbor_id", "sim")
    assert sorted(map(tuple, top.collect())) == [
        (1, 1, 2, 0.5), (1, 2, 3, 0.0), (2, 1, 1, 0.5), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert read.value == 2
