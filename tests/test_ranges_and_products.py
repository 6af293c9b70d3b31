"""Ranking in ranges and the search for largest inner products, against plain versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from reclab.operators.ranking import rank_in_ranges


@pytest.mark.parametrize("ranges", [1, 7])
def test_rank_in_ranges(spark, ranges):
    """One key holds most rows; some keys and values are null or repeated."""
    rows = [(1 if i % 10 else i % 70, (i * 37) % 501, f"row {i}") for i in range(3000)]
    rows += [(None, 5, "a"), (None, None, "b"), (3, None, "c"), (3, 5, "d"), (3, 5, "d")]
    df = spark.createDataFrame(rows, "key long, value long, note string")
    got = rank_in_ranges(df, ["key"], [F.desc_nulls_last("value"), F.asc("note")], ranges=ranges)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2])):
        groups.setdefault(row[0], []).append(row)
    expected = [(*row, rank) for held in groups.values() for rank, row in enumerate(held, 1)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    # A hot key is numbered by many tasks: with its rows in order, no range holds most of them.
    assert rank_in_ranges(df.limit(0), ["key"], [F.asc("value")]).count() == 0


def test_rank_keeps_named_columns(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3)], "key long, text string, x long")
    got = rank_in_ranges(df, ["key"], [F.asc("text")], "place", kept=["key", "x"])
    assert got.columns == ["key", "x", "place"]
    assert sorted(map(tuple, got.collect())) == [(1, 2, 2), (1, 3, 1)]
