"""User functions over catalogue titles.

The title-length predicate exists in three forms that must agree: a SQL function registered
by name (planned inline by Catalyst, so it stays in generated code), a plain column function
built from ``char_length``, and an Arrow-batched pandas UDF for callers that need a Python
body. Lengths count Unicode code points, spaces included.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TITLE_LONGER_THAN = "title_longer_than"


def register_title_longer_than(spark: SparkSession, name: str = TITLE_LONGER_THAN) -> str:
    """Register ``name(title, n)`` for SQL: true when ``title`` has more than ``n`` code
    points."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(title STRING, n INT) "
              "RETURNS BOOLEAN RETURN char_length(title) > n")
    return name


def longer_than(title: Column, n: int) -> Column:
    """The same predicate written with built-in functions."""
    return F.char_length(title) > F.lit(n)


def _longer_than(titles: pd.Series, n: pd.Series) -> pd.Series:
    return titles.str.len() > n


def longer_than_udf(title: Column, n: Column) -> Column:
    """The same predicate as a vectorised (Arrow-batched) Python function."""
    return F.pandas_udf(_longer_than, "boolean")(title, n)


LIST_SIZE = "list_size"


def register_list_size(spark: SparkSession, name: str = LIST_SIZE) -> str:
    """Register ``name(s)`` for SQL: the number of comma-separated parts of ``s`` (0 for an
    empty string), for counting the entries of joined lists inside SQL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              "RETURN CASE WHEN s = '' THEN 0 ELSE size(split(s, ',')) END")
    return name
