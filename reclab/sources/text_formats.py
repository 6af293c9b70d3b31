"""Readers and writers for the plain-text layouts rating and model data is delivered in.

Every reader is a distributed ``spark.read.text`` followed by column expressions; schemas are
fixed and positional. Casts run under ANSI rules, so a short line, a non-numeric field or a
missing field fails the job instead of producing nulls. Readers of layouts whose producers may
append fields ignore fields after the last expected one.

| Layout | Reader |
| --- | --- |
| one text per line | ``read_text_lines`` |
| ``user::item::rating::ts`` | ``read_ratings`` |
| ``item::title::genres`` | ``read_item_catalog`` |
| ``user<sep>item[<sep>value]`` | ``read_interactions`` |
| ``user::item::rating``, kept when rating > 0 | ``read_personal_ratings`` |
| ``label,f1 f2 ...`` | ``read_labeled_points`` |
| ``f1 f2 ...`` or ``id,f1,f2,...`` | ``read_vectors`` |
| ``f1,f2,f3,f4,class`` | ``read_feature_csv`` |
| ``item<sep>neighbor<sep>sim`` | ``text_files.read_similarity_text`` |
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.operators.ratings import positive_ratings, require_rows
from reclab.sources.text_files import plain_decimal, write_lines


def _fields(spark: SparkSession, path: str, sep: str, limit: int = -1) -> DataFrame:
    return spark.read.text(path).select(F.split("value", re.escape(sep), limit).alias("f"))


def _field(i: int, cast: str) -> Column:
    return F.col("f")[i].cast(cast)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value)`` per line."""
    return spark.read.text(path)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user::item::rating::ts`` lines as ``(user_id, item_id, rating, ts)``."""
    return _fields(spark, path, "::").select(
        _field(0, "long").alias("user_id"), _field(1, "long").alias("item_id"),
        _field(2, "double").alias("rating"), _field(3, "long").alias("ts"))


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    """``item::title::genres`` lines as ``(item_id, title, genres)``."""
    return _fields(spark, path, "::", 3).select(
        _field(0, "long").alias("item_id"), F.col("f")[1].alias("title"),
        F.col("f")[2].alias("genres"))


def read_interactions(spark: SparkSession, path: str, sep: str = " ",
                      value: str | None = "rating", value_type: str = "double") -> DataFrame:
    """``user<sep>item[<sep>value]`` lines as ``(user_id, item_id[, value])``; later fields
    are ignored."""
    cols = [_field(0, "long").alias("user_id"), _field(1, "long").alias("item_id")]
    if value:
        cols.append(_field(2, value_type).alias(value))
    return _fields(spark, path, sep).select(*cols)


def read_personal_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user::item::rating`` lines, keeping ratings above 0; fails when none is left."""
    rows = _fields(spark, path, "::").select(
        _field(0, "long").alias("user_id"), _field(1, "long").alias("item_id"),
        _field(2, "double").alias("rating"))
    return require_rows(positive_ratings(rows), f"no positive rating in {path}")


def _numbers(text: Column, sep: str) -> Column:
    return F.transform(F.split(F.trim(text), re.escape(sep) + "+"), lambda x: x.cast("double"))


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """``label,f1 f2 ...`` lines as ``(label, features array<double>)``."""
    parts = _fields(spark, path, ",", 2)
    return parts.select(_field(0, "double").alias("label"),
                        _numbers(F.col("f")[1], " ").alias("features"))


def read_vectors(spark: SparkSession, path: str, with_id: bool = False) -> DataFrame:
    """``f1 f2 ...`` lines as ``(features)``, or ``id,f1,f2,...`` lines as ``(id, features)``."""
    lines = spark.read.text(path)
    if not with_id:
        return lines.select(_numbers(F.col("value"), " ").alias("features"))
    parts = lines.select(F.split("value", ",").alias("f"))
    return parts.select(_field(0, "long").alias("id"),
                        F.transform(F.slice("f", 2, F.size("f") - 1), lambda x: x.cast("double"))
                        .alias("features"))


def read_feature_csv(spark: SparkSession, path: str, width: int = 4) -> DataFrame:
    """``f1,...,f<width>,class`` lines as ``(features array<double>, label string)``."""
    parts = _fields(spark, path, ",")
    return parts.select(F.array(*[_field(i, "double") for i in range(width)]).alias("features"),
                        F.col("f")[width].alias("label"))


def write_similarity_triples(edges: DataFrame, path: str, sep: str = "\t") -> str:
    """``item<sep>neighbor<sep>sim`` lines with sims in plain decimals that read back exactly."""
    return write_lines(edges.select(F.concat_ws(
        sep, F.col("item_id").cast("string"), F.col("neighbor_id").cast("string"),
        plain_decimal(F.col("sim"))).alias("line")), path)


def rating_lines_text(ratings: DataFrame) -> DataFrame:
    """``(user,item,rating)`` lines; a null rating is written as ``null``. Ratings are plain
    decimals with at least one fractional digit (``4.0``, ``3.5``)."""
    rating_text = F.coalesce(plain_decimal(F.col("rating")), F.lit("null"))
    return ratings.select(F.concat(F.lit("("), F.col("user_id").cast("string"), F.lit(","),
                                   F.col("item_id").cast("string"), F.lit(","), rating_text,
                                   F.lit(")")).alias("line"))


def write_json_rows(df: DataFrame, path: str) -> str:
    """One JSON object per row (vectors as arrays, null fields left out)."""
    df.write.mode("errorifexists").json(path)
    return path


def lines_containing(lines: DataFrame, needles: list[str], column: str = "value") -> DataFrame:
    """Number of lines holding each needle (case-sensitive), all needles in one pass."""
    return lines.agg(*[F.count(F.when(F.col(column).contains(n), 1)).alias(n) for n in needles])
