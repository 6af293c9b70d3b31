"""Loading the named Parquet tables of a data folder.

Every table of a data folder is one Parquet file or folder named ``<table>.parquet``. Readers
select only the columns a job needs, so the scan prunes the rest and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one named table, optionally projecting to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings ``(user_id, item_id, rating, ts)``; may hold copies and re-ratings."""
    return read_table(spark, data_dir, "ratings", "user_id", "item_id", "rating", "ts")


def behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed implicit plays ``(user_id, item_id, ts, score)``."""
    return read_table(spark, data_dir, "behaviors", "user_id", "item_id", "ts", "score")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item catalogue ``(item_id, title, genres)``."""
    return read_table(spark, data_dir, "movies", "item_id", "title", "genres")
