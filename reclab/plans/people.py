"""Summary jobs over the person register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.operators.ranking import global_top_k
from reclab.sources import tables


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "people", "person_id", "gender", "height", "age")


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age over people with a known age."""
    return _people(spark, data_dir).agg(F.count("age").alias("n"),
                                        F.avg("age").cast("double").alias("avg_age"))


def height_extremes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised gender: count, smallest and largest height and who holds each; ties go
    to the smaller person id. Rows without gender or height are skipped."""
    gender = F.upper(F.trim(F.col("gender")))
    people = (_people(spark, data_dir).select("person_id", gender.alias("gender"), "height")
              .where(F.col("gender").isNotNull() & (F.col("gender") != "")
                     & F.col("height").isNotNull()))
    agg = people.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("height", "person_id")).alias("_lo"),
        F.max(F.struct(F.col("height"), (-F.col("person_id")).alias("neg"))).alias("_hi"))
    return agg.select("gender", "n", F.col("_lo.height").alias("min_height"),
                      F.col("_hi.height").alias("max_height"),
                      F.col("_lo.person_id").alias("shortest_id"),
                      (-F.col("_hi.neg")).alias("tallest_id"))


def tallest_people(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tallest people, ties to the smaller person id."""
    people = _people(spark, data_dir).where(F.col("height").isNotNull())
    return global_top_k(people, [F.col("height").desc(), F.col("person_id").asc()], k).select(
        "rank", "person_id", "gender", "height")


AVERAGE_AGE_SQL = "SELECT count(age) AS n, avg(age) AS avg_age FROM people"

HEIGHT_EXTREMES_BY_GENDER_SQL = """
WITH p AS (SELECT person_id, upper(trim(gender)) AS gender, height FROM people
           WHERE gender IS NOT NULL AND trim(gender) <> '' AND height IS NOT NULL)
SELECT gender, count(*) AS n, min(height) AS min_height, max(height) AS max_height,
       arg_min(person_id, (height, person_id)) AS shortest_id,
       arg_max(person_id, (height, -person_id)) AS tallest_id
FROM p GROUP BY gender"""

TALLEST_PEOPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY height DESC, person_id) AS INTEGER) AS rank,
       person_id, gender, height
FROM people WHERE height IS NOT NULL ORDER BY height DESC, person_id LIMIT 10"""
