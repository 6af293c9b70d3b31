"""Rating reports over the genres of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.operators.joins import broadcast_if_bounded
from reclab.operators.ratings import ITEM, RATING, TS, USER, current_ratings
from reclab.plans.ratings import CURRENT_RATINGS_SQL
from reclab.sources import tables

NO_GENRE = "(no genres listed)"


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings, raters and mean rating per genre and year, with subtotals per genre (year
    null) and per year (genre null) and a grand total (both null).

    A rating counts in each genre of its item, but once in rows over all genres. Those rows are
    therefore added up from the ratings before their genres are listed."""
    named = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != ""))
    genres = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(NO_GENRE)))
    year = F.year(F.date_from_unix_date(F.floor(F.col(TS) / 86400).cast("int")))
    movies = tables.movies(spark, data_dir).select(ITEM, genres.alias("genres"))
    # Broadcast, unless they are many, so that no task sorts all ratings of a popular item.
    rated = (current_ratings(tables.ratings(spark, data_dir))
             .join(broadcast_if_bounded(movies, movies.count()), ITEM)
             .select(USER, RATING, "genres", year.alias("year")))
    totals = [F.count("*").alias("ratings"), F.count_distinct(USER).alias("users"),
              F.avg(RATING).alias("mean_rating")]
    by_genre = (rated.withColumn("genre", F.explode("genres")).rollup("genre", "year").agg(*totals)
                .where("genre IS NOT NULL"))
    overall = rated.rollup("year").agg(*totals).withColumn("genre", F.lit(None).cast("string"))
    return by_genre.unionByName(overall)


GENRE_RATING_REPORT_SQL = "WITH cur AS (" + CURRENT_RATINGS_SQL + """),
  g AS (SELECT item_id, list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS l
        FROM movies),
  r AS (SELECT user_id, rating, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
               CASE WHEN len(l) > 0 THEN l ELSE ['(no genres listed)'] END AS l
        FROM cur JOIN g USING (item_id)),
  e AS (SELECT user_id, rating, year, unnest(l) AS genre FROM r)
SELECT genre, year, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM e GROUP BY GROUPING SETS ((genre, year), (genre))
UNION ALL
SELECT NULL, year, count(*), count(DISTINCT user_id), avg(rating)
FROM r GROUP BY GROUPING SETS ((year), ())"""
