"""Training table for rating prediction: every rating with what was known just before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.operators.joins import dealt_by
from reclab.operators.ranking import totals_before
from reclab.operators.ratings import ITEM, RATING, TS, USER
from reclab.sources import tables


def known_before(events: DataFrame, key: str, name: str) -> DataFrame:
    """``events`` with number, mean and latest time of the key's events at smaller times, as
    ``<name>_ratings``, ``<name>_mean`` and ``<name>_last_ts``."""
    return totals_before(events.withColumn("n", F.lit(1)), [key], TS, ["n", RATING],
                         kept=events.columns).select(
        *events.columns, F.col("before_n").alias(f"{name}_ratings"),
        F.when(F.col("before_n") > 0, F.col(f"before_{RATING}") / F.col("before_n"))
        .alias(f"{name}_mean"), F.col(f"before_{TS}").alias(f"{name}_last_ts"))


def history_features(ratings: DataFrame, plays: DataFrame) -> DataFrame:
    """Every rating event with the earlier ratings of its user and of its item, and the number of
    times at which the user had played the item.

    An event is a non-null rating of an item by a user at a time; of several at one time the
    largest counts. Only strictly smaller times are earlier, so nothing that happens at or after an
    event can leak into its row, and rows that arrive later never change it.

    Ratings and plays are dealt out once by user and item, which gives the events and their plays.
    Each further step carries the events along, so that nothing is joined."""
    key = [USER, ITEM, TS]
    rows = (ratings.where(F.col(RATING).isNotNull()).select(*key, RATING, F.lit(0).alias("played"))
            .unionByName(plays.select(*key, F.lit(None).cast("double").alias(RATING),
                                      F.lit(1).alias("played"))))
    moments = dealt_by(rows, USER, ITEM).groupBy(*key).agg(
        F.max(RATING).alias(RATING), F.max("played").alias("played"))
    earlier = Window.partitionBy(USER, ITEM).orderBy(TS).rangeBetween(Window.unboundedPreceding, -1)
    events = moments.withColumn("plays", F.coalesce(F.sum("played").over(earlier), F.lit(0))).where(
        F.col(RATING).isNotNull()).drop("played")
    known = known_before(known_before(events, USER, "user"), ITEM, "item")
    return known.dropna(subset=key).select(*key, RATING, "user_ratings", "user_mean", "user_last_ts",
                                           "item_ratings", "item_mean", "plays")


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with what was known about its user and item just before it."""
    return history_features(tables.ratings(spark, data_dir), tables.behaviors(spark, data_dir))


# --- SQL statement of the same result -----------------------------------------------------

RATING_HISTORY_FEATURES_SQL = """
WITH e AS (SELECT user_id, item_id, ts, max(rating) AS rating FROM ratings
           WHERE rating IS NOT NULL GROUP BY ALL),
  p AS (SELECT DISTINCT user_id, item_id, ts FROM behaviors),
  n AS (SELECT e.user_id, e.item_id, e.ts, count(*) AS plays FROM e JOIN p
        ON p.user_id = e.user_id AND p.item_id = e.item_id AND p.ts < e.ts GROUP BY ALL)
SELECT e.user_id, e.item_id, e.ts, e.rating, count(*) OVER u AS user_ratings,
       avg(e.rating) OVER u AS user_mean, max(e.ts) OVER u AS user_last_ts,
       count(*) OVER i AS item_ratings, avg(e.rating) OVER i AS item_mean,
       coalesce(n.plays, 0) AS plays
FROM e LEFT JOIN n ON n.user_id = e.user_id AND n.item_id = e.item_id AND n.ts = e.ts
WINDOW u AS (PARTITION BY e.user_id ORDER BY e.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY e.item_id ORDER BY e.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
