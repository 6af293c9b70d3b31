"""Jobs over timed plays: listening sessions, monthly charts and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.operators.joins import dealt_by
from reclab.operators.ranking import rank_in_ranges
from reclab.operators.ratings import ITEM, TS, USER
from reclab.sources import tables

SESSION_GAP = 1800  # seconds without a play after which the next one starts a new session


def play_month() -> Column:
    """The first day of the UTC month of a play."""
    return F.trunc(F.date_from_unix_date(F.floor(F.col(TS) / 86400).cast("int")), "month")


def sessions(plays: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Cut each user's plays into sessions wherever more than ``gap`` seconds pass without one.

    Repeated ``(user_id, item_id, ts)`` rows count once; plays at one time share a session.
    Returns ``(user_id, session_no, start_ts, end_ts, plays, items)``."""
    order = Window.partitionBy(USER).orderBy(TS)
    starts = F.coalesce(F.col(TS) - F.lag(TS).over(order) > gap, F.lit(True)).cast("int")
    # The default frame of an ordered window includes all plays of the same time.
    numbered = (dealt_by(plays.select(USER, ITEM, TS), USER).distinct().withColumn("_starts", starts)
                .withColumn("session_no", F.sum("_starts").over(order).cast("int")))
    return numbered.groupBy(USER, "session_no").agg(
        F.min(TS).alias("start_ts"), F.max(TS).alias("end_ts"), F.count("*").alias("plays"),
        F.count_distinct(ITEM).alias("items"))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's plays in sessions separated by more than 30 minutes without a play."""
    return sessions(tables.behaviors(spark, data_dir))


def retention(plays: DataFrame) -> DataFrame:
    """How many users of each cohort play in each later month: ``(cohort, months_after, listeners,
    share)``.

    A user's cohort is the UTC month of their first play. Every cohort has a row for each month
    up to the last one with any play, also where none of its users played."""
    months = plays.select(USER, play_month().alias("month")).distinct()
    first = months.groupBy(USER).agg(F.min("month").alias("cohort"))
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    counts = (months.join(first, USER).groupBy("cohort", after)
              .agg(F.count("*").alias("listeners")))
    # One row for each month from here on.
    last = plays.agg(F.max(play_month()).alias("last"))
    sizes = counts.where("months_after = 0").select("cohort", F.col("listeners").alias("users"))
    steps = F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))
    grid = sizes.join(F.broadcast(last)).select("cohort", "users",
                                                F.explode(steps).alias("months_after"))
    listeners = F.coalesce("listeners", F.lit(0))
    return grid.join(counts, ["cohort", "months_after"], "left").select(
        "cohort", "months_after", listeners.alias("listeners"),
        (listeners / F.col("users")).alias("share"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users who began to play in the same month, and how many of them play in each later one."""
    return retention(tables.behaviors(spark, data_dir))


def monthly_charts(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC month's ``k`` items with most listeners, ties to the smaller id, and their rank
    among all items of the month before (null if nobody played them then)."""
    listeners = (plays.select(play_month().alias("month"), ITEM, USER).distinct()
                 .groupBy("month", ITEM).agg(F.count("*").alias("listeners")))
    ranked = rank_in_ranges(listeners, ["month"], [F.desc("listeners"), F.col(ITEM)])
    before = ranked.select(F.add_months("month", 1).alias("month"), ITEM,
                           F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= k).join(before, ["month", ITEM], "left")
            .select("month", "rank", ITEM, "listeners", "previous_rank"))


def monthly_item_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten most played items by listeners, with their place in the month before."""
    return monthly_charts(tables.behaviors(spark, data_dir))


# --- SQL statements of the same results ---------------------------------------------------

PLAY_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id, ts FROM behaviors),
  t AS (SELECT DISTINCT user_id, ts FROM p),
  g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS starts FROM t
        WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
  n AS (SELECT user_id, ts, CAST(sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS INTEGER)
               AS session_no FROM g)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays,
       count(DISTINCT item_id) AS items
FROM p JOIN n USING (user_id, ts) GROUP BY user_id, session_no"""

LISTENER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE)
                  AS month FROM behaviors),
  f AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
  s AS (SELECT cohort, count(*) AS users FROM f GROUP BY cohort),
  g AS (SELECT cohort, users, CAST(unnest(range(0, date_diff('month', cohort,
               (SELECT max(month) FROM m)) + 1)) AS INTEGER) AS months_after FROM s),
  c AS (SELECT cohort, date_diff('month', cohort, month) AS months_after, count(*) AS listeners
        FROM m JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort, months_after, coalesce(listeners, 0) AS listeners,
       coalesce(listeners, 0) / users AS share
FROM g LEFT JOIN c USING (cohort, months_after)"""

MONTHLY_ITEM_CHARTS_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, item_id,
                  count(DISTINCT user_id) AS listeners
           FROM behaviors GROUP BY 1, 2),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY listeners DESC, item_id)
               AS INTEGER) AS rank FROM l)
SELECT r.month, r.rank, r.item_id, r.listeners, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.item_id = r.item_id AND b.month = r.month - INTERVAL 1 MONTH
WHERE r.rank <= 10"""
