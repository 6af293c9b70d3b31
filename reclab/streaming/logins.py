"""Streaming login jobs: address lists and daily counts kept up to date as logins arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from reclab.plans.logins import normalised_user, utc_date
from reclab.session import new_output_dir
from reclab.sources.tables import table_path
from reclab.streaming.common import append_until_caught_up, read_sink, read_stream

LOGIN_SCHEMA = (StructType().add("login_id", LongType()).add("user_id", StringType())
                .add("login_ip", StringType()).add("ts", "timestamp").add("received_at", "timestamp"))
ADDRESS_SCHEMA = StructType().add("user_id", StringType()).add("login_ip", StringType())
DAY_SCHEMA = (StructType().add("login_id", LongType()).add("user_id", StringType())
              .add("day", DateType()))
# Deliveries may lag their login time by up to 7 days; one extra day of margin keeps every
# such row inside the watermark.
LATENESS = "8 days"


def maintain_ip_lists(spark: SparkSession, source: str, out_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the login log, appending each normalised user's first sighting of every address
    (a user without any address keeps one null entry so it is still listed), then return the
    comma-joined sorted lists. Sets do not depend on time, so no row is dropped for being late;
    the dedup state holds one entry per distinct ``(user, address)``."""
    stream = read_stream(spark, source, LOGIN_SCHEMA, files_per_batch)
    pairs = stream.select(normalised_user(F.col("user_id")).alias("user_id"), "login_ip") \
        .dropDuplicates(["user_id", "login_ip"])
    append_until_caught_up(pairs, f"{out_dir}/addresses", f"{out_dir}/checkpoint")
    seen = read_sink(spark, f"{out_dir}/addresses", ADDRESS_SCHEMA)
    return (seen.groupBy("user_id").agg(F.array_sort(F.collect_set("login_ip")).alias("_ips"))
            .select("user_id", F.array_join("_ips", ",").alias("ip_list"),
                    F.size("_ips").alias("n_ips")))


def maintain_daily_logins(spark: SparkSession, source: str, out_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream the login log, appending every login once (a second delivery keeps its login
    time, so deduplication on ``(login_id, ts)`` under an 8-day watermark drops it while letting
    old state expire), then count distinct logins per normalised user and UTC day."""
    stream = read_stream(spark, source, LOGIN_SCHEMA, files_per_batch)
    once = (stream.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["login_id"])
            .select("login_id", normalised_user(F.col("user_id")).alias("user_id"),
                    utc_date(F.col("ts")).alias("day")))
    append_until_caught_up(once, f"{out_dir}/logins", f"{out_dir}/checkpoint")
    rows = read_sink(spark, f"{out_dir}/logins", DAY_SCHEMA)
    return rows.groupBy("user_id", "day").agg(F.count_distinct("login_id").alias("logins"))


def streaming_login_ip_lists(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Each user's distinct login addresses, maintained by a stream over the login log.

    With the ``out_dir`` of an earlier call the stream resumes where that one stopped."""
    return maintain_ip_lists(spark, table_path(data_dir, "logins"),
                             out_dir or new_output_dir(spark, "streaming_login_ip_lists"))


def streaming_daily_logins(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Each user's logins per UTC day, maintained by a stream over the login log.

    With the ``out_dir`` of an earlier call the stream resumes where that one stopped."""
    return maintain_daily_logins(spark, table_path(data_dir, "logins"),
                                 out_dir or new_output_dir(spark, "streaming_daily_logins"))


DAILY_LOGINS_SQL = """
SELECT lower(trim(user_id)) AS user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT login_id) AS logins
FROM logins GROUP BY 1, 2"""
