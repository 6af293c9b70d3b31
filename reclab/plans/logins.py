"""Login-log jobs: shifted dates and per-user address lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.functions.udfs import register_list_size
from reclab.sources import tables


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def normalised_user(user: Column) -> Column:
    return F.lower(F.trim(user))


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "logins", "login_id", "user_id", "login_ip", "ts",
                             "received_at")


def login_date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct login, the UTC date two days before its time as ``yyyy/MM/dd``."""
    once = logins(spark, data_dir).groupBy("login_id").agg(F.min("ts").alias("ts"))
    return once.select("login_id",
                       F.date_format(F.date_sub(utc_date(F.col("ts")), 2), "yyyy/MM/dd")
                       .alias("shifted"))


def ip_lists(rows: DataFrame) -> DataFrame:
    """Per normalised user: distinct non-null addresses sorted and comma-joined, and their
    number. The set is built with partial aggregation, so a hot account is merged from
    per-partition sets rather than from raw rows."""
    return (rows.groupBy(normalised_user(F.col("user_id")).alias("user_id"))
            .agg(F.array_sort(F.collect_set("login_ip")).alias("_ips"))
            .select("user_id", F.array_join("_ips", ",").alias("ip_list"),
                    F.size("_ips").alias("n_ips")))


def login_ip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct login addresses as one comma-joined list and their number."""
    return ip_lists(logins(spark, data_dir))


def shared_login_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login addresses used by more than one account, with the accounts as one comma-joined list
    and their number, counted in SQL by the registered function ``list_size``."""
    name = register_list_size(spark)
    used = (logins(spark, data_dir).where(F.col("login_ip").isNotNull())
            .groupBy("login_ip").agg(F.array_sort(F.collect_set(normalised_user(F.col("user_id"))))
                                     .alias("users"))
            .where(F.size("users") > 1).withColumn("users", F.array_join("users", ",")))
    return spark.sql(f"SELECT login_ip, users, {name}(users) AS n_users FROM {{used}}", used=used)


LOGIN_DATE_SHIFT_SQL = """
SELECT login_id, strftime(CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) - INTERVAL 2 DAY, '%Y/%m/%d')
       AS shifted
FROM logins GROUP BY login_id"""

LOGIN_IP_LISTS_SQL = """
SELECT lower(trim(user_id)) AS user_id,
       coalesce(array_to_string(list_sort(list(DISTINCT login_ip)
                FILTER (WHERE login_ip IS NOT NULL)), ','), '') AS ip_list,
       CAST(count(DISTINCT login_ip) AS INTEGER) AS n_ips
FROM logins GROUP BY 1"""

SHARED_LOGIN_ADDRESSES_SQL = """
SELECT login_ip, array_to_string(list_sort(list(DISTINCT lower(trim(user_id)))), ',') AS users,
       CAST(count(DISTINCT lower(trim(user_id))) AS INTEGER) AS n_users
FROM logins WHERE login_ip IS NOT NULL GROUP BY login_ip HAVING n_users > 1"""
