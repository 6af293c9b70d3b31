"""Item sets that many users hold together, and the rules they give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.operators.ratings import ITEM, USER, distinct_pairs
from reclab.session import new_output_dir
from reclab.sources import tables
from reclab.sources.text_files import write_table


def frequent_item_sets(baskets: DataFrame, least: int) -> DataFrame:
    """All sets of items that at least ``least`` users hold: ``(items, users)``, ids ascending.

    ``baskets`` holds distinct ``(user_id, item_id)`` rows. Items that are too rare on their own are
    in no frequent set and leave first, which keeps long baskets short."""
    common = (baskets.groupBy(ITEM).agg(F.count("*").alias("users"))
              .where(F.col("users") >= least).select(ITEM))
    lists = (baskets.join(common, ITEM, "left_semi").groupBy(USER)
             .agg(F.collect_list(ITEM).alias("items")))
    # The support is a share of the lists that are left; half a user keeps rounding out of it.
    share = min(1.0, max(0.0, (least - 0.5) / max(1, lists.count())))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(lists).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("users"))


def association_rules(sets: DataFrame, n_baskets: int, confidence: float = 0.2) -> DataFrame:
    """For every frequent set and each of its items the rule that holders of the others have it
    too: ``(antecedent, consequent, users, confidence, lift)``."""
    whole = sets.where(F.size("items") > 1).select(
        "items", "users", F.explode("items").alias("consequent"))
    parts = sets.select(F.col("items").alias("rest"), F.col("users").alias("holders"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("users").alias("alone"))
    share = F.col("users") / F.col("holders")
    return (whole.withColumn("rest", F.array_remove("items", F.col("consequent")))
            .join(parts, "rest").where(share >= confidence).join(single, "consequent")
            .select(F.array_join(F.col("rest").cast("array<string>"), ",").alias("antecedent"),
                    "consequent", "users", share.alias("confidence"),
                    (share / (F.col("alone") / F.lit(n_baskets))).alias("lift")))


def item_association_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           least_users: int = 50, least_percent: int = 1) -> DataFrame:
    """Rules from item sets of any size that at least 50 users and 1% of all users hold. The sets
    are written beside the rules."""
    baskets = distinct_pairs(tables.ratings(spark, data_dir))
    n_baskets = baskets.select(USER).distinct().count()
    least = max(least_users, -(-n_baskets * least_percent // 100))
    out = out_dir or new_output_dir(spark, "item_association_rules")
    sets = write_table(frequent_item_sets(baskets, least), f"{out}/item_sets")
    return write_table(association_rules(sets, n_baskets), f"{out}/rules")
