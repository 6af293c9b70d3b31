"""Item scores corrected for how strictly their raters rate: damped user and item effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclab.operators.ratings import ITEM, RATING, USER
from reclab.session import checkpointed


def fair_scores(current: DataFrame, damping: float = 10.0, tolerance: float = 1e-11) -> DataFrame:
    """``(item_id, ratings, mean_rating, fair_score)`` from one rating per user and item.

    Every user and every item has an effect. Together they minimise the squared errors of mean +
    user effect + item effect, plus ``damping`` times the squares of all effects; the fair score is
    the mean plus the item's effect.

    Given the item effects, each user's effect is a damped mean. Put into the equations of the
    items, that leaves one linear system over items, solved by conjugate gradients: each step
    sends a value per item to the ratings, adds it up per user and sends it back. Only sums over
    all items reach the driver. Steps end when the remaining error is ``tolerance`` of the first
    one. An empty table gives an empty result."""
    mean = current.agg(F.avg(RATING)).first()[0] or 0.0
    rows = checkpointed(current.select(USER, ITEM, F.col(RATING), (F.col(RATING) - mean).alias("_v")))
    weight = F.col("ratings") + damping

    def through_users(values: DataFrame) -> DataFrame:
        """Per item the sum of its raters' damped means of ``_v``."""
        users = values.groupBy(USER).agg((F.sum("_v") / (F.count("*") + damping)).alias("_b"))
        return rows.select(USER, ITEM).join(users, USER).groupBy(ITEM).agg(F.sum("_b").alias("_back"))

    def total(df: DataFrame, value) -> float:
        return df.agg(F.sum(value)).first()[0] or 0.0

    items = rows.groupBy(ITEM).agg(F.count("*").alias("ratings"), F.avg(RATING).alias("mean_rating"),
                                   F.sum("_v").alias("_sum"))
    # _x: effect, _e: what its equation lacks, _p: direction of the next step.
    state = checkpointed(items.join(through_users(rows), ITEM).select(
        ITEM, "ratings", "mean_rating", F.lit(0.0).alias("_x"),
        (F.col("_sum") - F.col("_back")).alias("_e")).withColumn("_p", F.col("_e") / weight))
    first = error = total(state, F.col("_e") * F.col("_e") / weight)
    while error > tolerance ** 2 * first:
        sent = rows.select(USER, ITEM).join(state.select(ITEM, F.col("_p").alias("_v")), ITEM)
        state = checkpointed(state.join(through_users(sent), ITEM).withColumn(
            "_q", weight * F.col("_p") - F.col("_back")).drop("_back"))
        step = error / total(state, F.col("_p") * F.col("_q"))
        state = state.withColumns({"_x": F.col("_x") + step * F.col("_p"),
                                   "_e": F.col("_e") - step * F.col("_q")}).drop("_q")
        before, error = error, total(state, F.col("_e") * F.col("_e") / weight)
        state = state.withColumn("_p", F.col("_e") / weight + error / before * F.col("_p"))
    return state.select(ITEM, "ratings", "mean_rating", (F.col("_x") + mean).alias("fair_score"))
