"""Evaluation metrics over tables of labels, scores and predictions.

All metrics are aggregates, so they run distributed and return one small DataFrame. The exact
ROC AUC counts, for each distinct score, the negatives ranked below it; that running count uses
``ordinal_positions``, which never gathers the scores into one partition.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclab.operators.ranking import ordinal_positions


def probability_of_one(probability: str = "probability") -> Column:
    """P(label = 1) from a classifier's probability vector."""
    return vector_to_array(F.col(probability))[1]


def accuracy_error(df: DataFrame, label: str = "label", prediction: str = "prediction"
                   ) -> DataFrame:
    """``(n, accuracy, error)``: share of rows where the prediction equals the label."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "error", F.lit(1.0) - F.col("accuracy"))


def roc_auc(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """``(positives, negatives, auc)``: probability that a random positive scores above a
    random negative, equal scores counting one half; null when a class is empty."""
    per_score = df.groupBy(score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"))
    below = ordinal_positions(per_score, score, "_neg_below", weight_col="_neg")
    totals = below.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"))
    pairs = F.col("positives") * F.col("negatives")
    return totals.select("positives", "negatives",
                         F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def weighted_f1(df: DataFrame, label: str, prediction: str, total_name: str = "*") -> DataFrame:
    """Per true class ``(class_name, n, f1)`` plus one row ``total_name`` holding the total n
    and the F1 weighted by class size. F1 is 0 when precision and recall are both 0."""
    true_counts = df.groupBy(F.col(label).alias("class_name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label) == F.col(prediction), 1)).alias("_tp"))
    predicted = df.groupBy(F.col(prediction).alias("class_name")).agg(
        F.count(F.lit(1)).alias("_pred"))
    per = true_counts.join(predicted, "class_name", "left").withColumn(
        "_pred", F.coalesce("_pred", F.lit(0)))
    p = F.try_divide(F.col("_tp"), F.col("_pred"))
    r = F.col("_tp") / F.col("n")
    f1 = F.when(F.col("_tp") == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    per = per.select("class_name", "n", f1.alias("f1"))
    total = per.agg(F.lit(total_name).alias("class_name"), F.sum("n").alias("n"),
                    (F.sum(F.col("n") * F.col("f1")) / F.sum("n")).alias("f1"))
    return per.unionByName(total)


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``(scored, rmse)`` over rows with a non-null, non-NaN prediction."""
    ok = df.where(F.col(prediction).isNotNull() & ~F.isnan(prediction))
    return ok.agg(F.count(F.lit(1)).alias("scored"),
                  F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))
