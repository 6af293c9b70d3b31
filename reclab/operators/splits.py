"""Reproducible random splits keyed on a row id.

Each row draws a uniform number from a seeded 64-bit hash of its key, so a row's side never
depends on partitioning, task retries or the order rows arrive in, and rerunning a job gives the
same split. Rows are independent draws, as with a seeded ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1 << 30


def uniform_from_key(key: Column, seed: int) -> Column:
    """A number in [0, 1) drawn from ``key`` and ``seed``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_RESOLUTION)) / float(_RESOLUTION)


def keyed_split(df: DataFrame, key: str, weights: list[float], names: list[str], seed: int,
                out_col: str = "split") -> DataFrame:
    """Label each row with one of ``names`` with probabilities proportional to ``weights``."""
    total = float(sum(weights))
    u = uniform_from_key(F.col(key), seed)
    label = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        label = (F.when(u < edge, F.lit(name)) if label is None
                 else label.when(u < edge, F.lit(name)))
    last = F.lit(names[-1])
    return df.withColumn(out_col, last if label is None else label.otherwise(last))


def fold_column(df: DataFrame, key: str, folds: int, seed: int, out_col: str = "fold") -> DataFrame:
    """Assign each row to one of ``folds`` folds (0-based int), for cross-validation."""
    u = uniform_from_key(F.col(key), seed + 7919)
    return df.withColumn(out_col, F.floor(u * folds).cast("int"))
