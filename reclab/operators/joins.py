"""Helpers for joins and groupings: broadcasting only behind a size check, and partitions that grow
with the rows.

``broadcast_if_bounded`` takes an upper bound on the rows of the small side, computed from a
cheap aggregate (for example ``k x distinct items`` for neighbour lists), and hints a broadcast
only when that bound is under ``spark.reclab.broadcastMaxRows``. Beyond it the join is left to
adaptive execution, which plans a sort-merge join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_CONF = "spark.reclab.broadcastMaxRows"
DEFAULT_MAX_ROWS = 2_000_000
GROUPED_ROWS = 1_000_000  # rows that one task groups by keys that hardly repeat


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))


def broadcast_if_bounded(df: DataFrame, row_bound: int) -> DataFrame:
    """``df`` with a broadcast hint when ``row_bound`` (a proven upper bound on its rows) is
    within the configured limit, else ``df`` unchanged."""
    return F.broadcast(df) if row_bound <= broadcast_limit(df) else df


def distinct_count(df: DataFrame, column: str) -> int:
    """Exact number of distinct values of one column (a small aggregate job)."""
    return df.select(column).distinct().count()


def parts_for(df: DataFrame, rows: int, rows_per_part: int) -> int:
    """Partitions for ``rows`` rows of about ``rows_per_part`` each, at least as many as the session's
    shuffle partitions."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(width, rows // rows_per_part + 1)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one partition and at most about ``GROUPED_ROWS`` rows in each.

    For groupings in which most groups are single rows. Summing up before the exchange would save
    no row there, but would hold all groups of an input split in memory. The number of partitions
    follows the rows, as well compressed partitions, joined by their size on disk, would too."""
    rows, width = df.count(), parts_for(df, 0, 1)
    return df.repartition(max(rows // GROUPED_ROWS, min(width - 1, rows * 20 // GROUPED_ROWS)) + 1, *keys)
