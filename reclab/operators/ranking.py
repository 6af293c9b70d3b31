"""Ranking: top k per key, global top k and dense ordinal positions.

``top_k_per_key`` is a ``row_number`` window with a rank filter, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so a hot key never ships more than k rows per
input partition. ``ordinal_positions`` numbers a sorted column without a single-partition
window: values are cut into ranges at approximate quantiles, each range is numbered locally
and shifted by the sizes of the ranges before it. ``rank_in_ranges`` ranks whole lists per key in
the same way, so that a key with most of the rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reclab.session import shared_dir


def top_k_per_key(df: DataFrame, key: str | list[str], order: list[Column], k: int | None,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the best ``k`` rows of every key by ``order`` (all rows when ``k`` is None),
    numbering them 1..k in ``rank_col``. ``order`` must end in a unique tie-breaker for the
    numbering to be deterministic."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def global_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` over the whole table, numbered 1..k.

    ``orderBy().limit()`` runs as a per-partition top k plus one merge of at most
    ``k x partitions`` rows; the numbering window then sees only those k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ordinal_positions(df: DataFrame, value_col: str, out_col: str = "idx",
                      ranges: int | None = None, weight_col: str | None = None,
                      exclusive: bool = True, rows_per_range: int = 2_000_000) -> DataFrame:
    """Add the running total of ``weight_col`` (1 per row when None) in ascending order of
    ``value_col``, counting rows strictly before each row (``exclusive``) or up to and
    including it. With distinct values and no weight this is the 0-based position.

    Ties in ``value_col`` are broken by nothing, so give distinct values when the position of
    each row matters. Rows are range-partitioned once by value; the ranges grow with the row count
    (about ``rows_per_range`` rows each, unless ``ranges`` is given), are numbered on their own
    and shifted by the totals of the ranges before them. An empty table gives an empty result."""
    spark = df.sparkSession
    if ranges is None:
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     df.count() // rows_per_range + 1)
    weight = F.lit(1).cast("long") if weight_col is None else F.col(weight_col)
    # Range bounds are sampled, so the ranges are kept in the shared folder: totals and numbering
    # then see the same ones, also after an executor was lost.
    shared_dir(spark)
    ranged = (df.withColumn("_w", weight).repartitionByRange(ranges, value_col)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    offsets = ranged.groupBy("_range").agg(F.sum("_w").alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    # At most ``ranges`` rows: a proven bound, so broadcasting is safe at any input size.
    joined = ranged.join(F.broadcast(offsets), "_range")
    local = Window.partitionBy("_range").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0)
    running = F.coalesce(F.sum("_w").over(local), F.lit(0))
    return (joined.withColumn(out_col, (F.col("_offset") + running).cast("long"))
            .drop("_w", "_range", "_offset"))


def rank_in_ranges(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank",
                   kept: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Number the rows of every key 1, 2, 3... by ``order``, however many rows a key has.

    The whole table is sorted by key and order in ranges, as many as the session's shuffle
    partitions unless ``ranges`` is given. Each range numbers its rows; a key that began in an
    earlier range continues from there. Only the columns ``kept`` (all, unless given) are carried
    on, so wide columns that merely decide the order are dropped with the sort. Nulls are a key of
    their own. Rows equal in ``order`` are numbered in any order. An empty table stays empty.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = [*keys, *order]
    # Range bounds are sampled, so the sorted rows are kept: every later step sees the same ranges.
    rows = (df.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
            .withColumn("_at", F.monotonically_increasing_id())
            .select(*(kept or df.columns), "_at").checkpoint()
            .withColumn("_range", F.shiftright("_at", 33)))
    earlier = (Window.partitionBy(*keys).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Only the first key of a range can have begun before it: at most one row for each range.
    begun = (rows.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
             .withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0")
             .select(F.col("_range").alias("_r"), F.struct(*keys).alias("_key"), "_before"))
    here = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy("_at"))
    before = F.when(F.struct(*keys).eqNullSafe(F.col("_key")), F.col("_before")).otherwise(0)
    return (rows.withColumn("_here", here).join(F.broadcast(begun), F.col("_range") == F.col("_r"), "left")
            .withColumn(rank_col, F.col("_here") + before)
            .drop("_at", "_range", "_r", "_key", "_before", "_here"))


def totals_before(df: DataFrame, keys: list[str], at: str, sums: list[str],
                  ranges: int | None = None, kept: list[str] | None = None) -> DataFrame:
    """For every row what its key had strictly before ``at``: the sum of each column of ``sums`` as
    ``before_<name>`` (0 if there is nothing) and the largest earlier ``at`` as ``before_<at>``.

    ``at`` is a whole number; rows of a key with the same one don't count for each other. The columns
    ``kept`` are carried on, which saves a join with the table. The table is cut into ranges by both, as many as the session's shuffle partitions unless ``ranges`` is given; a key that
    began in an earlier range continues from its totals, so a key with most of the rows is
    handled by many tasks. An empty table stays empty."""
    spark = df.sparkSession
    shared_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so the ranges are kept: every later step sees the same ones.
    kept = kept or []
    rows = (df.select(*dict.fromkeys([*keys, at, *kept, *sums])).repartitionByRange(ranges, *keys, at)
            .withColumn("_range", F.spark_partition_id()).checkpoint())

    def earlier(by: list[str], order: str) -> Window:
        return (Window.partitionBy(*by).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1))

    # Only the first key of a range can have begun before it: at most one row for each range.
    begun = (rows.groupBy(*keys, "_range").agg(*[F.sum(c).alias(c) for c in sums], F.max(at).alias(at))
             .select(F.col("_range").alias("_r"), F.struct(*keys).alias("_key"),
                     *[F.sum(c).over(earlier(keys, "_range")).alias(f"_{c}") for c in sums],
                     F.max(at).over(earlier(keys, "_range")).alias("_last"))
             .where("_last IS NOT NULL"))
    here = (Window.partitionBy(*keys, "_range").orderBy(at)
            .rangeBetween(Window.unboundedPreceding, -1))
    own = (F.col("_range") == F.col("_r")) & (F.struct(*keys) == F.col("_key"))
    local = rows.select("*", *[F.sum(c).over(here).alias(f"before_{c}") for c in sums],
                        F.max(at).over(here).alias(f"before_{at}"))
    return local.join(F.broadcast(begun), own, "left").select(
        *dict.fromkeys([*keys, at, *kept]), *[(F.coalesce(f"before_{c}", F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)))
                     .alias(f"before_{c}") for c in sums],
        F.coalesce(f"before_{at}", "_last").alias(f"before_{at}"))
