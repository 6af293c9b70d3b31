"""Cleaning, filtering, splitting and profiling of rating tables.

Ratings arrive with exact copies, later re-ratings of the same pair and null ratings. The
*current* rating of a ``(user_id, item_id)`` pair is, among its rows with a non-null rating,
the one with the largest ``ts``, ties going to the larger rating. It is a max over
``struct(ts, rating)``, which is associative, so it aggregates partially before the shuffle and
gives the same answer in any arrival order or after replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclab.operators.joins import broadcast_if_bounded, dealt_by, distinct_count

USER, ITEM, RATING, TS = "user_id", "item_id", "rating", "ts"


def current_ratings(ratings: DataFrame, by_user: bool = False) -> DataFrame:
    """One row per pair with at least one non-null rating: ``(user_id, item_id, rating, ts)``.

    ``by_user`` keeps all rows of a user in one partition, which saves later groupings by user a
    shuffle."""
    latest = (dealt_by(ratings.select(USER, ITEM, RATING, TS), USER, *([] if by_user else [ITEM]))
              .where(F.col(RATING).isNotNull()).groupBy(USER, ITEM)
              .agg(F.max(F.struct(F.col(TS), F.col(RATING))).alias("_cur")))
    return latest.select(USER, ITEM, F.col("_cur.rating").alias(RATING), F.col("_cur.ts").alias(TS))


def distinct_pairs(df: DataFrame, user: str = USER, item: str = ITEM, by_user: bool = False
                   ) -> DataFrame:
    """Distinct ``(user, item)`` rows; rating values and nulls do not matter. ``by_user`` keeps all
    rows of a user in one partition, as in ``current_ratings``."""
    return dealt_by(df.select(user, item), user, *([] if by_user else [item])).distinct()


def users_with_size(df: DataFrame, lower: int | None, upper: int | None,
                    user: str = USER, size_of: str | list[str] = ITEM,
                    distinct: bool = False) -> DataFrame:
    """User ids whose number of distinct ``size_of`` values lies in ``[lower, upper]``.
    ``distinct`` declares the rows already distinct, which saves one aggregation."""
    cols = [size_of] if isinstance(size_of, str) else list(size_of)
    rows = df.select(user, *cols)
    sizes = (rows if distinct else rows.distinct()).groupBy(user).agg(
        F.count(F.lit(1)).alias("_size"))
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col("_size") >= lower)
    if upper is not None:
        cond = cond & (F.col("_size") <= upper)
    return sizes.where(cond).select(user)


def filter_active_users(ratings: DataFrame, lower: int = 2, upper: int = 50) -> DataFrame:
    """Every row of users holding ``lower..upper`` distinct items (inclusive)."""
    return ratings.join(users_with_size(ratings, lower, upper), USER, "left_semi").select(
        *ratings.columns)


def filter_item_support(ratings: DataFrame, lower: int = 1, upper: int = 50) -> DataFrame:
    """Every row of items rated by ``lower..upper`` distinct users (inclusive). The items to keep are
    broadcast when there are few, so that no task sorts all rows of a popular item."""
    keep = users_with_size(ratings, lower, upper, user=ITEM, size_of=USER)
    keep = broadcast_if_bounded(keep, distinct_count(ratings, ITEM))
    return ratings.join(keep, ITEM, "left_semi").select(*ratings.columns)


def split_label(ts: str = TS) -> F.Column:
    """``train`` for ``ts % 10`` in 0..5, ``validation`` for 6..7, ``test`` for 8..9."""
    digit = F.pmod(F.col(ts), F.lit(10))
    return (F.when(digit <= 5, F.lit("train"))
            .when(digit <= 7, F.lit("validation"))
            .otherwise(F.lit("test")))


def split_by_modulo(current: DataFrame) -> DataFrame:
    """Current ratings with a ``split`` column chosen by the last digit of ``ts``."""
    return current.withColumn("split", split_label())


def positive_ratings(newcomers: DataFrame) -> DataFrame:
    """Rows with ``rating > 0``; 0 means "not seen". Copies stay."""
    return newcomers.where(F.col(RATING) > 0).select(USER, ITEM, RATING)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (one short job that reads a single row)."""
    if df.isEmpty():
        raise ValueError(f"no rows left: {what}")
    return df


def rating_summary(ratings: DataFrame) -> DataFrame:
    """``(n, users, items)``: all rows and exact distinct users and items."""
    return ratings.agg(F.count(F.lit(1)).alias("n"),
                       F.count_distinct(USER).alias("users"),
                       F.count_distinct(ITEM).alias("items"))


def approx_rating_summary(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(n, users, items)`` with HyperLogLog++ estimates of the distinct counts."""
    return ratings.agg(F.count(F.lit(1)).alias("n"),
                       F.approx_count_distinct(USER, rsd).alias("users"),
                       F.approx_count_distinct(ITEM, rsd).alias("items"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``; null is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def item_rating_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item: exact count and approximate median and 90th percentile of its ratings."""
    return (current.groupBy(ITEM)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(RATING, [0.5, 0.9], accuracy).alias("_q"))
            .select(ITEM, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def baskets(ratings: DataFrame) -> DataFrame:
    """Each user's sorted set of items, ``(user_id, items, n_items)``."""
    return (ratings.groupBy(USER)
            .agg(F.array_sort(F.collect_set(ITEM)).alias("items"))
            .withColumn("n_items", F.size("items")))


def time_of_day(seconds: F.Column) -> F.Column:
    """``HH:mm:ss`` of epoch seconds in UTC, independent of the session time zone."""
    sec = F.pmod(seconds, F.lit(86400))

    def part(c: F.Column) -> F.Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat_ws(":", part(F.floor(sec / 3600)), part(F.floor(F.pmod(sec, F.lit(3600)) / 60)),
                       part(F.pmod(sec, F.lit(60))))


def user_rating_span(ratings: DataFrame) -> DataFrame:
    """Per user: first and last ``ts``, the UTC time of day of the first, whole days between."""
    spans = ratings.groupBy(USER).agg(F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"))
    return spans.select(
        USER, "first_ts", "last_ts",
        time_of_day(F.col("first_ts")).alias("first_time"),
        ((F.col("last_ts") - F.col("first_ts")) / 86400).cast("long").alias("span_days"))


def quality_checks(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data-quality counts ``(check_name, n)`` from one grouping of identical rows.

    Grouping by all four columns gives copies directly; grouping those groups by pair counts
    distinct ``(rating, ts)`` per pair; orphan items are found on the grouped rows."""
    groups = ratings.groupBy(USER, ITEM, RATING, TS).agg(F.count(F.lit(1)).alias("c"))
    known = catalog.select(ITEM).distinct()
    flags = groups.join(known.withColumn("_known", F.lit(True)), ITEM, "left")
    row_checks = flags.agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(RATING).isNull(), F.col("c"))), F.lit(0)).alias("null_rating"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("c"))), F.lit(0)).alias("orphan_item"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("copies"),
        F.coalesce(F.sum(F.when(F.col(RATING).isNotNull()
                                & ~F.col(RATING).between(0.5, 5.0), F.col("c"))), F.lit(0))
        .alias("out_of_range"))
    rerated = (groups.groupBy(USER, ITEM).agg(F.count(F.lit(1)).alias("versions"))
               .agg(F.count(F.when(F.col("versions") > 1, 1)).alias("rerated_pairs")))
    both = row_checks.crossJoin(rerated)
    names = ["rows", "null_rating", "orphan_item", "copies", "rerated_pairs", "out_of_range"]
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n")) for n in names
    ])).alias("c")).select("c.check_name", "c.n")
