"""Item-to-item and user-to-user similarity from interaction tables.

Every symmetric measure shares one computation: pair statistics from the users' baskets, each
unordered pair produced once per user and added up where it is made, then joined to per-item
statistics (audience size or norm) and mirrored into both directions. Work grows with the sum
of squared basket sizes, which is why the activity bounds are applied before pairing.

The per-item statistics tables hold one row per item. They are broadcast when the number of items
is under the broadcast limit; otherwise Spark joins them by item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reclab.operators.heavy_baskets import heavy_pairs
from reclab.operators.joins import (broadcast_if_bounded, broadcast_limit, dealt_by, distinct_count,
                                    parts_for)
from reclab.operators.ranking import rank_in_ranges, top_k_per_key
from reclab.operators.ratings import ITEM, RATING, TS, USER, distinct_pairs, users_with_size

SMOOTHING = 100.0  # added to the union size in the smoothed Jaccard denominator
DIRECTED_SMOOTHING = 1000.0  # added to the geometric-mean audience in the order-aware score


def best_first(sim: str = "sim", other: str = "neighbor_id") -> list[Column]:
    """Ranking order of neighbour lists: similarity descending, then the smaller id."""
    return [F.col(sim).desc(), F.col(other).asc()]


def mirror(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Add the reverse of every ``(a, b, ...)`` row. Both orientations come from one pass over
    ``pairs`` (an explode of two structs), so the plan producing the pairs runs once."""
    rest = [c for c in pairs.columns if c not in (a, b)]
    both = F.array(F.struct(F.col(a).alias(a), F.col(b).alias(b)),
                   F.struct(F.col(b).alias(a), F.col(a).alias(b)))
    return pairs.select(F.explode(both).alias("_o"), *rest).select(
        F.col(f"_o.{a}").alias(a), F.col(f"_o.{b}").alias(b), *rest)


HOT_USER_ROWS = 10_000  # users holding more rows than this are paired apart from the others


def user_slices(rows: DataFrame, user: str = USER, slice_rows: int = HOT_USER_ROWS
                ) -> DataFrame | None:
    """``(user, _slices)`` for users holding more than ``slice_rows`` rows of ``rows``: the
    number of slices their rows are cut into; None when there is no such user. Counting the
    raw input (only its user column is read) over-estimates distinct items, which at worst
    cuts a user into a few more slices than needed. The table holds at most
    ``rows / slice_rows`` users, and it is broadcast only when its counted size is under the
    broadcast limit."""
    heavy = (rows.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > slice_rows)
             .select(user, F.ceil(F.col("_n") / slice_rows).cast("int").alias("_slices")))
    n_heavy = heavy.count()
    return broadcast_if_bounded(heavy, n_heavy) if n_heavy else None


def in_slices(cut: DataFrame, repeated: DataFrame, key: str, by: str, slices: DataFrame
              ) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a second join column ``_slice``: the rows of ``cut``
    are spread over the key's slices by their value of ``by``, those of ``repeated`` go to each."""
    count = F.coalesce("_slices", F.lit(1))
    return (cut.join(slices, key, "left").withColumn(
                "_slice", F.pmod(F.xxhash64(by), count).cast("int")).drop("_slices"),
            repeated.join(slices, key, "left").withColumn(
                "_slice", F.explode(F.sequence(F.lit(0), count - 1))).drop("_slices"))


def pair_parts(interactions: DataFrame, upper: int | None = None, user: str = USER,
               pairs_per_part: int = 2_000_000) -> int:
    """Partitions for the item pairs of all users, about ``pairs_per_part`` each. Copies count as
    rows, and users with more than ``upper`` (``HOT_USER_ROWS``) rows as if they had so many."""
    n = F.least("count", F.lit(upper or HOT_USER_ROWS))
    pairs = interactions.groupBy(user).count().agg(F.sum(n * (n - 1) / 2)).first()[0] or 0
    return parts_for(interactions, int(pairs), pairs_per_part)


def basket_pairs(rows: DataFrame, value: str | None, user: str, item: str, parts: int,
                 items: int | None) -> DataFrame:
    """``(item_a, item_b, c, dot)``, each pair of items that a user holds once, added up.

    Pairs are not shuffled one by one. Each item of a basket goes to its partition with the array of
    the basket's more popular items, and pairs are made and added up there. As only more popular items
    are listed, no item gets more than its own, smaller audience sends. These arrays are most of what
    is shuffled, so ids travel in 32 bits wherever a basket's ids fit. ``rows`` that lie in one
    partition for each user are not shuffled before."""
    held = rows.select(F.col(user).alias("_u"), F.col(item).cast("long").alias("_i"),
                       *([F.col(value).cast("double").alias("_v")] if value else []))
    sizes = held.groupBy("_i").agg(F.count(F.lit(1)).alias("_f"))
    if items is not None:
        sizes = broadcast_if_bounded(sizes, items)
    # Rows without a user leave after the grouping, so that all readers of ``rows`` share one shuffle.
    baskets = held.join(sizes, "_i").groupBy("_u").agg(
        F.sort_array(F.collect_list(F.struct("_f", *held.columns[1:]))).alias("_b")).where(
        F.when(F.col("_u").isNotNull(), F.size("_b")) > 1).select(
        *[F.col(f"_b.{name}").alias(name) for name in held.columns[1:]])
    small = (F.array_min("_i") >= -(1 << 31)) & (F.array_max("_i") < 1 << 31)
    baskets = baskets.select("*", F.when(small, F.col("_i").cast("array<int>")).alias("_small"),
                             F.when(~small, F.col("_i")).alias("_large"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("_at") + 2, F.size("_i")).alias(name)

    lists = baskets.select("*", F.posexplode("_i").alias("_at", "_a")).where(
        F.col("_at") + 1 < F.size("_i")).select(
        "_a", rest("_small"), rest("_large"),
        *([F.get("_v", F.col("_at")).alias("_va"), rest("_v")] if value else []))
    others = F.coalesce("_large", F.col("_small").cast("array<long>"))
    pairs = lists.repartition(parts, "_a").select("*", F.posexplode(others).alias("_at", "_b")).where(
        F.col("_a") != F.col("_b"))
    dot = F.col("_va") * F.get("_v", F.col("_at")) if value else F.lit(1.0)
    return pairs.select("_a", "_b", dot.alias("_dot")).groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("c"), F.sum("_dot").alias("dot")).select(
        F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b"), "c", "dot")


def pair_statistics(rows: DataFrame, value: str | None = None, user: str = USER,
                    item: str = ITEM, heavy: DataFrame | None = None,
                    parts: int | None = None, items: int | None = None) -> DataFrame:
    """``(item_a, item_b, c[, dot])`` for ``item_a < item_b`` held by a common user.

    ``c`` counts common users. With ``value`` the rows must be unique per ``(user, item)`` and
    ``dot`` is the sum over common users of the product of the two values.

    ``heavy`` (from ``user_slices``) names users with very large baskets. Their pairs come from
    products of matrix blocks, those of all other users from their baskets, and both are added up
    at the end. The pairs are added up in ``parts`` partitions (see ``pair_parts``). ``items``, an upper
    bound on the number of items, lets their audience sizes be broadcast when they are few."""
    light = rows if heavy is None else rows.join(heavy, user, "left_anti")
    pairs = basket_pairs(light, value, user, item, parts or parts_for(rows, 0, 1), items)
    if heavy is not None:
        products = heavy_pairs(rows.join(heavy, user, "left_semi"), user, item, value)
        pairs = pairs.unionByName(products.select(pairs.columns)).groupBy("item_a", "item_b").agg(
            F.sum("c").alias("c"), F.sum("dot").alias("dot"))
    return pairs if value else pairs.drop("dot")


def active_baskets(ratings: DataFrame, lower: int | None = 2, upper: int | None = 50) -> DataFrame:
    """Distinct ``(user_id, item_id)`` of users holding ``lower..upper`` distinct items."""
    pairs = distinct_pairs(ratings, by_user=True)
    if lower is None and upper is None:
        return pairs
    held = F.count(F.lit(1)).over(Window.partitionBy(USER))
    return pairs.where(F.col(USER).isNotNull()).withColumn("_held", held).where(
        (F.col("_held") >= (lower or 0)) & (F.col("_held") <= F.lit(upper) if upper is not None else F.lit(True))
    ).drop("_held")


def audience_sizes(baskets: DataFrame) -> DataFrame:
    """``(item_id, users)``: distinct users per item of a distinct ``(user, item)`` table."""
    return baskets.groupBy(ITEM).agg(F.count(F.lit(1)).alias("users"))


def item_frequency(ratings: DataFrame, lower: int | None = 2, upper: int | None = 50) -> DataFrame:
    """Number of users of moderate activity holding each item."""
    return audience_sizes(active_baskets(ratings, lower, upper))


def item_cooccurrence(ratings: DataFrame, lower: int | None = 2,
                      upper: int | None = 50) -> DataFrame:
    """``(item_a, item_b, users)`` in both directions, no diagonal."""
    stats = pair_statistics(active_baskets(ratings, lower, upper),
                            heavy=None if upper is not None else user_slices(ratings),
                            parts=pair_parts(ratings, upper), items=distinct_count(ratings, ITEM))
    return mirror(stats.select("item_a", "item_b", F.col("c").alias("users")))


def _with_sizes(pairs: DataFrame, sizes: DataFrame, value: str, items: int) -> DataFrame:
    """``pairs`` with ``value`` of both items as ``_fa`` and ``_fb``. ``items`` is an upper bound on the
    rows of ``sizes``, which are broadcast if they are few enough, so that the pairs stay in place."""
    sizes = broadcast_if_bounded(sizes.select(ITEM, value), items)
    a = sizes.select(F.col(ITEM).alias("item_a"), F.col(value).alias("_fa"))
    b = sizes.select(F.col(ITEM).alias("item_b"), F.col(value).alias("_fb"))
    return pairs.join(a, "item_a").join(b, "item_b")


def smoothed_jaccard(ratings: DataFrame, lower: int | None = 2, upper: int | None = 50,
                     smoothing: float = SMOOTHING) -> DataFrame:
    """``c / (f(a) + f(b) - c + smoothing)`` for co-occurring pairs, both directions.

    ``f`` and ``c`` count users holding ``lower..upper`` distinct items (no bound when None)."""
    baskets, items = active_baskets(ratings, lower, upper), distinct_count(ratings, ITEM)
    stats = pair_statistics(baskets, heavy=None if upper is not None else user_slices(ratings),
                            parts=pair_parts(ratings, upper), items=items)
    scored = _with_sizes(stats, audience_sizes(baskets), "users", items)
    sim = F.col("c") / (F.col("_fa") + F.col("_fb") - F.col("c") + F.lit(smoothing))
    return mirror(scored.select("item_a", "item_b", sim.cast("double").alias("sim")))


def jaccard_matrix(ratings: DataFrame, item_range: tuple[int | None, int | None] | None = None
                   ) -> DataFrame:
    """Exact Jaccard of item audiences for pairs sharing a user, both directions.

    ``item_range`` keeps only items whose audience size lies in the inclusive range; removing
    items never changes the score of a surviving pair."""
    baskets = distinct_pairs(ratings, by_user=True)
    if item_range is not None:
        keep = users_with_size(baskets, item_range[0], item_range[1], user=ITEM, size_of=USER,
                               distinct=True)
        baskets = baskets.join(keep, ITEM, "left_semi")
    items = distinct_count(ratings, ITEM)
    stats = pair_statistics(baskets, heavy=user_slices(ratings), parts=pair_parts(ratings), items=items)
    scored = _with_sizes(stats, audience_sizes(baskets), "users", items)
    sim = F.col("c") / (F.col("_fa") + F.col("_fb") - F.col("c"))
    return mirror(scored.select("item_a", "item_b", sim.cast("double").alias("sim")))


def pad_with_zero_scores(ranked_sparse: DataFrame, items: DataFrame, k: int,
                         candidates: DataFrame | None = None, item: str = "item_id",
                         other: str = "neighbor_id") -> DataFrame:
    """Complete the lists of ``items`` with zero-score neighbours from ``candidates`` (default:
    ``items``) and keep the best ``k`` of each.

    Ties go to the smaller id, so a zero-score neighbour can only come from the ``k + 1``
    smallest candidate ids (one of them may be the item itself). Those ids travel as one
    broadcast array, which bounds the padding to ``k + 1`` rows per item whatever the
    catalogue size."""
    pool = items if candidates is None else candidates
    lowest = (pool.select(F.col(item).alias("_id")).orderBy("_id").limit(k + 1)
              .agg(F.collect_list("_id").alias("_lowest")))
    pads = (items.select(F.col(item)).crossJoin(F.broadcast(lowest))
            .select(item, F.explode("_lowest").alias(other))
            .where(F.col(item) != F.col(other))
            .withColumn("sim", F.lit(0.0)))
    # A neighbour that is in both keeps its own score. The lists, which may be costly, are read once.
    merged = (ranked_sparse.select(item, other, "sim").unionByName(pads)
              .groupBy(item, other).agg(F.max("sim").alias("sim")))
    return top_k_per_key(merged, item, best_first("sim", other), k)


def jaccard_top_k(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` best neighbours by exact Jaccard, zero-score items filling short lists."""
    sparse = jaccard_matrix(ratings).select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "sim")
    top = top_k_per_key(sparse, "item_id", best_first(), k).drop("rank")
    items = ratings.select(F.col(ITEM).alias("item_id")).distinct()
    return pad_with_zero_scores(top, items, k)


def seed_jaccard(interactions: DataFrame, seeds: DataFrame, k: int = 2) -> DataFrame:
    """For every seed item present in ``interactions``, its ``k`` closest items by exact
    Jaccard (zero scores included), as ``(item_id, neighbor_id, sim)`` edges.

    The seed semi-join is applied to one side before the self-join, so the work grows with the
    seeds' audiences rather than with all pairs."""
    baskets = distinct_pairs(interactions)
    sizes = audience_sizes(baskets)
    seed_rows = baskets.join(seeds.select(F.col(ITEM)), ITEM, "left_semi")
    left = seed_rows.select(F.col(USER).alias("_u"), F.col(ITEM).alias("item_id"))
    right = baskets.select(F.col(USER).alias("_u"), F.col(ITEM).alias("neighbor_id"))
    common = (left.join(right, "_u").where(F.col("item_id") != F.col("neighbor_id"))
              .groupBy("item_id", "neighbor_id").agg(F.count(F.lit(1)).alias("c")))
    fa = sizes.select(F.col(ITEM).alias("item_id"), F.col("users").alias("_fa"))
    fb = sizes.select(F.col(ITEM).alias("neighbor_id"), F.col("users").alias("_fb"))
    sim = F.col("c") / (F.col("_fa") + F.col("_fb") - F.col("c"))
    sparse = common.join(fa, "item_id").join(fb, "neighbor_id").select(
        "item_id", "neighbor_id", sim.cast("double").alias("sim"))
    top = top_k_per_key(sparse, "item_id", best_first(), k).drop("rank")
    present_seeds = sizes.join(seeds.select(F.col(ITEM)), ITEM, "left_semi").select(
        F.col(ITEM).alias("item_id"))
    candidates = sizes.select(F.col(ITEM).alias("item_id"))
    return pad_with_zero_scores(top, present_seeds, k, candidates).drop("rank")


def symmetrize_neighbors(edges: DataFrame) -> DataFrame:
    """Add each edge's reverse, drop repeated ``(item_id, neighbor_id, sim)`` triples and rank
    every item's whole list (sim descending, smaller neighbour first). Lists are not cut."""
    both = edges.select("item_id", "neighbor_id", "sim").unionByName(
        edges.select(F.col("neighbor_id").alias("item_id"), F.col("item_id").alias("neighbor_id"),
                     "sim"))
    return rank_in_ranges(both.distinct(), ["item_id"], best_first()).select(
        "item_id", "rank", "neighbor_id", "sim")


def item_cosine(current: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Cosine between item rating columns for pairs with a common user, both directions.

    ``current`` must hold one rating per ``(user_id, item_id)``. Each norm covers every user
    who rated the item. ``raw``, the table ``current`` was reduced from, is the cheaper input
    for finding heavy users."""
    norms = current.groupBy(ITEM).agg(F.sqrt(F.sum(F.col(RATING) * F.col(RATING))).alias("norm"))
    raw = raw if raw is not None else current
    items = distinct_count(raw, ITEM)
    stats = pair_statistics(current, value=RATING, heavy=user_slices(raw), parts=pair_parts(raw),
                            items=items)
    scored = _with_sizes(stats, norms, "norm", items)
    sim = F.least(F.lit(1.0), F.col("dot") / (F.col("_fa") * F.col("_fb")))
    return mirror(scored.where(F.col("dot") != 0).select("item_a", "item_b", sim.alias("sim")))


def directed_events(events: DataFrame, lower: int | None = 2, upper: int | None = 50
                    ) -> DataFrame:
    """Distinct ``(user_id, item_id, ts)`` events of users with ``lower..upper`` events."""
    distinct = dealt_by(events.select(USER, ITEM, TS), USER, ITEM, TS).distinct()
    keep = users_with_size(distinct, lower, upper, size_of=[ITEM, TS], distinct=True)
    return distinct.join(keep, USER, "left_semi")


def directed_cooccurrence(events: DataFrame, lower: int | None = 2, upper: int | None = 50
                          ) -> DataFrame:
    """``(item_a, item_b, n)``: over ordered pairs of two different events of one user, how
    often ``item_a`` was played no later than ``item_b``. Pairs seen only in reverse keep
    ``n = 0``; equal times count both ways; a repeated item gives a self-pair."""
    kept = directed_events(events, lower, upper)
    left = kept.select(F.col(USER).alias("_u"), F.col(ITEM).alias("item_a"), F.col(TS).alias("_ta"))
    right = kept.select(F.col(USER).alias("_u"), F.col(ITEM).alias("item_b"), F.col(TS).alias("_tb"))
    different = ~((F.col("item_a") == F.col("item_b")) & (F.col("_ta") == F.col("_tb")))
    joined = left.join(right, "_u").where(different)
    return joined.groupBy("item_a", "item_b").agg(
        F.sum(F.when(F.col("_ta") <= F.col("_tb"), 1).otherwise(0)).cast("long").alias("n"))


def directed_similarity(events: DataFrame, lower: int | None = 2, upper: int | None = 50,
                        smoothing: float = DIRECTED_SMOOTHING) -> DataFrame:
    """Order-aware score ``c(a -> b) / (sqrt(f(a) * f(b)) + smoothing)`` as
    ``(item_id, neighbor_id, sim)``; ``f`` counts distinct kept users per item. Not symmetric."""
    kept = directed_events(events, lower, upper)
    sizes = audience_sizes(kept.select(USER, ITEM).distinct())
    counts = directed_cooccurrence(events, lower, upper)
    scored = _with_sizes(counts, sizes, "users", distinct_count(events, ITEM))
    sim = F.col("n") / (F.sqrt(F.col("_fa") * F.col("_fb")) + F.lit(smoothing))
    return scored.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"),
                         sim.cast("double").alias("sim"))


def user_norms(df: DataFrame, user: str = USER) -> DataFrame:
    """``(user, norm)``: the Euclidean norm of each user's ratings."""
    return df.groupBy(user).agg(F.sqrt(F.sum(F.col(RATING) * F.col(RATING))).alias("norm"))


def user_cosine(probes: DataFrame, users: DataFrame, probe_col: str = "newcomer_id",
                slice_rows: int = HOT_USER_ROWS, terms_per_part: int = 2_000_000) -> DataFrame:
    """Cosine between each probe user's ratings and every user's ratings, aligned by item.

    Both inputs hold one rating per ``(user_id, item_id)``. Norms cover all of a user's items;
    only pairs with a common item get a row, with ``common`` = number of common items.

    The result grows with probes times users, so its terms are not shuffled: every user's ratings lie
    in one partition, the probes' ratings are broadcast, and each partition adds up about
    ``terms_per_part`` products. Probes with too many ratings for a broadcast are joined by item. An
    item that more than ``slice_rows`` users rated is then cut into slices by user, and the probes'
    ratings of it travel to every slice, so no task holds a hot item."""
    norms = user_norms(probes).select(USER, F.col("norm").alias("_np"))
    p = probes.join(norms, USER).select(F.col(USER).alias(probe_col), ITEM, F.col(RATING).alias("_rp"),
                                        "_np")
    n_probes = probes.count()
    holders = broadcast_if_bounded(probes.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n")), n_probes)
    terms = users.join(holders, ITEM).agg(F.sum("_n")).first()[0] or 0
    square = F.sum(F.col(RATING) * F.col(RATING)).over(Window.partitionBy(USER))
    u = users.repartition(parts_for(users, terms, terms_per_part), USER).select(
        USER, ITEM, F.col(RATING).alias("_ru"), F.sqrt(square).alias("_nu"))
    keys = [ITEM]
    if n_probes > broadcast_limit(p):
        slices = user_slices(users, ITEM, slice_rows)
        if slices is not None:
            u, p = in_slices(u, p, ITEM, USER, slices)
            keys.append("_slice")
    dots = u.join(broadcast_if_bounded(p, n_probes), keys).groupBy(probe_col, USER).agg(
        F.sum(F.col("_rp") * F.col("_ru")).alias("_dot"), F.count(F.lit(1)).cast("int").alias("common"),
        F.max("_np").alias("_np"), F.max("_nu").alias("_nu"))
    sim = F.least(F.lit(1.0), F.col("_dot") / (F.col("_np") * F.col("_nu")))
    return dots.where(F.col("_dot") != 0).select(probe_col, USER, sim.alias("sim"), "common")
