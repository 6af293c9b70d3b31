"""Approximate item similarity for catalogues where exact pair products are too costly.

* ``sampled_cosine`` samples rating entries before the pair join (the column-sampling scheme
  of DIMSUM): an entry of item ``j`` is kept with probability ``p_j = min(1, sqrt(g) / |c_j|)``
  and weighted by ``1 / min(sqrt(g), |c_j|)``, so the sum of weighted products over kept
  entries is an unbiased estimate of the cosine, and popular items (large norms) shed most of
  their entries. Pairs with cosine above ``threshold`` are estimated well; ``g`` is
  ``oversampling * log(items) / threshold``, and the relative error of a pair near the
  threshold shrinks like ``1 / sqrt(oversampling)``.
* ``minhash_neighbors`` summarises each item's audience by the minima of seeded hashes of its
  users (one aggregation with partial aggregation, nothing collected), finds candidate pairs
  that agree on a whole band of minima, and estimates Jaccard as the share of agreeing minima.

Draws are seeded hashes of the row keys, so results repeat exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclab.operators.ranking import top_k_per_key
from reclab.operators.ratings import ITEM, RATING, USER, distinct_pairs
from reclab.operators.similarity import (best_first, mirror, pair_parts, pair_statistics,
                                         user_slices)
from reclab.operators.splits import uniform_from_key
from reclab.session import checkpointed


def sampled_cosine(current: DataFrame, threshold: float = 0.5, seed: int = 12345,
                   oversampling: float = 100.0) -> DataFrame:
    """Estimated cosine ``(item_a, item_b, sim)`` of current-rating columns, both directions,
    for pairs that keep a common sampled user."""
    norms = current.groupBy(ITEM).agg(F.sqrt(F.sum(F.col(RATING) * F.col(RATING))).alias("_n"))
    n_items = norms.count()
    root_g = math.sqrt(oversampling * math.log(max(n_items, 2)) / threshold)
    draw = uniform_from_key(F.concat_ws(":", F.col(USER).cast("string"),
                                        F.col(ITEM).cast("string")), seed)
    keep = F.least(F.lit(1.0), F.lit(root_g) / F.col("_n"))
    scale = F.least(F.lit(root_g), F.col("_n"))
    sampled = (current.join(norms, ITEM).where((F.col("_n") > 0) & (draw < keep))
               .select(USER, ITEM, (F.col(RATING) / scale).alias("_w")))
    parts = pair_parts(sampled)
    stats = pair_statistics(sampled.repartition(parts, USER), value="_w", heavy=user_slices(current),
                            parts=parts, items=n_items)
    return mirror(stats.where(F.col("dot") != 0).select("item_a", "item_b",
                                                        F.col("dot").alias("sim")))


def minhash_signatures(baskets: DataFrame, hashes: int, seed: int) -> DataFrame:
    """``(item_id, m0 .. m{hashes-1})``: per item the minimum of each seeded user hash."""
    return baskets.groupBy(ITEM).agg(*[
        F.min(F.xxhash64(F.col(USER), F.lit(seed + j))).alias(f"m{j}") for j in range(hashes)])


def minhash_neighbors(interactions: DataFrame, k: int = 10, hashes: int = 64, bands: int = 32,
                      seed: int = 12345) -> DataFrame:
    """Each item's ``k`` best neighbours ``(item_id, rank, neighbor_id, sim)`` by estimated
    Jaccard of audiences, among items agreeing with it on at least one band of minima.

    Items whose minima are all equal, such as the many items that only one busy user holds, are
    compared as one. Ties go to the smaller id, so no list needs more than the ``k + 1`` smallest
    of them (one may be the item itself)."""
    if hashes % bands:
        raise ValueError("hashes must be a multiple of bands")
    width = hashes // bands
    minima = [f"m{j}" for j in range(hashes)]
    items = checkpointed(minhash_signatures(distinct_pairs(interactions), hashes, seed).select(
        F.col(ITEM).alias("item_id"), F.xxhash64(*minima).alias("kind"),
        F.array(*minima).alias("minima")))
    kinds = items.groupBy("kind").agg(F.first("minima").alias("minima"))
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col("minima")[j] for j in range(b * width, (b + 1) * width)])
                     for b in range(bands)])
    banded = kinds.select("kind", F.explode(keys).alias("band"))
    candidates = (banded.withColumnRenamed("kind", "a").join(banded.withColumnRenamed("kind", "b"), "band")
                  .where("a < b").select("a", "b").distinct())
    agree = F.size(F.filter(F.zip_with("_ma", "_mb", lambda x, y: x == y), lambda same: same))
    scored = (candidates.join(kinds.select(F.col("kind").alias("a"), F.col("minima").alias("_ma")), "a")
              .join(kinds.select(F.col("kind").alias("b"), F.col("minima").alias("_mb")), "b")
              .select("a", "b", (agree / F.lit(float(hashes))).alias("sim")))
    itself = kinds.select(F.col("kind").alias("a"), F.col("kind").alias("b"), F.lit(1.0).alias("sim"))
    lowest = top_k_per_key(items.select(F.col("kind").alias("b"), F.col("item_id").alias("neighbor_id")),
                           "b", [F.col("neighbor_id").asc()], k + 1).drop("rank")
    lists = top_k_per_key(mirror(scored, "a", "b").unionByName(itself).join(lowest, "b"),
                          "a", best_first(), k + 1).select(F.col("a").alias("kind"), "neighbor_id", "sim")
    others = items.select("item_id", "kind").join(lists, "kind").where("item_id <> neighbor_id")
    return top_k_per_key(others, "item_id", best_first(), k).select(
        "item_id", "rank", "neighbor_id", "sim")
