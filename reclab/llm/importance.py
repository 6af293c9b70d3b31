"""Importance resampling: draw the documents that look most like a target distribution."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import ascii_words, marked, written
from reclab.operators.ranking import rank_in_ranges
from reclab.session import checkpointed
from reclab.sources.tables import read_table

#: Values that the last step of a selection takes to the driver at most.
GATHERED = 10_000


# ---------------------------------------------------------------------------------- selection

def weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    """The value at which half of the total weight is reached in ascending order."""
    order = np.argsort(values, kind="stable")
    total = np.cumsum(weights[order])
    return int(values[order][np.searchsorted(total, total[-1] / 2)])


def nth_largest(values: DataFrame, column: str, n: int, gathered: int = GATHERED) -> int:
    """The ``n``-th largest value (from 1) of a long column without nulls, found without a sort.

    Every partition reports the medians of its values above and below a pivot, with their numbers.
    The next pivot is the median of these medians, weighted by the numbers, on the side where the
    wanted value lies. So each pass discards a quarter of what remains at least, and usually half.
    The last ``gathered`` values are selected from directly.
    """
    lowest, highest = -(1 << 63), (1 << 63) - 1
    left = values.select(F.col(column).alias("v"))
    count = held = left.count()
    if not 1 <= n <= count:
        raise ValueError(f"there is no value number {n} among {count}")

    def looked(pivot: int | None, low: int, high: int):
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            v = np.concatenate([b.column("v").to_numpy() for b in batches] or [np.empty(0, np.int64)])
            v = v[(v >= low) & (v <= high)]
            sides = [v, v[:0]] if pivot is None else [v[v > pivot], v[v < pivot]]
            medians = [int(np.partition(s, len(s) // 2)[len(s) // 2]) if len(s) else 0 for s in sides]
            yield pa.RecordBatch.from_pydict(
                {"above": [len(sides[0])], "median_above": [medians[0]], "below": [len(sides[1])],
                 "median_below": [medians[1]], "same": [len(v) - len(sides[0]) - len(sides[1])]})
        return look

    pivot, low, high = None, lowest, highest
    while count > gathered:
        seen = left.mapInArrow(looked(pivot, low, high), "above long, median_above long, "
                               "below long, median_below long, same long").toPandas()
        above, same = int(seen["above"].sum()), int(seen["same"].sum())
        if pivot is not None and above < n <= above + same:
            return pivot
        side = "above" if n <= above else "below"
        if pivot is not None and side == "above":
            low = pivot + 1
        elif pivot is not None:
            high, n = pivot - 1, n - above - same
        count = int(seen[side].sum())
        pivot = weighted_median(seen[f"median_{side}"].to_numpy()[seen[side] > 0],
                                seen[side].to_numpy()[seen[side] > 0])
        if count * 8 < held:
            left, held = checkpointed(left.where(F.col("v").between(low, high))), count
    rest = [row["v"] for row in left.where(F.col("v").between(low, high)).collect()]
    return sorted(rest, reverse=True)[n - 1]


# ---------------------------------------------------------------------------------- weights

def _buckets(words: Column, longest: int, buckets: int) -> Column:
    """The hash buckets of all runs of 1 to ``longest`` words."""
    runs, found = words, [words]
    for n in range(1, longest):
        follow = F.slice(words, n + 1, F.greatest(F.size(words) - n, F.lit(0)))
        first = F.slice(runs, 1, F.greatest(F.size(words) - n, F.lit(0)))
        runs = F.zip_with(first, follow, lambda a, b: F.concat(a, F.lit(" "), b))
        found.append(runs)
    return F.transform(F.concat(*found), lambda x: (F.crc32(x) % buckets).cast("int"))


def _hashed(docs: DataFrame, text_col: str, longest: int, buckets: int, *kept: Column) -> DataFrame:
    """The columns ``kept``, the number of words and the buckets of all features, written once."""
    rows = docs.select(*kept, ascii_words(text_col).alias("_words"))
    return written(rows.select(*rows.columns[:-1], F.size("_words").alias("n_words"),
                               _buckets(F.col("_words"), longest, buckets).alias("found")), "features")


def _counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the whole table."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("found").flatten().to_numpy(), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": counts[held]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in (hashed.select("found").mapInArrow(counted, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def feature_gains(docs: np.ndarray, target: np.ndarray) -> list[int]:
    """For each bucket, 1000 times the log of how much likelier it is in ``target`` than in
    ``docs``, rounded down. Both are counts by bucket; every bucket counts once more."""
    all_s, all_t = (int(x.sum()) + len(x) for x in (docs, target))
    return [math.floor(1000 * math.log((t + 1) * all_s / ((s + 1) * all_t)))
            for s, t in zip(docs.tolist(), target.tolist())]


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id",
                     text_col: str = "text", longest: int = 2, buckets: int = 10_000,
                     min_words: int = 20, seed: int = 7) -> DataFrame:
    """Score every document by how typical it is of ``target``, and draw the best by chance.

    Features are all runs of 1 to ``longest`` words, hashed into ``buckets``. A document's
    ``weight`` is the mean gain of its features (see ``feature_gains``). Its ``score`` adds Gumbel
    noise drawn from its id, so that taking the highest scores draws without replacement in
    proportion to the exponential of weight / 1000. Of the documents with ``min_words`` words or
    more, ``percent`` of a hundred are drawn; equal scores go by smaller id.

    The score at which the draw ends is selected from the medians of all partitions, and only the
    documents drawn are sorted. Returns a row for each row of ``docs``: the id, ``n_features``,
    ``weight``, ``score``, ``rank`` (1 for the highest score, null if not drawn), ``text_key`` (a
    hash of the text). Ids are integers. Null texts have no words and weight 0. Null ids come last
    among equal scores and share their noise, and so do rows that repeat an id. Without any
    document to draw all ranks are null, and an empty table gives an empty result.
    """
    hashed = _hashed(docs, text_col, longest, buckets, F.col(id_col).alias("id"),
                     F.xxhash64(text_col).alias("text_key"))
    gains = F.from_json(F.lit(json.dumps(feature_gains(
        _counts(hashed, buckets), _counts(_hashed(target, text_col, longest, buckets), buckets)))),
        "array<int>")
    total = F.aggregate("found", F.lit(0).cast("long"), lambda sum, b: sum + F.get(gains, b))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / (1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    rows = written(
        hashed.select("id", "text_key", "n_words", total.alias("total"),
                      F.size("found").cast("long").alias("n_features"))
        .withColumn("weight", F.expr("if(n_features = 0, 0, "
                                     "(total - pmod(total, n_features)) DIV n_features)"))
        .select("id", "text_key", "n_words", "n_features", "weight",
                (F.col("weight") + noise).alias("score")), "resampling-scores")

    drawable = F.col("n_words") >= min_words
    n_drawn = rows.where(drawable).count() * percent // 100
    # The complement turns smaller ids into larger values; null ids come last.
    order = F.coalesce(F.bitwise_not(F.col("id").cast("long")), F.lit(-(1 << 63)))
    if n_drawn:
        scores = rows.where(drawable)
        last = nth_largest(scores, "score", n_drawn)
        higher = scores.where(F.col("score") > last).count()
        ties = scores.where(F.col("score") == last).select(order.alias("order"))
        last_id = nth_largest(ties, "order", n_drawn - higher)
        chosen = drawable & ((F.col("score") > last) | ((F.col("score") == last) & (order >= last_id)))
    else:
        chosen = F.lit(False)
    # Rows that repeat the last id are all among the chosen; the rank tells how many are drawn.
    ranked = rank_in_ranges(rows.where(chosen), [], [F.desc("score"), F.desc(order)], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")).cast("long"))
    others = rows.where(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank", "text_key")


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that ``resample_towards`` draws, with all their columns.

    Rows that share an id and a text are drawn together."""
    drawn = (resample_towards(docs, target, id_col=id_col, text_col=text_col, **settings)
             .where("rank IS NOT NULL").select(id_col, "text_key", F.lit(True).alias("_drawn")).distinct())
    met, _ = marked(docs, [F.col(id_col), F.xxhash64(text_col)], drawn)
    return met.where("_drawn").drop("_drawn")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the texts of the table ``benchmark``."""
    return resample_towards(read_table(spark, data_dir, "documents", "doc_id", "text"),
                            read_table(spark, data_dir, "benchmark", "text")).drop("text_key")
