"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.llm.common import running_total, uniform
from reclab.session import checkpointed
from reclab.sources.tables import read_table

#: Most sources whose limits are broadcast; with more, they are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+", ""),
                    r"[\x20\x09-\x0D]+")
    # An empty string splits into one empty part, and trailing white space leaves one behind.
    return (F.size(words) - F.when(F.element_at(words, -1) == "", 1).otherwise(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code point order with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, ((place - 1) % len(weights)) + 1))


def source_targets(sources: DataFrame, budget: float | None = None,
                   max_repeats: int = 3) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` words (all words, unless given) by weight.

    No target exceeds ``max_repeats`` times its source's size; what a full source leaves is
    shared among the others by weight. Sources are filled in the order in which they fill up, so
    one pass finds ``level``, the words that each unit of weight has received at the end.
    ``sources`` has one row per source (source, source_size, weight).
    """
    full = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything) if budget is None else F.lit(float(budget))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((total - F.coalesce(F.sum("_full").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (sources.withColumn("_full", full)
            .withColumn("_fills_at", F.col("_full") / F.col("weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_fills_at"),
                                               F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_fills_at") <= F.col("_level"), F.col("_full"))
                        .otherwise(F.coalesce(F.col("_level") * F.col("weight"), F.col("_full"))))
            .drop("_full", "_fills_at", "_level"))


def serve_queues(docs: DataFrame, *kept: Column, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3),
                 budget: float | None = None, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``mix_sources``, not yet in order, with the columns ``kept`` of ``docs``."""
    queue = [F.col(id_col).alias("id"), F.col(source_col).alias("source"),
             word_count(text_col).alias("size"), uniform(id_col, text_col, seed=seed).alias("spot")]
    rows = checkpointed(docs.select(*queue))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, weights), budget, max_repeats)
    numbered = checkpointed(targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("_no")))
    small = F.broadcast(numbered) if numbered.count() <= BROADCAST_SOURCES else numbered
    queued = ((docs.select(*queue, *kept) if kept else rows)
              .join(small, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    served = running_total(queued, ["_no"], "spot", "size", rows.count(), "served", ["id", "size"])
    # Copy k of a document is taken when k * source_size + served - size / 2 <= target.
    room = F.col("target") - F.col("served") + F.col("size") / 2
    copies = F.when((F.col("size") == 0) | (room < 0), 0).otherwise(
        F.least(F.lit(max_repeats), F.floor(room / F.col("source_size")) + 1))
    finish = [F.when(F.col("target") > 0, (F.col("served") + k * F.col("source_size"))
                     / F.col("target")) for k in range(max_repeats)]
    return (served.withColumn("copies", copies.cast("int")).withColumn("finish_time", finish[0])
            .withColumn("finish_times", F.slice(F.array(*finish), F.lit(1), F.col("copies"))))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """How often the mixture takes each document, in the order in which it is served.

    Each source queues its documents in shuffled order, up to ``max_repeats`` times over. A
    document's finish time is the running total of its source's words divided by the source's
    weight in the mixture (its target); serving by finish time keeps all sources in proportion at
    every point. The whole budget is spent when each source has received its target, at time 1,
    where the order is cut: a document counts as served when at least half of it was. So a
    source's words differ from its target by half a document at most.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted), ``source``, ``copies``, ``finish_time``, ``spot`` (the place in the shuffled
    queue, from 0 to 1) and ``finish_times`` (one for each copy taken), range-sorted by finish
    time. Null texts have size 0 and are never taken; null is a source of its own. Repeated rows
    queue separately. An empty table gives an empty result. ``settings`` are those of
    ``serve_queues``.
    """
    return (serve_queues(docs, id_col=id_col, **settings)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies",
                    "finish_time", "spot", "finish_times")
            .repartitionByRange(F.col("finish_time").asc_nulls_last())
            .sortWithinPartitions(F.col("finish_time").asc_nulls_last(), id_col))


def take_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` takes, each as often as it takes them.

    Every copy stands at its own finish time in the global order, so the sources are mixed in
    proportion at every point and the copies of a document lie a whole round of its source apart.
    """
    return (serve_queues(docs, F.struct("*").alias("row"), **settings)
            .select("id", "row", F.explode("finish_times").alias("finish_time"))
            .repartitionByRange("finish_time").sortWithinPartitions("finish_time", "id")
            .select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mixture as large as the corpus takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents", "doc_id", "text", "source"))
