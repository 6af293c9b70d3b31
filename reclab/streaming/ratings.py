"""Streaming rating jobs: validated upserts of delivered lines and incremental co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from reclab.operators import ratings as rt
from reclab.operators.joins import distinct_count
from reclab.operators.similarity import (HOT_USER_ROWS, in_slices, mirror, pair_parts,
                                         pair_statistics, user_slices)
from reclab.session import new_output_dir
from reclab.sources import tables
from reclab.sources.rating_lines import classify_lines
from reclab.sources.tables import table_path
from reclab.sources.text_files import write_table
from reclab.streaming.common import (append_until_caught_up, committed_batch_writer,
                                     committed_batches, read_committed, read_sink, read_stream,
                                     run_until_caught_up)

LINE_SCHEMA = (StructType().add("file_name", StringType()).add("line_no", LongType())
               .add("value", StringType()))
VALID_SCHEMA = (StructType().add("file_name", StringType()).add("line_no", LongType())
                .add("user_id", LongType()).add("item_id", LongType())
                .add("rating", DoubleType()).add("ts", LongType()))
RATING_SCHEMA = (StructType().add("user_id", LongType()).add("item_id", LongType())
                 .add("rating", DoubleType()).add("ts", LongType()))
BASKET_SCHEMA = StructType().add("user_id", LongType()).add("item_id", LongType())
COUNT_SCHEMA = (StructType().add("item_a", LongType()).add("item_b", LongType())
                .add("users", LongType()))


def ingest_rating_lines(spark: SparkSession, source: str, base_ratings: DataFrame, out_dir: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    """Stream delivered rating lines file by file, append valid lines and quarantined lines
    (with their reason) exactly once each, and return the ratings table merged with all valid
    lines so far, written as a new version.

    The merge keeps each pair's current rating (largest time, then larger rating), a rule that
    does not depend on order, so late or out-of-order lines and restarts change nothing."""
    classified = classify_lines(read_stream(spark, source, LINE_SCHEMA, files_per_batch))
    valid = classified.where(F.col("reason").isNull()).select(*VALID_SCHEMA.fieldNames())
    bad = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason")
    append_until_caught_up(valid, f"{out_dir}/applied", f"{out_dir}/checkpoint_applied")
    append_until_caught_up(bad, f"{out_dir}/quarantine", f"{out_dir}/checkpoint_quarantine")
    applied = read_sink(spark, f"{out_dir}/applied", VALID_SCHEMA)
    merged = rt.current_ratings(base_ratings.select(rt.USER, rt.ITEM, rt.RATING, rt.TS)
                                .unionByName(applied.select(rt.USER, rt.ITEM, rt.RATING, rt.TS)))
    version = new_output_dir(spark, "ratings").rsplit("/", 1)[-1]
    return write_table(merged, f"{out_dir}/ratings/{version}")


def streaming_rating_ingest(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Delivered rating lines streamed, validated and upserted into the ratings table.

    With the ``out_dir`` of an earlier call the stream resumes where that one stopped."""
    return ingest_rating_lines(spark, table_path(data_dir, "rating_lines"),
                               tables.ratings(spark, data_dir),
                               out_dir or new_output_dir(spark, "streaming_rating_ingest"))


def new_pairs(held: DataFrame, new: DataFrame, slice_rows: int = HOT_USER_ROWS) -> DataFrame:
    """Count the item pairs that ``new`` entries add to the baskets ``held``: ``(item_a, item_b,
    users)`` with the smaller item first.

    Both tables hold distinct ``(user_id, item_id)`` rows and share none. The baskets of users who
    held nothing are paired as wholes, which shuffles lists instead of pairs. Of all others only new
    entries are joined, with the whole baskets of their users, so users without one cost no pair
    work. Baskets of more than ``slice_rows`` items are paired apart or in slices."""
    known = held.select(rt.USER).distinct()
    fresh = new.join(known, rt.USER, "left_anti")
    counts = pair_statistics(fresh, heavy=user_slices(fresh, rt.USER, slice_rows), parts=pair_parts(fresh),
                             items=distinct_count(fresh, rt.ITEM)).withColumnRenamed("c", "users")
    if held.isEmpty():
        return counts
    new = new.join(known, rt.USER, "left_semi")
    a = new.select(rt.USER, F.col(rt.ITEM).alias("_new"))
    b = (held.join(new.select(rt.USER).distinct(), rt.USER, "left_semi")
         .select(rt.USER, F.col(rt.ITEM).alias("_other"), F.lit(True).alias("_held"))
         .unionByName(new.select(rt.USER, F.col(rt.ITEM).alias("_other"),
                                 F.lit(False).alias("_held"))))
    keys, slices = [rt.USER], user_slices(b, rt.USER, slice_rows)
    if slices is not None:
        b, a = in_slices(b, a, rt.USER, "_other", slices)
        keys.append("_slice")
    # Two new entries of one user meet twice and count once.
    pairs = a.join(b, keys).where("_held OR _new < _other")
    added = pairs.select(F.least("_new", "_other").alias("item_a"),
                         F.greatest("_new", "_other").alias("item_b"), F.lit(1).alias("users"))
    return added.unionByName(counts).groupBy("item_a", "item_b").agg(F.sum("users").alias("users"))


def count_cooccurrence(spark: SparkSession, source: str, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream ratings and keep item co-occurrence counts (distinct users holding both items,
    both directions) up to date.

    Baskets are kept as a table, not as the state of a stream: each micro-batch writes the
    ``(user, item)`` entries that no earlier batch had, then the pairs that they add, counted per
    ``(item_a, item_b)``. Every batch looks only at what earlier batches committed, so a replayed
    one gives the same rows and both tables take them once. The counts are the sums over all
    batches."""
    baskets, increments = f"{out_dir}/baskets", f"{out_dir}/increments"
    keep_entries, keep_counts = committed_batch_writer(baskets), committed_batch_writer(increments)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = read_committed(session, baskets, BASKET_SCHEMA, lambda b: b < batch_id)
        keep_entries(rt.distinct_pairs(batch).join(held, [rt.USER, rt.ITEM], "left_anti"), batch_id)
        new = read_committed(session, baskets, BASKET_SCHEMA, lambda b: b == batch_id)
        # Files of sorted pairs are smaller.
        keep_counts(new_pairs(held, new).sortWithinPartitions("item_a", "item_b"), batch_id)

    stream = read_stream(spark, source, RATING_SCHEMA, files_per_batch)
    run_until_caught_up(stream.select(rt.USER, rt.ITEM).writeStream.foreachBatch(handle),
                        f"{out_dir}/checkpoint", spark)
    counts = read_committed(spark, increments, COUNT_SCHEMA)
    # One batch holds each pair once.
    if committed_batches(spark, increments) > 1:
        counts = counts.groupBy("item_a", "item_b").agg(F.sum("users").alias("users"))
    return mirror(counts)


def streaming_item_cooccurrence(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Item co-occurrence counts kept up to date by a stream over the ratings table.

    With the ``out_dir`` of an earlier call the stream resumes where that one stopped."""
    return count_cooccurrence(spark, table_path(data_dir, "ratings"),
                              out_dir or new_output_dir(spark, "streaming_item_cooccurrence"))


ALL_USERS_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM ratings)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS users
FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id
GROUP BY 1, 2"""
