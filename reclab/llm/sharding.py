"""Uniform random sharding with exact shard sizes, by a hypergeometric communication matrix."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.llm.common import running_total, uniform
from reclab.session import checkpointed
from reclab.sources.tables import read_table

#: Rows that a block of the first permutation holds on average.
ROWS_PER_BLOCK = 4_000
#: Most blocks, whatever the number of rows; the driver draws a line of the matrix for each. Larger
#: blocks are sorted on disk if need be.
MOST_BLOCKS = 4_096


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, drawn without replacement, are among the ``good`` ones.

    Sampled by inversion over all values within 40 standard deviations of the mode, which leaves
    out less than a double can tell from 0. The work grows with the square root of ``draws`` and
    the counts may be of any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    spread = math.sqrt(draws * (good / total) * (bad / total)) + 1
    mode = min(high, max(low, int((draws + 1) * (good + 1) / (total + 2))))
    start, stop = max(low, int(mode - 40 * spread)), min(high, int(mode + 40 * spread))
    k = np.arange(start, stop, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return start + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """How many rows of each block go to each shard, as a uniform shuffle of all rows has it.

    ``blocks`` and ``shards`` are the row counts, with equal sums. Row by row, each count is drawn
    given the room left in the shards, so both margins are exact.
    """
    rng, room, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        line, rest, left = [], sum(room), size
        for s, free in enumerate(room):
            taken = draw_hypergeometric(rng, free, rest - free, left)
            rest, left = rest - free, left - taken
            room[s] -= taken
            line.append(taken)
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` in uniformly random order; their sizes differ by one at most.

    Rows fall into blocks by a hash of their columns. Only the blocks' row counts reach the
    driver, which draws the matrix of rows to send from each block to each shard. Each block is
    permuted and cut by its line of the matrix; after the exchange each shard is permuted again.
    Returns all columns of ``docs`` with ``shard`` and ``slot``, the place in the shard from 0;
    columns that already bear these names are replaced.

    ``docs`` is computed more than once and must give the same rows each time. Repeated rows are
    dealt separately. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    # Spark hashes no maps and variants.
    hashed = [F.col(f"`{name}`") for name, kind in docs.dtypes
              if "map<" not in kind and "variant" not in kind]
    rows = docs.withColumn("_key", F.xxhash64(F.lit(seed), *hashed))
    keys = checkpointed(rows.select("_key"))
    n_blocks = min(MOST_BLOCKS, max(1, -(-keys.count() // ROWS_PER_BLOCK)))
    block = F.pmod("_key", F.lit(n_blocks)).alias("_block")
    counts = {r["_block"]: r["count"] for r in keys.groupBy(block).count().toLocalIterator()}
    blocks = [counts.get(b, 0) for b in range(n_blocks)]
    total = sum(blocks)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(communication_matrix(blocks, sizes, seed), axis=1).tolist()
    matrix = spark.range(1).select(F.posexplode(F.from_json(
        F.lit(json.dumps(ends)), "array<array<bigint>>")).alias("_block", "_ends"))

    place = F.row_number().over(Window.partitionBy("_block").orderBy(
        F.xxhash64(F.lit(1), "_key"), "_key"))
    dealt = (rows.withColumn("_block", block).withColumn("_place", place)
             .join(F.broadcast(matrix), "_block")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
             .withColumns({"_spot": uniform("_key", seed=2), "_one": F.lit(1).cast("long")})
             .drop("_block", "_place", "_ends"))
    numbered = running_total(dealt, ["shard"], "_spot", "_one", total, "slot", ["_key"])
    kept = [F.col(f"`{name}`") for name in docs.columns]
    return numbered.select(*kept, "shard", (F.col("slot") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, in random order: the size (UTF-8 bytes
    plus 1) and checksum of each text in its place. Null texts count as empty."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
