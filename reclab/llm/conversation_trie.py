"""Prefix trie of conversations: what they share from the start, and what sharing it saves."""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclab.operators.ranking import rank_in_ranges
from reclab.session import checkpointed

#: Turns of one conversation that a task follows at a time; longer ones are cut there.
SEGMENT = 4096
#: Messages that a task's queue holds in memory, and conversation ids in one piece of a digest.
QUEUED, DIGEST_IDS = 200_000, 10_000
NOTHING = hashlib.sha256(b"").hexdigest()


# ---------------------------------------------------------------------------------- turns

def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation and a fingerprint of what it says.

    ``turns`` has conv_id, turn, role and text. Conversations are ordered by turn (null first),
    then role and text. Null roles and texts count as empty. Returns (conv_id, depth, t1, t2,
    n_chars), with depth from 1; t1 and t2 together are the fingerprint.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(F.lit(1), role, text).alias("t1"), F.xxhash64(F.lit(2), role, text).alias("t2"),
        F.length(text).cast("long").alias("n_chars"))
    return rank_in_ranges(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "text"],
                          "depth", kept=["conv_id", "t1", "t2", "n_chars"])


def _openings(turns: DataFrame) -> DataFrame:
    """Fingerprints (a, b) of each conversation's first d turns and (pa, pb) of the d - 1 before,
    and the characters up to there. A fingerprint is the XOR of its turns, each hashed with its
    place, so a conversation of any length can be followed in segments."""
    salted = turns.select(
        "conv_id", "depth", "n_chars", F.floor(F.col("depth") / SEGMENT).alias("segment"),
        F.xxhash64(F.lit(3), "depth", "t1", "t2").alias("x"),
        F.xxhash64(F.lit(4), "depth", "t1", "t2").alias("y"))
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth")
    earlier = (Window.partitionBy("conv_id").orderBy("segment")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (salted.groupBy("conv_id", "segment")
              .agg(F.bit_xor("x").alias("x0"), F.bit_xor("y").alias("y0"), F.sum("n_chars").alias("c0"))
              .select("conv_id", "segment", F.bit_xor("x0").over(earlier).alias("x0"),
                      F.bit_xor("y0").over(earlier).alias("y0"), F.sum("c0").over(earlier).alias("c0"))
              .where("segment > 0"))
    xor = lambda here, start: here.bitwiseXOR(F.coalesce(start, F.lit(0)))
    return (salted.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far),
                                "upto": F.sum("n_chars").over(so_far)})
            .join(before, ["conv_id", "segment"], "left")
            .withColumns({"a": xor(F.col("a"), F.col("x0")), "b": xor(F.col("b"), F.col("y0")),
                          "upto": F.col("upto") + F.coalesce("c0", F.lit(0))})
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("pb"), "n_chars", "upto"))


# ---------------------------------------------------------------------------------- totals

class SpillingQueue:
    """A priority queue of totals on their way to nodes that are processed later.

    Beyond ``limit`` messages, all held are written as one sorted run. Runs are unnamed files of
    the running task, as Spark's own spills are: they vanish with it, and nothing else reads them.
    """

    def __init__(self, limit: int = QUEUED):
        self.limit, self.held, self.runs = limit, [], []

    def push(self, key: tuple, leaves: int, saved: int) -> None:
        heapq.heappush(self.held, (key, leaves, saved))
        if len(self.held) > self.limit:
            run = tempfile.TemporaryFile()
            for message in sorted(self.held):
                pickle.dump(message, run)
            pickle.dump(None, run)
            run.seek(0)
            heapq.heappush(self.runs, (pickle.load(run), len(self.runs), run))
            self.held = []

    def take(self, key: tuple) -> tuple[int, int]:
        """The summed totals sent to ``key``, which must not come before any key taken earlier."""
        leaves = saved = 0
        while self.held and self.held[0][0] == key:
            _, more, most = heapq.heappop(self.held)
            leaves, saved = leaves + more, saved + most
        while self.runs and self.runs[0][0][0] == key:
            (_, more, most), number, run = self.runs[0]
            leaves, saved = leaves + more, saved + most
            following = pickle.load(run)
            if following is None:
                heapq.heappop(self.runs)
                run.close()
            else:
                heapq.heapreplace(self.runs, (following, number, run))
        return leaves, saved


PATHS = ("conv_id long, n_convs long, top long, bottom long, start long, leaves long, saved long, "
         "parent_conv_id long, parent_n long")


def _swept(paths: DataFrame, largest: int, queued: int = QUEUED) -> DataFrame:
    """Add to each path what lies below it, deepest paths first.

    The rows of a partition come in reverse level order. Each takes the totals that its children
    have sent and sends its own to its parent, if that has ``largest`` members at most: greater
    parents are processed elsewhere.
    """
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queued)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                leaves, saved = queue.take((-row["bottom"], row["conv_id"], row["n_convs"]))
                row["leaves"] += leaves
                row["saved"] += saved
                if row["parent_n"] is not None and row["parent_n"] <= largest:
                    queue.push((1 - row["top"], row["parent_conv_id"], row["parent_n"]),
                               row["leaves"], row["saved"])
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    order = [F.desc("bottom"), "conv_id", "n_convs"]
    names = [x.split()[0] for x in PATHS.split(", ")]
    return paths.sortWithinPartitions(*order).select(*names).mapInArrow(sweep, PATHS)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversation ids that end at each node.

    Ids are sorted and joined in pieces by ranges, and one task strings a node's pieces together,
    so a node where most conversations end is a few rows long."""
    ranges = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, last = [], None
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) != last or len(pieces[-1][3]) == DIGEST_IDS:
                    pieces.append((a, b, conv_id, []))
                    last = a, b
                pieces[-1][3].append(str(conv_id))
            yield pa.RecordBatch.from_pylist(
                [{"a": a, "b": b, "first": first, "ids": ",".join(ids)}
                 for a, b, first, ids in pieces])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if node != (row["a"], row["b"]):
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (row["a"], row["b"]), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row["ids"].encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(*node, digest.hexdigest())])

    return (ends.select("a", "b", "conv_id").repartitionByRange(ranges, "a", "b", "conv_id")
            .sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(joined, "a long, b long, first long, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(hashed, "a long, b long, ends_sha256 string"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["a", "b", "ends_sha256"])


# ---------------------------------------------------------------------------------- the trie

def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_convs: int | None = None) -> DataFrame:
    """The trie of all conversations: one row for each distinct sequence of first turns.

    ``turns`` is what ``numbered_turns`` returns. ``conversations`` (conv_id) lists conversations
    that may have no turn; without it, those of ``turns`` are all. The columns: conv_id (smallest
    member: a conversation that starts with the node's turns), depth (0 for the root),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes below or at the
    node), saved_tokens (characters that sharing saves in the subtree: each node's last turn, once
    for every member but one) and ends_sha256 (of the ids of the members that end there).

    A run of nodes with the same members is one path, named by its smallest member and their
    number; a path of one member needs no totals. Paths are sorted deepest first and hand their
    totals up through a queue: at first within shards, each a subtree of ``shard_convs``
    conversations at most (by default the root of their number), then over the few paths above
    the shards. So neither a long conversation nor a common opening stays in one task.

    Rows with a null conv_id belong to no conversation and are left out. Repeated turns follow
    each other. An empty table has no node, not even a root.
    """
    steps = checkpointed(_openings(turns.where("conv_id IS NOT NULL")))
    listed = (steps if conversations is None else conversations).select("conv_id")
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = checkpointed(
        listed.where("conv_id IS NOT NULL").distinct().join(last, "conv_id", "left").select(
            "conv_id", F.coalesce("last.a", F.lit(0)).alias("a"), F.coalesce("last.b", F.lit(0)).alias("b")))
    n_all = ends.count()
    # The root is never part of a shard.
    shard_convs = min(shard_convs or max(1000, round(n_all ** 0.5)), n_all - 1)

    # Nodes with their members and their parents.
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("depth"),
        zero.alias("pa"), zero.alias("pb"), zero.alias("n_chars"), zero.alias("upto"))
    members = steps.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).cast("long").alias(c) for c in ("depth", "pa", "pb", "n_chars", "upto")])
    found = checkpointed(members.unionByName(root).where("n_convs > 0"))
    children = (found.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
                .agg(F.count("*").alias("n_children")))
    parents = found.select(F.col("a").alias("pa"), F.col("b").alias("pb"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_n"))
    below = found.where("depth > 0").join(parents, ["pa", "pb"])
    top = found.where("depth = 0").withColumns(
        {"parent_conv_id": F.lit(None).cast("long"), "parent_n": F.lit(None).cast("long")})
    nodes = checkpointed(below.unionByName(top).join(children, ["a", "b"], "left")
                         .withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # Paths of several members, with what lies on them and the single conversations that leave them.
    parent = F.min_by(F.struct("parent_conv_id", "parent_n"), "depth")
    single = (nodes.where("n_convs = 1 AND parent_n > 1")
              .groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("parent_n").alias("n_convs"))
              .agg(F.count("*").alias("single")))
    paths = (nodes.where("n_convs > 1").groupBy("conv_id", "n_convs")
             .agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"),
                  F.min(F.col("upto") - F.col("n_chars")).alias("start"), F.max("upto").alias("end"),
                  F.min("n_children").alias("least"), parent.alias("parent"))
             .join(single, ["conv_id", "n_convs"], "left")
             .select("conv_id", "n_convs", "top", "bottom", "start", "parent.*",
                     (F.coalesce("single", F.lit(0)) + F.when(F.col("least") == 0, 1).otherwise(0))
                     .alias("leaves"),
                     ((F.col("n_convs") - 1) * (F.col("end") - F.col("start"))).alias("saved")))

    # A shard is the subtree of the first node on a conversation's way that is small enough.
    small = F.col("n_convs") <= shard_convs
    shards = (steps.join(nodes.where(~small).select("a", "b"), ["a", "b"], "left_anti")
              .groupBy("conv_id").agg(F.min(F.struct("depth", "a", "b")).alias("shard")))
    in_shards = checkpointed(_swept(
        paths.where(small).join(shards, "conv_id").repartition("shard.a", "shard.b"), shard_convs))
    sent = (in_shards.where(F.col("parent_n") > shard_convs)
            .groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("parent_n").alias("n_convs"))
            .agg(F.sum("leaves").alias("more"), F.sum("saved").alias("most")))
    above = _swept(paths.where(~small).join(sent, ["conv_id", "n_convs"], "left").withColumns(
        {"leaves": F.col("leaves") + F.coalesce("more", F.lit(0)),
         "saved": F.col("saved") + F.coalesce("most", F.lit(0))}).repartition(1), n_all)
    totals = in_shards.unionByName(above).select("conv_id", "n_convs", "start", "leaves", "saved")

    # A node's share of its path's total is what lies from the node downwards.
    shared = nodes.where("n_convs > 1").join(totals, ["conv_id", "n_convs"]).withColumn(
        "saved", F.col("saved") - (F.col("n_convs") - 1)
        * (F.col("upto") - F.col("n_chars") - F.col("start"))).drop("start")
    alone = nodes.where("n_convs = 1").withColumns(
        {"leaves": F.lit(1).cast("long"), "saved": F.lit(0).cast("long")})
    return (shared.unionByName(alone).join(_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
