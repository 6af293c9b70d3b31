"""Similarity join on word n-grams: exact Jaccard links after Bayesian pruning of candidates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import marked, small_slices
from reclab.operators.graph import components
from reclab.session import checkpointed
from reclab.sources.tables import read_table

#: MinHash values in a signature, and those in one band. Texts with similarity 0.8 agree in no
#: band with a probability of 7 in a million; more similar ones are missed even less.
HASHES, BAND = 150, 5
#: Hash values compared between two looks at the posterior, and the probability below which a
#: pair is dropped.
STEP, TOLERANCE = 15, 1e-6
#: Most texts of one side that a task compares on average.
BLOCK = 1024


# ---------------------------------------------------------------------------------- shingles

def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's runs of ``n`` words; a shorter text is one run.

    Words are runs of letters, marks and digits, in lower case. A text without any has no run.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")),
                                       r"[^\p{L}\p{M}\p{N}]+", " ")
    words = pc.ascii_split_whitespace(pc.utf8_trim(plain, " "))
    seen = words.flatten().dictionary_encode()
    names = seen.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False)[seen.indices.to_numpy()]
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    rng = np.random.default_rng(n)
    factors = rng.integers(1, 1 << 62, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for start, end in zip(ends[:-1], ends[1:]):
        run = hashes[start:end]
        if len(run) == 1 and names[seen.indices[start].as_py()] == "":
            run = run[:0]
        count = max(1, len(run) - n + 1) if len(run) else 0
        mixed = np.zeros(count, np.uint64)
        for i in range(min(n, len(run))):
            mixed += run[i:i + count] * factors[i]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        yield np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``HASHES`` hash functions."""
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    b = rng.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):
        mixed = a * low[i:i + 512] + b
        mixed ^= high[i:i + 512]
        mixed *= a
        least = np.minimum(least, mixed.min(axis=1))
    return least


# ---------------------------------------------------------------------------------- comparing

def needed_matches(threshold: float) -> list[tuple[int, int]]:
    """After how many hash values a pair needs how many matches to stay a candidate.

    With a uniform prior, the similarity of a pair with m matches among n values reaches the
    threshold with the probability that n + 1 draws with that chance succeed m times at most.
    """
    rule = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < TOLERANCE:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        rule.append((n, m))
    return rule


def link_block(table: pa.Table, cross: bool, threshold: float) -> pa.Table:
    """Exact links among the distinct texts of a group: number of linked documents, and for each
    text the first one it is connected with. If ``cross``, only texts of different blocks meet."""
    frame = table.to_pandas().drop_duplicates("digest").sort_values("digest", ignore_index=True)
    size, block = len(frame), frame["block"].to_numpy()
    weight = frame["weight"].to_numpy()
    signatures = np.frombuffer(b"".join(frame["signature"]), np.uint32).reshape(size, HASHES)
    sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
    lengths = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    mark = np.zeros(len(names), bool)
    links, label = np.zeros(size, np.int64), np.arange(size)
    rule = needed_matches(threshold)
    for i in range(size - 1):
        fits = (np.minimum(lengths[i + 1:], lengths[i])
                >= threshold * np.maximum(lengths[i + 1:], lengths[i]))
        if cross:
            fits &= block[i + 1:] != block[i]
        left = np.flatnonzero(fits) + i + 1
        matches, done = np.zeros(len(left), np.int64), 0
        for n, least in rule:
            matches += (signatures[left, done:n] == signatures[i, done:n]).sum(axis=1)
            stay = matches >= least
            left, matches, done = left[stay], matches[stay], n
            if not len(left):
                break
        if not len(left):
            continue
        own = flat[starts[i]:starts[i] + lengths[i]]
        mark[own] = True
        if 4 * len(left) > size:
            common = np.add.reduceat(mark[flat].astype(np.int64), starts)[left]
        else:
            common = np.array([mark[flat[starts[j]:starts[j] + lengths[j]]].sum() for j in left])
        mark[own] = False
        linked = left[common / (lengths[i] + lengths[left] - common) >= threshold]
        if len(linked):
            links[i] += weight[linked].sum()
            links[linked] += weight[i]
            met = np.unique(np.append(label[linked], label[i]))
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    digest = frame["digest"].to_numpy()
    return pa.table({"digest": pa.array(digest, pa.binary()), "links": pa.array(links),
                     "first": pa.array(digest[label], pa.binary())})


# ---------------------------------------------------------------------------------- the join

def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link texts whose sets of ``words``-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: the id, ``group_id`` (the smallest id among all documents
    connected by links), ``links`` (the number of other documents linked directly), ``text_key``
    (a hash of the text, which tells rows with one id apart). Pairs are counted, not listed.

    1. Each text gets MinHash bands and a digest of its set. Texts with equal sets are one from
       here on. Texts that share a band are candidates; their connected components are found.
    2. The sets of the candidates meet by component, in pairs of blocks where a component is
       large. MinHash values are compared step by step, pairs whose posterior probability of
       reaching the threshold falls below the tolerance are dropped, and the rest is verified on
       the sets themselves.
    3. Linked texts are connected over all blocks.

    Null texts and texts without a word have no link and stay alone. Repeated rows link to each
    other. Null ids are allowed; a group of null ids has none. An empty table gives an empty
    result.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            digests, bands = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                digests.append(hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None)
                values = signature(shingles).reshape(-1, BAND).astype(np.uint64)
                bands.append(pd.util.hash_array(
                    values @ BAND_FACTORS + np.arange(len(values), dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "text_key", "digest", "bands"])

    sketches = checkpointed(rows.mapInArrow(
        sketched, f"id {kind}, text_key long, digest binary, bands array<long>"))
    worded = sketches.where("digest IS NOT NULL").withColumn("node", F.xxhash64("digest"))

    # 1. Candidates: components of texts that share a band.
    banded = worded.dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("other"))
               .where("b <> other").drop("other"))
    near = components(banded.join(buckets, "band").select(F.col("node").alias("a"), "b"))
    sizes = near.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    texts = worded.groupBy("node", "digest").agg(
        F.count("*").alias("weight"), F.min(F.struct("id", "text_key")).alias("one"))
    chosen = checkpointed(
        near.join(sizes, "label").join(texts, "node")
        .select("one.id", "one.text_key", "digest", "weight", "label", "blocks",
                F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int").alias("block")))

    # 2. Their texts are read again; a bit map keeps most others out of the shuffle.
    met = marked(rows, [F.col("id"), F.col("text_key")], chosen)[0].where("digest IS NOT NULL")
    met = met.select("text", "digest", "weight", "label", "blocks", "block")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            rest = batch.drop_columns(["text"])
            rest = rest.append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
            yield rest.append_column("signature", pa.array(
                [signature(s).tobytes() for s in sets], pa.binary()))

    compared = met.mapInArrow(prepared, "digest binary, weight long, label long, blocks int, "
                                        "block int, shingles binary, signature binary")
    # Each block meets itself and every other block of its component once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = compared.select("*", other).select(
        "digest", "weight", "label", "block", "shingles", "signature",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = checkpointed(paired.groupBy("label", "low", "high").applyInArrow(
        lambda key, table: link_block(table, key[1].as_py() != key[2].as_py(), threshold),
        "digest binary, links long, first binary"))

    # 3. Groups over all blocks, and the documents that stand for each text.
    linked = found.groupBy("digest").agg(F.sum("links").alias("links"))
    labels = components(found.select(F.col("digest").alias("a"), F.col("first").alias("b")))
    classes = (texts.select("digest", "weight", F.col("one.id").alias("least"))
               .join(linked, "digest", "left")
               .join(labels.withColumnRenamed("node", "digest"), "digest", "left")
               .withColumn("label", F.coalesce("label", "digest")))
    firsts = classes.groupBy("label").agg(F.min("least").alias("group_id"))
    classes = classes.join(firsts, "label").select(
        "digest", "group_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    joined = worded.select("id", "text_key", "digest").join(classes, "digest").drop("digest")
    alone = sketches.where("digest IS NULL").select(
        "id", "text_key", F.col("id").alias("group_id"), F.lit(0).cast("long").alias("links"))
    return joined.unionByName(alone).select(F.col("id").alias(id_col), "group_id", "links",
                                            "text_key")


BAND_FACTORS = np.random.default_rng(1).integers(1, 1 << 62, BAND, dtype=np.uint64) | np.uint64(1)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Only the ids to drop are joined, and all columns stay. Documents without links always stay.
    Rows that share one id and one text stay or go together; drop exact copies first.
    """
    gone = (near_duplicates(docs, id_col, text_col, words, threshold)
            .where(~F.col(id_col).eqNullSafe(F.col("group_id")))
            .select(id_col, "text_key", F.lit(True).alias("_gone")).distinct())
    met, others = marked(docs, [F.col(id_col), F.xxhash64(text_col)], gone)
    return others.unionByName(met.where("_gone IS NULL").drop("_gone"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and its number of links."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates(docs).select("doc_id", "group_id", "links")
