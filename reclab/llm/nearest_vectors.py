"""Approximate nearest neighbours with a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.sources.tables import read_table

#: Most vectors and most queries that one task holds on average.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8_192, 8_192


class HashForest:
    """Trees over one block of vectors. A tree is the sorted array of the vectors' hash strings,
    whose bits tell the sides of random hyperplanes; a prefix is a node, and the vectors below it
    are neighbours in the array."""

    def __init__(self, vectors: np.ndarray, trees: int = 16, bits: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(trees, vectors.shape[1], bits)).astype(np.float32)
        self.vectors, self.bits = vectors.astype(np.float32), bits
        codes = self._codes(self.vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, wanted: float):
        """Yield for each query the vectors found, as indices.

        Every tree is descended to its longest match with the query. All trees then ascend
        together, one bit at a time, until the prefixes of that length hold ``wanted`` entries
        between them, counted once per tree, or the roots are reached.
        """
        codes = self._codes(queries.astype(np.float32))
        trees, n = codes.shape
        low = np.zeros((trees, n), np.int64)
        high = np.full((trees, n), self.sorted.shape[1])
        open_ = np.ones(n, bool)
        for depth in range(self.bits, 0, -1):
            step = 1 << (self.bits - depth)
            begin = codes[:, open_] // step * step
            ends = [np.stack([np.searchsorted(s, b) for s, b in zip(self.sorted, x)])
                    for x in (begin, begin + step)]
            done = (ends[1] - ends[0]).sum(axis=0) >= wanted
            found = np.flatnonzero(open_)[done]
            low[:, found], high[:, found] = ends[0][:, done], ends[1][:, done]
            open_[found] = False
            if not open_.any():
                break
        for q in range(n):
            seen = np.zeros(self.sorted.shape[1], bool)
            for t in range(trees):
                seen[self.order[t, low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(seen)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def search_block(data: pa.Table, queries: pa.Table, k: int, share: float) -> pa.Table:
    """The ``k`` best vectors of a block for each query, with inner products in double."""
    ids, out = data.column("id").to_numpy(), []
    if len(data) and len(queries):
        vectors, asked = _matrix(data.column("vector")), _matrix(queries.column("vector"))
        forest = HashForest(vectors)
        wanted = max(share * len(ids), len(forest.planes) * 4 * (k + 1))
        own_ids = queries.column("id").to_numpy()
        for q, found in enumerate(forest.candidates(asked, wanted)):
            # A query's own row is one row of its id and vector; further copies are neighbours.
            same = found[ids[found] == own_ids[q]]
            own = same[(vectors[same] == asked[q]).all(axis=1)][:1]
            found = np.setdiff1d(found, own, assume_unique=True)
            rough = forest.vectors[found] @ asked[q].astype(np.float32)
            if len(found) > k:
                # Single precision only narrows the list; its error is far below the margin.
                best = np.partition(rough, -k)[-k]
                found = found[rough >= best - 1e-4 * max(1.0, np.abs(rough).max())]
            exact = (vectors[found] * asked[q]).sum(axis=1)
            first = np.lexsort((ids[found], -exact))[:k]
            out.append((np.full(len(first), q), ids[found][first], exact[first]))
    row, near, score = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [])
    row = pa.array(row, pa.int64())
    return pa.table({"query_id": queries.column("id").take(row),
                     "copy": queries.column("copy").take(row),
                     "vec_id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 1.0,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner products with each query that the forests find.

    Vectors are dealt into blocks of bounded size by a hash of their ids, and each block of
    queries meets each block of vectors once. Each pair of blocks searches its own forest;
    ``share`` sets the candidates, in entries per vector of the block counted over all trees. It
    trades recall for time. The best of all blocks are ranked together, ties by smaller id.

    Vectors take no part if they are null, all zero, or hold null or non-finite components, or
    have no id. Only vectors of equal length are compared. A query never finds its own row, but
    finds repeated ones; repeated queries are answered separately. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; nothing if either table is empty.
    """
    def valid(rows: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & x.isNotNull())
                .where(~bad & F.exists(x, lambda v: v != 0))
                .select(F.col(id_col).cast("long").alias("id"), x.alias("vector"),
                        F.size(x).alias("length")))

    data, asked = valid(vectors), valid(queries)
    same = Window.partitionBy("id").orderBy(F.xxhash64("vector"))
    asked = asked.withColumn("copy", F.row_number().over(same))
    blocks = max(1, -(-data.count() // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    key = ["length", "block", "query_block"]
    left = data.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    right = asked.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        lambda a, b: search_block(a, b, k, share),
        "query_id long, copy int, vec_id long, score double")
    best = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_sampled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
