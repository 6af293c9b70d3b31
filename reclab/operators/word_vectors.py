"""Word vectors from a table of word co-occurrences, and documents as means of their words."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclab.operators.ranking import ordinal_positions
from reclab.session import checkpointed

SEED = 12345


def context_strengths(docs: DataFrame, window: int = 5) -> DataFrame:
    """``(word, context, strength)`` for words that stand within ``window`` tokens of each other more
    often than chance has it: the positive logarithm of that ratio, the same in both directions.

    ``docs`` has an array ``tokens`` without nulls. Pairs are counted before they are shuffled."""
    near = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(window)), lambda d: F.zip_with(
        F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - d, F.lit(0))),
        F.slice("tokens", d + 1, F.greatest(F.size("tokens") - d, F.lit(0))),
        lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))))
    pairs = docs.select(F.explode(near).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n"))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("context")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("context")))
    # A word beside itself has one direction.
    counts = checkpointed(pairs.select(F.explode(F.array_distinct(both)).alias("p"), "n")
                          .select("p.*", "n"))
    sizes = counts.groupBy("word").agg(F.sum("n").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))  # one row
    strength = F.log(F.col("n") * F.col("total") / (F.col("size") * F.col("context_size")))
    return (counts.join(sizes, "word")
            .join(sizes.select(F.col("word").alias("context"), F.col("size").alias("context_size")),
                  "context").join(F.broadcast(total))
            .select("word", "context", strength.alias("strength")).where("strength > 0"))


def word_vectors(docs: DataFrame, size: int = 3, window: int = 5) -> DataFrame:
    """``(word, vector)`` for every word of the arrays ``tokens``, learned by factorising the table of
    context strengths, so that words with similar neighbours get similar vectors.

    Vocabulary, strengths and vectors are tables throughout; none of them passes through the
    driver. Words that never stand near another one more often than by chance get zeros. There
    may be 2^31 different words at most."""
    words = docs.select(F.explode("tokens").alias("word")).distinct()
    ids = checkpointed(ordinal_positions(words, "word", "id").select(
        "word", F.col("id").cast("int").alias("id")))
    strengths = checkpointed(
        context_strengths(docs, window).join(ids, "word").select("id", "context", "strength")
        .join(ids.select(F.col("word").alias("context"), F.col("id").alias("context_id")), "context")
        .select("id", "context_id", "strength"))
    none = F.array_repeat(F.lit(0.0), size)
    if strengths.isEmpty():
        return ids.select("word", none.alias("vector"))
    blocks = strengths.count() // 1_000_000 + 4
    factors = ALS(rank=size, implicitPrefs=True, alpha=5.0, regParam=0.01, seed=SEED,
                  numUserBlocks=blocks, numItemBlocks=blocks, userCol="id", itemCol="context_id",
                  ratingCol="strength").fit(strengths).userFactors
    return ids.join(factors, "id", "left").select(
        "word", F.coalesce(F.col("features").cast("array<double>"), none).alias("vector"))


def mean_vectors(docs: DataFrame, vectors: DataFrame, id_col: str, size: int = 3) -> DataFrame:
    """``(id_col, vector)``: the mean vector of each document's ``tokens``, repeats counted, and
    zeros for a document without any. The ids must be distinct."""
    counts = (docs.select(id_col, F.explode("tokens").alias("word")).groupBy(id_col, "word")
              .agg(F.count("*").alias("n")))
    sums = counts.join(vectors, "word").groupBy(id_col).agg(
        F.array(*[F.sum(F.col("n") * F.col("vector")[i]) / F.sum("n") for i in range(size)])
        .alias("vector"))
    return docs.select(id_col).join(sums, id_col, "left").select(
        id_col, F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"))
