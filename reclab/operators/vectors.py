"""Operations on fixed-length ``array<double>`` feature columns, written with Spark's
higher-order array functions so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_vector(features: Column, length: int) -> Column:
    """True when the array is non-null, has ``length`` values and none of them is null."""
    return (features.isNotNull() & (F.size(features) == length)
            & F.forall(features, lambda x: x.isNotNull()))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays; null when either norm is 0."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def squared_distance(a: Column, b: Column) -> Column:
    diff = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)


def nearest_centre(features: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """``(index, squared distance)`` of the nearest fixed centre, ties to the smaller index.
    The centres are literals, so no join is needed."""
    best = None
    for i, c in enumerate(centres):
        d = squared_distance(features, F.array(*[F.lit(float(v)) for v in c]))
        cand = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = cand if best is None else F.least(best, cand)
    return best["i"], best["d"]


def elementwise_mean(df: DataFrame, key: str, features: str, length: int) -> DataFrame:
    """``(key, mean)`` with the element-wise mean of the arrays of each key."""
    aggs = [F.avg(F.col(features)[j]).alias(f"_m{j}") for j in range(length)]
    return df.groupBy(key).agg(*aggs).select(
        key, F.array(*[F.col(f"_m{j}") for j in range(length)]).alias("mean"))


def column_cosines(df: DataFrame, features: str, length: int) -> DataFrame:
    """``(col_i, col_j, sim)`` for every column pair ``i < j``, from one aggregation of all
    pairwise products; a zero column gives null."""
    x = F.col(features)
    sums = {}
    for i in range(length):
        for j in range(i, length):
            sums[(i, j)] = F.sum(x[i] * x[j]).alias(f"_s{i}_{j}")
    agg = df.agg(*sums.values())
    rows = []
    for i in range(length):
        for j in range(i + 1, length):
            denom = F.sqrt(F.col(f"_s{i}_{i}")) * F.sqrt(F.col(f"_s{j}_{j}"))
            rows.append(F.struct(F.lit(i).alias("col_i"), F.lit(j).alias("col_j"),
                                 F.try_divide(F.col(f"_s{i}_{j}"), denom).alias("sim")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
