"""Text exports and their read-back.

Writers put one line per row into a new folder with Spark's distributed text writer; nothing
passes through the driver. Readers take explicit schemas and fail on malformed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SIMILARITY_SCHEMA = StructType([
    StructField("item_id", LongType(), False),
    StructField("neighbor_id", LongType(), False),
    StructField("sim", DoubleType(), False),
])


def write_lines(lines: DataFrame, path: str, column: str = "line") -> str:
    """Write the ``column`` of ``lines`` as text files into the new folder ``path``."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet into the new folder ``path`` and return the written table, which
    cuts the lineage: later actions read the files instead of recomputing the plan."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def plain_decimal(x: Column) -> Column:
    """Text of a double in plain positional notation that parses back to the same double.

    Spark prints doubles with round-tripping digits, switching to ``d.dddE±n`` for very small
    or large magnitudes; that form is rewritten here by moving the decimal point."""
    s = x.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    int_part = F.regexp_extract(body, r"^([0-9]+)", 1)
    frac_part = F.regexp_extract(body, r"^[0-9]+\.([0-9]*)E", 1)
    exponent = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.concat(int_part, F.regexp_replace(frac_part, "0+$", ""))
    n = F.length(digits)
    point = F.length(int_part) + exponent  # digits before the decimal point
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    inside = F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                      F.substr(digits, point + 1, n - point))
    positional = (F.when(point <= 0, below_one).when(point >= n, whole).otherwise(inside))
    return F.when(body.contains("E"), F.concat(sign, positional)).otherwise(s)


def read_similarity_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``item<sep>neighbor<sep>sim`` lines with a fixed schema, failing on bad lines."""
    return (spark.read.schema(SIMILARITY_SCHEMA)
            .option("sep", sep).option("quote", "").option("mode", "FAILFAST")
            .csv(path))
