"""Helpers shared by the corpus operators: written tables, running totals, slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.session import shared_dir

#: Rows that one range of a distributed running total holds on average.
ROWS_PER_RANGE = 4_000


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared checkpoint folder, with its scheme."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of ``column``, but one row at
    least. Bounds the memory of code that works on whole batches."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


#: What this worker process keeps between the tasks of one job.
_kept: dict[str, object] = {}


def kept_between_tasks(job: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once for all tasks of ``job`` that this worker process runs.
    Anything kept for an earlier job is freed."""
    if job not in _kept:
        _kept.clear()
        _kept[job] = make()
    return _kept[job]


def small_slices(batches: Iterator[pa.RecordBatch],
                 column: str = "text") -> Iterator[pa.RecordBatch]:
    """``text_slices`` of 4 MB, for code that needs many times the memory of its texts. What it
    no longer uses is returned after each slice, so an idle worker keeps little of it, and what an
    earlier job left in the worker is freed first."""
    _kept.clear()
    for batch in text_slices(batches, column, 4 << 20):
        yield batch
        pa.default_memory_pool().release_unused()


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case, and null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def ascii_words(text: str | Column) -> Column:
    """The runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    parts = F.split(folded(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def running_total(rows: DataFrame, by: list[str], spot: str, value: str, n_rows: int,
                  name: str, then: list[str]) -> DataFrame:
    """Add ``name``, the inclusive running total of ``value`` within ``by`` in order of ``spot``.

    ``spot`` must be spread evenly over [0, 1). It cuts each group into ranges, which are added
    up separately and shifted by the totals of the ranges before them, so a group of any size is
    spread over many tasks. ``then`` breaks ties of ``spot``; rows equal in all of them are
    interchangeable. The columns of ``by`` must not be null.
    """
    ranges = max(1, -(-n_rows // ROWS_PER_RANGE))
    cut = rows.withColumn("_range", F.floor(F.col(spot) * ranges))
    key = [*by, "_range"]
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(*key).agg(F.sum(value).alias("_sum"))
               .select(*key, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(*key).orderBy(spot, *then)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cut.withColumn(name, F.sum(value).over(within)).join(offsets, key)
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))


def slot_of(*key: str | Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots))


def shared_slots(rows: DataFrame, at_least: int = 2) -> DataFrame:
    """The values of ``_slot`` that ``at_least`` so many rows hold, as a bit map with one row for
    every 64 slots."""
    bit = F.expr("shiftleft(1L, CAST(_slot % 64 AS INT))")
    return (rows.groupBy("_slot").count().where(F.col("count") >= at_least)
            .groupBy(F.floor(F.col("_slot") / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits")))


def in_shared_slot(rows: DataFrame, shared: DataFrame, name: str) -> DataFrame:
    """Replace ``_slot`` by the boolean ``name``: is the row's slot in the bit map? The map is
    bounded by its number of slots, whatever the input, and is therefore broadcast."""
    hit = F.expr("coalesce(shiftright(_bits, CAST(_slot % 64 AS INT)) & 1L, 0L) = 1L")
    return (rows.withColumn("_word", F.floor(F.col("_slot") / 64))
            .join(F.broadcast(shared), "_word", "left").withColumn(name, hit)
            .drop("_word", "_bits", "_slot"))


def marked(rows: DataFrame, on: list[Column], marks: DataFrame,
           slots: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """Left-join ``rows`` with ``marks`` without moving most rows that have no mark.

    ``marks`` begins with the key columns that ``on`` is compared with, nulls being equal; its
    other columns are added. A bit map of bounded size tells rows that surely have no mark. They
    are returned second, as they were; all others come first, some with null marks.
    """
    keys = [f"_mark{i}" for i in range(len(on))]
    marks = marks.withColumnsRenamed(dict(zip(marks.columns, keys)))
    held = shared_slots(marks.select(slot_of(*keys, slots=slots).alias("_slot")), 1)
    told = in_shared_slot(rows.withColumn("_slot", slot_of(*on, slots=slots)), held, "_held")
    same = F.lit(True)
    for column, key in zip(on, keys):
        same &= column.eqNullSafe(F.col(key))
    return (told.where("_held").join(marks, same, "left").drop("_held", *keys),
            told.where("NOT _held").drop("_held"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once as a Parquet table in the shared folder and read back: smaller than
    a checkpoint for wide tables. The table stays until the shared folder is cleared."""
    folder = new_shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
