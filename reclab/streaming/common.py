"""Stream sources and exactly-once file sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reclab.session import is_file, matching_paths


def read_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files anywhere below the folder ``path`` (each delivery may
    land in its own sub-folder). A path naming a single file is streamed through its
    folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.option("recursiveFileLookup", "true").parquet(path)


def run_until_caught_up(writer, checkpoint: str, spark: SparkSession,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``, process everything available now, then stop. A
    later call with the same checkpoint resumes.

    A stream keeps the number of state partitions it starts with for its whole life. Choose
    ``state_partitions`` for the state it will hold one day; without it the session's shuffle
    width counts. The stream copies the session when it starts, so the width set here only
    applies to it."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or previous))
    try:
        query = (writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    return query


def append_until_caught_up(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the stream ``df`` to Parquet files under ``path``, processing everything
    available now and then stopping. A later call with the same folders resumes."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    return run_until_caught_up(writer, checkpoint, df.sparkSession)


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The committed rows of a file sink (an empty table before its first batch)."""
    if not matching_paths(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _complete_attempts(spark: SparkSession, root: str, batch: str = "*") -> dict[str, str]:
    """For each batch one attempt that was written completely, which Spark's own ``_SUCCESS``
    file tells."""
    found = matching_paths(spark, f"{root}/batch_id={batch}/attempt=*/_SUCCESS")
    folders = sorted(path.rpartition("/")[0] for path in found)
    return {folder.rpartition("/")[0]: folder for folder in folders}


def committed_batch_writer(root: str):
    """A ``foreachBatch`` function that keeps each micro-batch's rows exactly once without
    overwriting or deleting anything.

    Each attempt at a batch writes a folder of its own. A batch that is replayed after a failure
    is skipped if an earlier attempt was complete and written anew if it was not; readers take
    one complete attempt of each batch. A session that writes no ``_SUCCESS`` files can't tell the
    two apart, which is an error."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _complete_attempts(spark, root, str(batch_id)):
            batch.write.parquet(f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
            if not _complete_attempts(spark, root, str(batch_id)):
                raise RuntimeError("this job needs _SUCCESS files: set "
                                   "mapreduce.fileoutputcommitter.marksuccessfuljobs to true")
    return handle


def committed_batches(spark: SparkSession, root: str) -> int:
    """How many batches ``committed_batch_writer`` has written completely."""
    return len(_complete_attempts(spark, root))


def read_committed(spark: SparkSession, root: str, schema: StructType,
                   batches: Callable[[int], bool] | None = None) -> DataFrame:
    """The rows of all complete batches written by ``committed_batch_writer``, or of those whose
    number satisfies ``batches``."""
    folders = [folder for batch, folder in _complete_attempts(spark, root).items()
               if batches is None or batches(int(batch.rpartition("=")[2]))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
