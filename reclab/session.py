"""Spark session defaults and the shared working folder.

Jobs never pick a machine-local scratch folder on a cluster: intermediate tables, stream
checkpoints and written outputs live under the folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: adaptive execution (runtime broadcast decisions,
# partition coalescing and skewed-partition splitting), UTC, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (dedup keys, join buffers) lives in RocksDB, which spills to local disk
    # and checkpoints incrementally instead of holding every key on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only each batch's change log (snapshots are taken in the background) and skip
    # the per-write lookup that keeps an exact row count of the state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reclab", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # Local mode runs every task inside the driver JVM, so its heap is the executor memory.
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``). A local-mode
    session without one gets a new private folder, which is then registered as its checkpoint
    directory. A cluster session without one is an error, because a node-local folder would
    not survive the loss of that node.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="reclab-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, where every executor
    finds it again after another one was lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern`` on its own file system, whichever that is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file on its own file system."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(at) and system.getFileStatus(at).isFile()
