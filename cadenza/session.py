"""Spark session settings and the shared scratch folder.

Jobs that cut lineage or stage tables need a folder every executor can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``;
it is read from the session and only set here when it is unset on a local
master (a single machine, as in tests and demos).
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task sorts or groups at a time, about.
TASK_ROWS = 500_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int, *, split_bytes: int = 1 << 30, partition_bytes: int = 2 << 30) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of raw feeds.

    * file splits of ``split_bytes`` and shuffle partitions of
      ``partition_bytes``: map tasks times partitions is the number of blocks a
      shuffle moves, so both must stay in the tens of thousands at 100 TB
      (never fewer than two waves of tasks over all cores);
    * skew splitting for partitions five times the median and over 256 MB,
      which covers a track holding a tenth of all plays.
    """
    cores = max(1, executors * cores_per_executor)
    shuffle_partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def build_session(master: str | None = None, app_name: str = "cadenza", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def tasks_for(rows: DataFrame) -> int:
    """Tasks among which to deal as many rows as ``rows`` has (of stored tables, these are counted without a scan).

    Adaptive execution sizes tasks by compressed bytes. Narrow rows of numbers
    shrink so far that a task would then sort tens of millions of them at once.
    All cores get the same number of tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows.count() / (TASK_ROWS * cores)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the master is local, a fresh folder is made and set
    as the checkpoint directory; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cadenza-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class Staged:
    """Rows written once to a scratch folder, for jobs that read them several times.

    Writing Parquet takes a fraction of the time that filling Spark's cache takes,
    later steps read only the columns they need, and no executor's memory is held.
    """

    def __init__(self, rows: DataFrame, label: str):
        self._spark = rows.sparkSession
        self._folder = scratch_dir(self._spark, label)
        rows.write.parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def remove(self) -> None:
        """Remove the folder. Frames that still read it fail."""
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
