"""Session-level helpers: where reliable checkpoints and scratch tables live.

Lineage is cut with ``DataFrame.checkpoint()`` or with written tables, both of
which must live in a folder every executor can reach. That folder is the
cluster's ``spark.checkpoint.dir``. Only in local mode, where driver and
executors share one machine, does the library pick a temporary folder itself
when the setting is absent.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


# Up to this many short rows are sent to every executor, about 150 bytes each.
MOST_SENT_ROWS = 3_000_000

# Up to this many files are open at once in a task that writes a folder per value.
MOST_OPEN_FILES = 16
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    Order of preference: a folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting, then (local mode only) a fresh temporary
    folder. On a cluster without the setting this raises instead of guessing a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint, computing it only once.

    The rows are persisted while the checkpoint is written (otherwise Spark
    computes them twice: once for the action, once for the checkpoint files)
    and released afterwards; later reads come from the checkpoint files, which
    survive the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as compressed Parquet that several later steps read with their own columns.

    The folder lies under the checkpoint folder and is deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def write_by(df: DataFrame, column: str, path: str) -> None:
    """Write ``df`` as Parquet with a subfolder per value of ``column``, which should have few values.

    Each task keeps a file open per value. With one open file it would have to sort its rows by
    ``column`` first, and a large task has too little memory for that and spills them all to disk.
    Tasks that meet more than ``MOST_OPEN_FILES`` values sort the rows of the others only.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES, None)
    conf.set(_OPEN_FILES, MOST_OPEN_FILES)
    try:
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
    finally:
        if before is None:
            conf.unset(_OPEN_FILES)
        else:
            conf.set(_OPEN_FILES, before)


def sent_if_few(keys: DataFrame, most: int = MOST_SENT_ROWS) -> DataFrame:
    """A stored table of keys, marked to be sent to every executor unless it has more than ``most`` rows.

    A longer one is shuffled together with the table it is joined to, but neither is sorted for it.
    """
    return keys.hint("broadcast" if keys.count() <= most else "shuffle_hash")


def new_run_id() -> str:
    """A sortable, unique identifier for one job run."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes for itself."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{new_run_id()}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (for example a staging table).

    Uses the Hadoop file system of the path, so it works for local, HDFS and
    object-store paths alike. Never call it on a path supplied by a caller.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, without hidden ones."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))
