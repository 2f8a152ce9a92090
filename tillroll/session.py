"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 100  # months that a task writes side by side


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and job output, as the cluster names it.

    It is ``spark.checkpoint.dir`` (or a folder already given to
    ``setCheckpointDir``).  Only a local-mode session with neither setting
    gets a fresh temporary folder of its own; on a cluster the setting is
    required, because executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    return _join(base, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let writes that are partitioned keep a file open for each partition instead of sorting a task's rows first.

    A task that meets more than ``OPEN_FILES`` partitions sorts the rest.
    """
    before = spark.conf.get(OPEN_FILES_SETTING, None)
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_SETTING)
        else:
            spark.conf.set(OPEN_FILES_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared folder and read it back.

    The copy cuts the lineage: a lost executor costs only the tasks it ran,
    and later steps read just the columns they need.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``stored`` gives it back; the copy is removed at the end of the block."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
