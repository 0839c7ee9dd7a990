"""Session helpers: building a tuned session and finding shared storage.

Jobs that persist tables or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
helpers below read it from the running session and only fall back to a fresh
local folder when nothing is configured (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starloom", extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume.

    Adaptive execution re-plans joins at runtime (size-checked broadcasts,
    partition coalescing, skew splitting); the session time zone is pinned to
    UTC so that timestamps print the same everywhere.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). Only
    when none is configured is a fresh local folder created and registered,
    which is what happens in tests on a single machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir returns a per-application sub-folder; the shared
        # root is its parent.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="starloom-ckpt-")
    sc.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty folder under the shared root for one job run."""
    return f"{shared_root(spark)}/starloom/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_checkpoint(df: DataFrame) -> None:
    """Remove the files of a checkpointed table that is no longer needed. Spark keeps them beyond the session."""
    file = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        fs, where = _file_system(df.sparkSession, file.get())
        fs.delete(where, True)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what a folder holds; none if it does not exist."""
    fs, where = _file_system(spark, path)
    return [f"{path}/{status.getPath().getName()}" for status in fs.listStatus(where)] if fs.exists(where) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder; a file-name pattern is none."""
    if any(mark in path.rsplit("/", 1)[-1] for mark in "*?[{"):
        return False
    fs, where = _file_system(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()
