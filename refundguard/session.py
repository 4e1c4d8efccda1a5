"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Output folders created by this process; only these may be replaced.
_CREATED: set[str] = set()
_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write intermediate tables there, so it must be a
    folder every executor can reach. On a local master with no setting, a
    fresh folder is created and registered; a cluster must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="refundguard-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/{job}/{uuid.uuid4().hex}"
    with _LOCK:
        _CREATED.add(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def files_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def claim_output(spark: SparkSession, path: str) -> None:
    """Allow a write that replaces ``path`` only when this process created it.

    A new path is claimed on first use, so a job may rewrite its own output;
    an existing folder from elsewhere is never replaced.
    """
    norm = path.rstrip("/")
    with _LOCK:
        if any(norm == c or norm.startswith(c + "/") for c in _CREATED):
            return
        if path_exists(spark, norm):
            raise FileExistsError(f"{path} exists and was not written by this job; choose a new folder")
        _CREATED.add(norm)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the library expects (tests, examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("refundguard")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("REFUNDGUARD_DRIVER_MEMORY", "8g"))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark
