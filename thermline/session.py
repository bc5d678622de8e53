"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs go below it, so that
    they survive the loss of an executor. The setting is read from the
    session; a job never invents a machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # A session-wide streaming checkpoint root is a shared folder too.
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/thermline/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A POSIX path for libraries that cannot use Hadoop file systems.

    Accepts plain paths and ``file:`` URLs (a mounted shared folder); other
    schemes are refused rather than silently written to a local disk.
    """
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    if "://" in path:
        raise ValueError(f"{path} is not a mounted folder")
    return path
