"""Folders for job output and stream state, under the cluster's shared folder.

Jobs that write (reports, stream checkpoints) default to a fresh folder
under ``spark.checkpoint.dir`` -- the shared location every executor and
the driver can reach -- never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: output then needs an explicit path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass an explicit output path"
        )
    return base.rstrip("/")


def can_materialise(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for checkpoints."""
    return spark.sparkContext.getCheckpointDir() is not None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/ridebuckets/{purpose}-{uuid.uuid4().hex[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
