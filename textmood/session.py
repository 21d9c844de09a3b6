"""Where jobs keep intermediate and result tables.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder, so
every executor (and a restarted driver) sees the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """``spark.checkpoint.dir`` is not set for this session."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (set by ``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root, named after ``name``."""
    return f"{shared_root(spark)}/textmood/{name}-{uuid.uuid4().hex}"
