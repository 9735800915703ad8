"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them below the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on storage all
executors share. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkFolderError(RuntimeError):
    """No shared folder is configured for intermediate tables."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise WorkFolderError(
            "set spark.checkpoint.dir to a folder on storage shared by all executors"
        )
    return value.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
