"""Where jobs put the tables and files they write.

Jobs that stage intermediate tables, write keyed tables or run streaming
queries need a folder that every executor can reach. That folder is the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. Each
run takes a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session setting ``spark.checkpoint.dir``, or from the
    context's checkpoint folder when that was set in code. Raises when
    neither is set: a machine-local fallback would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder all executors can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"
