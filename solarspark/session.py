"""Where jobs keep the tables they write.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``; that folder
is visible to every executor, so written tables survive the loss of any one of them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return path.rstrip("/")


# Bumped whenever the layout of stored tables changes, so old folders are never read as new.
LAYOUT_VERSION = 3


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's output over one source folder.

    Re-running the job over the same source reuses, and so replaces, the same folder.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/solarspark/v{LAYOUT_VERSION}/{job}/{digest}"
