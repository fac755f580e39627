"""Where jobs keep intermediate and written tables.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach; jobs
write their layers and lineage cuts below it. The caller owns the session: nothing
here changes session-wide settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Partitions for which a task keeps a file open; rows of any further ones are sorted first.
OPEN_PARTITIONS = 32


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def session_for_partitions(spark: SparkSession) -> SparkSession:
    """A session with ``spark``'s settings whose tasks write the partitions of a table side by side.

    A task otherwise sorts all its rows by partition before it writes them, in memory that grows
    with its rows. Tables to be written so have to be read with this session.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            own.conf.set(key, value)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)
    return own
