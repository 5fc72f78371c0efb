"""Session settings the library relies on, and lineage cutting.

All times are compared as UTC instants.  Spark interprets zone-less
timestamps in the session time zone, so every job runs in a UTC session:
:func:`use_utc` sets it at the start of a job, and :func:`require_utc` guards
the DataFrame-level functions that parse or convert times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT", "UTC+0"}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; jobs call this before building plans."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def require_utc(spark: SparkSession) -> None:
    """Fail fast when the session would shift zone-less times."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz not in _UTC_NAMES:
        raise ValueError(
            f"spark.sql.session.timeZone is {tz!r}; the library compares times as "
            "UTC instants and needs a UTC session (call shopsnap.session.use_utc)"
        )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the cluster's shared storage.

    Uses the checkpoint folder the cluster names (its configured base, so
    reruns in new applications find earlier output), otherwise the SQL
    warehouse folder.  On a cluster, a warehouse on a machine's own disk is
    refused, since executors could not share it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        on_disk = base.startswith(("file:", "/"))
        if on_disk and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share, or pass an output folder")
    return f"{base.rstrip('/')}/shopsnap/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    A reliable checkpoint in the shared checkpoint folder survives the loss of
    executors.  Without such a folder the frame is persisted to memory and
    disk, which keeps its lineage so lost blocks are recomputed.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
