"""Session settings the jobs rely on, shared working folders and guarded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a side only when it has at most this many rows; larger sides are shuffled.
BROADCAST_ROW_LIMIT = 100_000


def use_utc(spark: SparkSession) -> SparkSession:
    """All jobs read and write times in UTC: dates are UTC dates, offset-less times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, sinks and lineage cuts below it, so that every executor and
    a restarted driver see the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; give it a private one.
        path = tempfile.mkdtemp(prefix="sensorgraph-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    return "%s/%s-%s" % (shared_dir(spark), name, uuid.uuid4().hex[:12])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that the side has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder; returns that folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it from there.

    Used where a plan would otherwise repeat expensive work in several branches (parsing,
    before several patterns are matched against one graph); it also cuts the lineage, so a lost
    executor recomputes from the saved files, not from the raw messages.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
