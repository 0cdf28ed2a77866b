"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


#: Bytes that travel to a Python worker at once; a worker holds a few batches.
ARROW_BATCH = 8 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC, and keep the batches of Python functions small.

    The tables hold zone-less timestamps; `date_format` and `timestampdiff`
    still shift values that fall into a daylight-saving gap of a non-UTC
    session zone, so every job runs in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH))
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint` has a folder.

    The cluster names its shared folder in spark.checkpoint.dir.  Only a
    local-mode session without one gets a fresh folder of its own, since its
    driver and executors share one machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session checkpoints on the server, which names its own folder.
        return
    if sc.getCheckpointDir():
        return
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="stationmaster-checkpoints-")
    sc.setCheckpointDir(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or stage intermediate tables write below it.  It is
    read from the session and never invented here.
    """
    ensure_checkpoint_dir(spark)
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
