"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from avitrend.sources.files import Files

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "avitrend",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset so the launcher decides; set
    ``shuffle_partitions`` to roughly total input size / 128 MB there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Coalesce small shuffles only down to 64 KB partitions: a small
        # visit shuffle can feed a large broadcast join, and one partition
        # would leave the other cores idle.  Large shuffles are unaffected.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below this folder,
    which on a cluster must be shared storage that survives executor loss.
    When the setting is absent a local-mode session gets a fresh temporary
    folder; any other session raises, because a machine-local fallback would
    silently break on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="avitrend-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Cuts the lineage of a table that a job reads several times, so its
    shuffles run once and a lost executor recomputes from the files.  Parquet
    keeps later reads to the columns each use needs.  The copy is removed when
    the session's process ends.
    """
    path = scratch_path(df.sparkSession, purpose)
    Files(df.sparkSession, path).delete_at_exit(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
