"""Session construction and the shared scratch area for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

# Settings that the jobs in this library are written for: adaptive execution
# re-plans joins from measured sizes (a side is broadcast only when its
# materialised size is under the threshold) and splits skewed shuffle
# partitions; timestamps are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "canopy",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and written intermediates.

    The folder comes from the session: ``spark.checkpoint.dir`` or the
    context's checkpoint directory.  Only a local-mode session without either
    gets a fresh folder of its own, because there the one machine is the
    whole cluster.  A cluster session without a shared folder is an error:
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running jobs that cut lineage")
        configured = tempfile.mkdtemp(prefix="canopy-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def materialize_counted(df, label: str, condition):
    """``materialize``, and the number of rows for which ``condition`` holds, counted while they are written."""
    seen = Observation()
    written = materialize(df.observe(seen, F.count_if(condition).alias("rows")), label)
    return written, seen.get["rows"]


def materialize(df, label: str):
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) with a single job.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
