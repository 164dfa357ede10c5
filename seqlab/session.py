"""Session helpers: building a session for command-line use and locating the
shared checkpoint folder.

Library functions never change the caller's session settings.  The one
exception is the checkpoint folder: when a job needs to cut lineage and the
session names no folder, a local-mode session gets a fresh private folder;
a cluster session must name a shared one in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "seqlab",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with settings suited to these jobs.

    AQE stays on so small join sides are broadcast only after their size is
    measured at run time, skewed shuffle partitions are split and small ones
    coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a private temporary folder;
    on a cluster that would be machine-local, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqlab-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder shared by all executors")
