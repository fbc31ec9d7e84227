"""Session setup and per-run work folders.

All reading times in this library are local wall-clock times stored as if
they were UTC, so every job pins the session time zone to UTC; otherwise
date and hour boundaries would move with the machine's zone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files of DataFrames that are no longer referenced are removed
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **UTC_SETTINGS,
}


def build_session(app_name: str = "skymetrics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC (wall-clock times are stored as UTC)."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Session setting remembering the work folder chosen when none is configured.
WORK_ROOT_KEY = "skymetrics.workRoot"


def runs_on_one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, the context's checkpoint folder is used if
    one was set.  Otherwise a session on one machine gets a fresh local
    folder, remembered so that later calls agree; on a cluster that would
    leave each machine with a part of every table, so it is an error.
    """
    sc = spark.sparkContext
    root = (sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get(WORK_ROOT_KEY, None))
    if not root:
        root = sc.getCheckpointDir()
        if not root:
            if not runs_on_one_machine(sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
            root = tempfile.mkdtemp(prefix="skymetrics-")
            sc.setCheckpointDir(root)
        spark.conf.set(WORK_ROOT_KEY, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (the shared one when configured)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job: its tables, topics and checkpoints."""
    return f"{shared_root(spark)}/skymetrics/{job}/{uuid.uuid4().hex}"
