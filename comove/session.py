"""Session helpers: a tuned local session and the shared work folder.

Jobs that must persist state (published snapshots, resumable builds,
streaming checkpoints) write below the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage.  Only a
local-mode session without that setting gets a fresh temporary folder.
Spark fixes ``spark.checkpoint.dir`` when a session starts, so that folder
is remembered under a key of this library's own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_OWN_KEY = "comove.work.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("comove")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only where unset.

    A cluster session must name ``spark.checkpoint.dir``; a local session
    without it gets a new temporary folder, recorded in the session so that
    later jobs of the same session share it.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.conf.get(_OWN_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="comove-")
        spark.conf.set(_OWN_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint dir>/comove``."""
    return "/".join([checkpoint_root(spark), "comove", *parts])


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never reused path for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def input_state_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps what it must remember about one data folder."""
    return work_path(spark, job, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])
