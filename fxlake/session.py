"""Session defaults and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    # Every time in the package is a UTC instant; text forms are built in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpointed tables are full copies of a series; keep them compressed.
    "spark.checkpoint.compress": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fxlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's defaults.

    On a cluster leave ``master`` unset so the launcher decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write beneath it;
    a machine-local folder would vanish with an executor.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where it is unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a missing setting is an error there. A local
    session without one (tests, a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fxlake-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return shared_dir(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/fxlake-{label}-{uuid.uuid4().hex[:12]}"
