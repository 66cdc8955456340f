"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "vigil", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at
    run time; the UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def choose_shared_root(setting: str | None, context_dir: str | None, master: str) -> str | None:
    """The shared folder to use, or None when a local session may make a private one.

    ``spark.checkpoint.dir`` wins, then a checkpoint folder already set on
    the context.  Without either, a cluster session is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    if setting:
        return setting
    if context_dir:
        return context_dir
    if not (master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs (see :func:`choose_shared_root`)."""
    context = spark.sparkContext
    root = choose_shared_root(spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir(),
                              context.master)
    if root is None:
        root = tempfile.mkdtemp(prefix="vigil-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/vigil-runs/{label}-{uuid.uuid4().hex[:12]}"
