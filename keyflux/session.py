"""Session helpers: a tuned local/cluster session and the shared checkpoint root."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and splits
# skewed shuffle partitions at runtime; the session time zone only affects how
# timestamps print, since every date the jobs derive is computed in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "keyflux", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is left to ``spark-submit`` when None.  Extra ``conf`` entries
    override the defaults (for example ``spark.sql.shuffle.partitions``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged files and lineage cuts all live below it, so
    they survive the loss of any executor.  The setting is read from the
    session; it is an error to run a job that needs it when it is unset.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object store prefix)")
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for one named job's files."""
    return os.path.join(checkpoint_root(spark), *parts)
