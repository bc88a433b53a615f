"""Spark session settings and shared storage locations.

All intermediate tables, model folders and streaming checkpoints live under the
folder the cluster names in ``spark.checkpoint.dir`` so that every executor can
read them after a task is retried elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cauce", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT parse JSON objects that repeat a key, as other JSON readers do; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would break as
    soon as a task runs on another executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder above the session's own: outputs there are found again by the next session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return configured.rstrip("/") if configured else checkpoint_root(spark).rsplit("/", 1)[0]


def default_output(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`checkpoint_root` for one job run."""
    return f"{checkpoint_root(spark)}/cauce/{name}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/cauce/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df):
    """Compute ``df`` once and cut its lineage, for frames that several later steps read.

    Uses a reliable checkpoint in the shared checkpoint folder; without one, a
    parquet copy under the shared folder. Either survives the loss of an executor.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = default_output(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
