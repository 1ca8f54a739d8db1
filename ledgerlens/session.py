"""Session helpers: a tuned local session and shared work folders.

On a cluster the session comes from the deployment; these helpers only fill
in settings that are missing.  Work folders always live under the shared
folder the cluster names in ``spark.checkpoint.dir`` so that every executor
can read what another one wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlens", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder already registered with
    ``SparkContext.setCheckpointDir``.  Raises when neither exists: a
    machine-local default would break on a cluster, so local callers such as
    tests register one themselves.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work files")
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder for ``DataFrame.checkpoint``; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
