"""Session construction and the shared output folder.

Jobs that write (exports, curated tables, streaming state) put their files
under the folder the cluster names in ``spark.checkpoint.dir``. That setting
is read from the session. Where it is unset, a local session gets a private
folder, and on a cluster it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_DIR_KEY = "spark.checkpoint.dir"

# Settings a job wants on any cluster: adaptive execution re-plans joins and
# partition counts from runtime sizes, and session time is pinned so that
# conversions never shift naive wall-clock timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "gridlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only a local session (tests, a laptop) gets a private folder when the
    setting is unset; on a cluster every executor must see the folder, so an
    unset setting is an error rather than a machine-local fallback.
    """
    shared = spark.conf.get(SHARED_DIR_KEY, None)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {SHARED_DIR_KEY} to a folder on shared storage")
        shared = tempfile.mkdtemp(prefix="gridlens-shared-")
        spark.conf.set(SHARED_DIR_KEY, shared)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared, "lineage"))
    return shared


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/gridlens/{name}/{uuid.uuid4().hex}"
