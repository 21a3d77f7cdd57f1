"""Session settings the jobs rely on, and the shared folder for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results.
REQUIRED_CONF = {
    # Sale instants are parsed and stored as UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object repeating a key keeps its last value at the first key's place.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings for scale; applied only where the session leaves them unset.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; leaves every other setting alone."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from the SparkContext's checkpoint directory or ``spark.checkpoint.dir``.
    Only a local-mode session with neither set (as in tests) gets a fresh local
    folder, registered as its checkpoint directory; a cluster session without
    one is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="chanlytics-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's tables."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
