"""Session-level helpers: shared storage for checkpoints and job state.

Jobs never pick a machine-local folder.  Lineage is cut with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``; when a
session has none (a laptop or a test), a folder under the session's warehouse
directory is used, which on a cluster is shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stream state, setting it up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_state_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder, for one run's stream state or files."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A unique catalog identifier for one run of a job."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
