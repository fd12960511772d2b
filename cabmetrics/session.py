"""Where jobs keep their own files: the cluster's shared checkpoint folder.

Jobs that publish tables, save models or keep streaming checkpoints need a
shared, durable folder that every executor and a restarted driver can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``, or else
one inside the warehouse that ``spark.sql.warehouse.dir`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, inside the warehouse if none is named."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under this library's area of the shared checkpoint folder."""
    # Spark's checkpoint dir gets a per-application subfolder; our tables
    # live beside it so they outlive the application.
    base = os.path.join(checkpoint_root(spark), "cabmetrics")
    return os.path.join(base, *parts) if parts else base


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path under the work area (one per run)."""
    return work_path(spark, *parts, uuid.uuid4().hex)

