"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (to cut lineage or to hand results from one
step to the next) write them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every shelfwise session wants: adaptive execution (runtime
#: broadcast decisions, partition coalescing, skew-join splitting), UTC
#: timestamps and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # reliable checkpoints of sorted intermediates are removed once no plan references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the shelfwise defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A
    local session without one gets a fresh private folder; a cluster session
    without one is a configuration error, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder for tables a job writes.

    Where ``spark.checkpoint.dir`` is set, the same parts give the same path in every
    session, so a later run finds and replaces what an earlier one wrote.  With
    ``unique=True`` a fresh subfolder is returned, so concurrent runs never share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex)
    return os.path.join(root, "shelfwise", *leaf)
