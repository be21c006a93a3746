"""Session settings and the shared work folder.

Every job sets the session time zone to UTC, because all dates and hours in
the reports are UTC calendar units unless a job takes a zone parameter.
Streaming checkpoints, sinks and lineage cuts live under the folder the
cluster names in ``spark.checkpoint.dir``; the library never invents a
machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC zone, adaptive execution)
    and make sure lineage cuts have a checkpoint folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    checkpoint_root(spark)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    try:
        root = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        root = None
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).

    On a cluster it must be set: streaming state and lineage cuts have to
    survive the loss of any executor. Only a single-machine ``local`` master
    without one gets a fresh folder of its own, the way tests run.
    """
    root = _configured_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="roadpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = _configured_root(spark) or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
