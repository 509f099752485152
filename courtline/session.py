"""Session helpers: shared checkpoint folder and scratch locations.

Iterative jobs cut lineage with reliable checkpoints and whole jobs write
their snapshots below the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and the
session runs in local mode is a private temporary folder created and
registered; a cluster session without the setting is an error, since a
folder on one machine is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {_CONF_KEY} to a folder shared by the cluster (none is set for {sc.master})")
    local = tempfile.mkdtemp(prefix="courtline-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CONF_KEY, local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job's outputs in the shared folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint: later stages, and any
    task retried after an executor is lost, read the written files instead
    of recomputing the plan.  Writing through the DataFrame writer keeps the
    plan adaptive (partition coalescing, skew handling) and computes it once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
