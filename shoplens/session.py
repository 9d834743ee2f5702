"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext, else from ``spark.checkpoint.dir``. Jobs that
    cut lineage (global ranks, streaming state) need it on reliable storage,
    so a cluster session without the setting is an error; only a local
    session gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        # A local session has no shared storage; a fresh folder of this run stands in for it.
        configured = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(ranks and streaming state are checkpointed there)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, choosing one first if a local session has none, and read it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
