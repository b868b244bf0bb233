"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "seriesqc") -> SparkSession:
    """A local session for development runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs that cut lineage or keep streaming progress write below it; there is
    no fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/seriesqc/{job}/{uuid.uuid4().hex}"
