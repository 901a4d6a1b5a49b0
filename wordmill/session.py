"""Session-level helpers: table loading, checkpoint folder and scratch locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from the session (``spark.checkpoint.dir`` or a folder already set on
    the SparkContext).  When the setting exists but the context has not been told yet, the
    context is pointed at it.  In local mode the machine is the whole cluster, so an unset
    folder becomes a fresh temporary one; on a cluster the job fails instead, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="wordmill-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    Jobs that must save a model or write files before reading them back use this when the
    caller gives no explicit location.  The path is unique per call and is not created.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/wordmill-{name}-{uuid.uuid4().hex}"
