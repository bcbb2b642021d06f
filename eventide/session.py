"""Session settings and shared storage locations.

Every job calls :func:`prepare` first. It pins the session time zone to UTC, so
that window bounds, hour buckets and rendered times mean the same thing on every
cluster, and it turns on adaptive query execution (runtime coalescing, skew-join
splitting and broadcast conversion of joins whose measured side is small).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be shared storage, so a session on a cluster that names none is an
    error. In local mode (a laptop or a unit test) a fresh local folder is taken and
    registered, so later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("spark.checkpoint.dir is not set: name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="eventide-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


_stages: list[str] = []


def remove_stages(spark: SparkSession) -> int:
    """Delete the stages that :func:`materialize` wrote in this process, and return how
    many there were. Results that still read them must have been written before."""
    count = len(_stages)
    while _stages:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stages.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return count


def materialize(df):
    """Write ``df`` as a Parquet table under the checkpoint folder and continue
    from the written copy.

    Used between chained ordered scans, each of which reads its input twice:
    it cuts the lineage so upstream work runs once, and the copy on shared
    storage survives the loss of executors. Each call writes a new folder;
    :func:`remove_stages` deletes them.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    _stages.append(path)
    return spark.read.schema(df.schema).parquet(path)
