"""Where a job may write intermediate tables.

Lineage is cut by writing a stage as Parquet into the shared folder the
cluster names in ``spark.checkpoint.dir`` and reading it back: later plans
start from files (with column pruning and real size statistics for adaptive
join planning), and a lost executor's work is re-read instead of recomputed.
The setting is read from the session; only a local-mode session without one
(tests, a laptop) gets a fresh folder of its own, since a machine-local
folder is no use on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="touchline-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder; continue from the files."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "touchline", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
