"""The shared checkpoint folder, and writing a DataFrame into it once.

The folder is the one the cluster names in ``spark.checkpoint.dir``. A local session
without the setting gets a scratch folder; on a cluster the setting is required,
since executors and restarted drivers must all see the same files.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or by ``setCheckpointDir``."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
        root = tempfile.mkdtemp(prefix="topicflow-ckpt-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """A new path in the shared folder, removed with all below it when Python exits."""
    path = f"{checkpoint_root(spark)}/materialized/{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    try:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    except Exception:  # the JVM may have ended first; the folder's own retention then applies
        return


def materialize(df: DataFrame, **options) -> DataFrame:
    """Compute ``df`` once into a parquet table in the shared checkpoint folder and
    continue from that table, with ``options`` for its writer.

    Used where one intermediate result feeds several branches of a plan: the branches
    read the written rows instead of computing them again, and the cut lineage means a
    lost executor does not replay the whole job.
    """
    path = scratch_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
