"""Where jobs keep the tables they write while they run.

Every job writes its intermediate and final tables (checkpoints, histories, quarantines) below the
shared folder that the cluster names in ``spark.checkpoint.dir``. A path on one machine would be
lost with that machine, so the folder is never invented here: it is read from the session, and a
caller may pass an explicit folder instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session for job state.

    This is ``spark.checkpoint.dir`` (or the folder given to ``SparkContext.setCheckpointDir``).
    A session that names none keeps its job state below its warehouse, the other place that all
    of its executors share.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str, work_dir: str | None = None) -> str:
    """The folder for one run of ``job``: ``work_dir`` when given, so that a rerun finds and replaces
    what it wrote there, else a fresh one."""
    if work_dir:
        return work_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/factorlab/{job}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` computed once, as a table in the shared folder: cuts the lineage, survives lost
    executors, and gives later joins a known size."""
    spark = frame.sparkSession
    path = new_work_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
