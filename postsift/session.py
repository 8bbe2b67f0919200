"""Session helpers: where jobs may write scratch tables and checkpoints.

Jobs that must cut lineage or write an intermediate table use the shared
folder the cluster names in ``spark.checkpoint.dir``. That folder is read from
the session and never replaced here; callers that run without one (local tests)
set it before calling a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session that names none gets a folder under its SQL warehouse. On a
    cluster that default would be a disk of the driver alone, so the job stops
    with an error that says what to set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/postsift-checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/postsift/{name}-{uuid.uuid4().hex}"


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run wrote below one of its own scratch paths and reads no more."""
    if not path.startswith(f"{checkpoint_root(spark)}/postsift/"):
        raise ValueError(f"{path} is not a scratch folder")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)
