"""The shared working folder of a session.

Jobs that keep tables, stream checkpoints or cut lineage write below the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
A local session without that setting (a laptop or a test) gets a folder below
its SQL warehouse, set once as the session's checkpoint folder; a cluster session
without it is an error, since a machine-local folder is not shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new folder below the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current).rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir')}/_crashlens/{uuid.uuid4().hex}"
    sc.setCheckpointDir(configured)
    return str(sc.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises a DataFrame to the shared checkpoint folder, so a lost executor
    does not replay the whole lineage and iterative plans stay small."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes a table once and reads it back, so that later steps neither repeat the work nor depend on an executor.

    It also frees the table of the partitioning it was computed in.  A join with
    it then shuffles both sides, and Spark can split the partition of a hot key.
    """
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
