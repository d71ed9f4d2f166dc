"""Where jobs put the tables and files they write.

Output goes under the shared folder that the cluster names in ``spark.checkpoint.dir``
(read from the session), in a fresh sub-folder per run, so concurrent runs never
collide and no job ever deletes a path it did not create in the same run. On a local
session with no such setting a private temporary folder is used instead; on a cluster
the setting is required, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="complaintlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), "complaintlens", purpose, uuid.uuid4().hex)


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark then knows its true size: an estimate derived from large inputs would keep even
    a few rows from being broadcast, and shuffle the other side of the join instead.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
