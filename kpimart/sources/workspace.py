"""Shared folders for written tables, stream checkpoints and cut lineage.

On a cluster every executor must see the folder, so outputs that a job writes
for itself go under the session's `spark.checkpoint.dir`, which points at
shared storage. A new, uniquely named sub-folder is taken for each run;
nothing that exists is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error says so when there is none."""
    sc = spark.sparkContext
    current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not current:
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} when building the session, to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and return the written table.

    Later steps read the copy instead of computing `df` again, lost executors
    cannot lose it, and Spark knows its true size when it plans joins.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
