"""Intermediate tables that several steps of one operator read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskatlas.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session. Only a local master, where one
    machine does all the work, may go without the setting: it gets a new
    temporary folder."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return "file://" + tempfile.mkdtemp(prefix="riskatlas-")


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from Parquet in the shared folder.

    This cuts the lineage like a checkpoint, so a lost executor costs a read
    and not a recomputation. Parquet keeps the files small, and their known size
    lets Spark decide by itself which side of a join is small enough to
    broadcast.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
