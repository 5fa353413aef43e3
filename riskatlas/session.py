"""Session helpers: where durable intermediate data may be written."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None.

    Read from the running context first (``SparkContext.setCheckpointDir``),
    then from the ``spark.checkpoint.dir`` setting. Nothing is invented here:
    on a cluster the folder must be on storage every executor can reach.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None
