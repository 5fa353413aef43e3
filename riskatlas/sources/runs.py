"""Runs of a long job: every dataset is written once, and a run that was stopped goes on where it was.

A run has a folder of its own under a root. Each finished dataset is named there in a small file, together with the folder
that holds it. ``CURRENT.txt`` at the root names the run in progress and the state of its inputs, ``LATEST.txt`` the
last complete one. If the inputs changed since a stop, a new run begins. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.sources import sinks


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the names, sizes and times of all files under ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


class Run:
    """The datasets of one run; ``written`` has the paths of those that are finished."""

    def __init__(self, spark: SparkSession, root: str, state: str):
        self.spark, self.root = spark, root.rstrip("/")
        current, latest = (sinks.read_text_file(spark, f"{self.root}/{name}.txt") for name in ("CURRENT", "LATEST"))
        run_id, _, before = (current or "").strip().partition(" ")
        if not run_id or before != state or run_id == (latest or "").strip():
            run_id = sinks.new_run_id()
            sinks.write_text_file(spark, f"{self.root}/CURRENT.txt", f"{run_id} {state}")
        self.run_id = run_id
        self.written: dict[str, str] = {}

    def kept(self, name: str, make: Callable[[], DataFrame], write: Callable[[DataFrame, str], str] = sinks.write_parquet,
             read: Callable[[SparkSession, str], DataFrame] = lambda spark, path: spark.read.parquet(path)) -> DataFrame:
        """The dataset ``name`` as read back; it is made and written only if this run hasn't finished it yet."""
        mark = f"{sinks.run_path(self.root, self.run_id, 'finished')}/{name}.txt"
        place = sinks.read_text_file(self.spark, mark)
        if place is None:
            # A stopped attempt leaves its files in a folder that nothing names.
            place = f"{name}/{uuid.uuid4().hex[:8]}"
            write(make(), sinks.run_path(self.root, self.run_id, place))
            sinks.write_text_file(self.spark, mark, place)
        self.written[name] = sinks.run_path(self.root, self.run_id, place.strip())
        return read(self.spark, self.written[name])

    def complete(self) -> None:
        sinks.mark_latest(self.spark, self.root, self.run_id)


def latest_dataset(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of a dataset of the last complete run, or None if that run didn't write it."""
    place = sinks.read_text_file(spark, sinks.latest_path(spark, root, f"finished/{name}.txt"))
    return None if place is None else sinks.latest_path(spark, root, place.strip())
