"""Publishing written datasets to another store, sending only what changed.

Every publication writes a manifest of all files that make up the datasets now, with their checksums. The next one
compares checksums with it and copies only files whose content is new. Files that are no longer listed stay in
the store, so readers of an earlier manifest aren't disturbed.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.sources import sinks

CHUNK = 1 << 22
FILES = "layer string, name string, path string, folder string, bytes long"


def _opened(path: str):
    """File system and path for ``path``, as Arrow names them."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))


def _chunks(path: str) -> Iterator[bytes]:
    fs, place = _opened(path)
    with fs.open_input_stream(place) as file:
        while chunk := file.read(CHUNK):
            yield chunk


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for path in batch.column("path").to_pylist():
            digest = hashlib.sha256()
            for chunk in _chunks(path):
                digest.update(chunk)
            found.append(digest.hexdigest())
        yield batch.append_column("checksum", pa.array(found, pa.string()))


def copy_to(target: str):
    """Copy each file to its place; a task that runs again writes the same file again."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, file in zip(batch.column("path").to_pylist(), batch.column("file").to_pylist(), strict=True):
                fs, place = _opened(f"{target}/{file}")
                fs.create_dir(posixpath.dirname(place), recursive=True)
                with fs.open_output_stream(place) as out:
                    for chunk in _chunks(source):
                        out.write(chunk)
            yield batch.select(["file"])

    return copy


def dataset_files(spark: SparkSession, layer: str, name: str, path: str) -> DataFrame:
    """All data files under ``path``, with the partition folder that each is in."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    partitions = F.regexp_extract_all("path", F.lit("/([^/=]+=[^/]*)(?=/)"), F.lit(1))
    above = len(re.findall("/[^/=]+=[^/]*(?=/|$)", path))
    folder = F.array_join(F.slice(partitions, above + 1, 100), "/")
    hidden = F.element_at(F.split("path", "/"), -1).rlike("^[_.]")
    return files.where(~hidden).select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "path", folder.alias("folder"), F.col("length").alias("bytes"))


def publish(spark: SparkSession, datasets: dict[str, dict[str, str | None]], target: str) -> DataFrame:
    """Bring ``datasets`` (paths by layer and name) to ``<target>/<layer>/<name>``.

    Returns ``layer, name, files, bytes, files_sent, bytes_sent`` for every dataset. One whose path is None or doesn't
    exist is skipped: it has no files, and what was published of it before is no longer listed.
    """
    target = target.rstrip("/")
    named = [(layer, name, path) for layer, of in datasets.items() for name, path in of.items()]
    there = [dataset_files(spark, *d) for d in named if d[2] is not None and sinks.path_exists(spark, d[2])]
    files = reduce(DataFrame.unionByName, there, spark.createDataFrame([], FILES))
    summed = files.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(checksums, f"{FILES}, checksum string")
    ending = F.regexp_extract("path", r"(\.[A-Za-z0-9.]+)$", 1)
    summed = summed.withColumn("file", F.concat_ws("/", "layer", "name", F.when(F.col("folder") != "", F.col("folder")), F.concat("checksum", ending)))

    run_id, before = sinks.new_run_id(), sinks.read_text_file(spark, f"{target}/LATEST.txt")
    known = spark.createDataFrame([], "file string") if before is None else spark.read.parquet(f"{target}/manifests/{before.strip()}").select("file")
    manifest = f"{target}/manifests/{run_id}"
    listed = summed.dropDuplicates(["file", "path"]).join(known.distinct().withColumn("known", F.lit(True)), "file", "left")
    listed.select("*", F.col("known").isNull().alias("sent")).drop("known").write.parquet(manifest)
    listed = spark.read.parquet(manifest)
    listed.where("sent").repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(copy_to(target), "file string").write.format("noop").mode("overwrite").save()
    sinks.write_text_file(spark, f"{target}/LATEST.txt", run_id)
    every = spark.createDataFrame([d[:2] for d in named], "layer string, name string")
    return (every.join(listed, ["layer", "name"], "left").groupBy("layer", "name")
            .agg(F.count("file").alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.count_if("sent").alias("files_sent"),
                 F.coalesce(F.sum(F.when(F.col("sent"), F.col("bytes"))), F.lit(0)).alias("bytes_sent")))


def published_files(spark: SparkSession, target: str, layer: str, name: str) -> list[str]:
    """The files that make up a published dataset now."""
    target = target.rstrip("/")
    latest = sinks.read_text_file(spark, f"{target}/LATEST.txt")
    if latest is None:
        return []
    manifest = spark.read.parquet(f"{target}/manifests/{latest.strip()}").where((F.col("layer") == layer) & (F.col("name") == name))
    return [f"{target}/{r.file}" for r in manifest.select("file").distinct().collect()]


def read_published(spark: SparkSession, target: str, layer: str, name: str) -> DataFrame:
    """A published Parquet dataset as it is now, with its partition columns."""
    return spark.read.option("basePath", f"{target.rstrip('/')}/{layer}/{name}").parquet(*published_files(spark, target, layer, name))
