"""Compress vectors to short codes: each vector is cut into parts, and each part is
replaced by the number of the nearest entry in a small codebook for that place.

Components are whole numbers after scaling, and a dimension has few distinct ones. So the
distances aren't computed vector by vector. For each dimension, the squared differences of
every distinct number to all codebook entries are tabulated once, and the distance of a part is
a sum of looked-up rows. All sums are whole numbers, so results don't depend on how the rows
are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.storage import stored

#: Vectors that are looked up at a time, so that no table or distance matrix grows with the batch.
BLOCK = 2048
#: Scaled components beyond this are set to it, so that squared distances fit 64 bits.
LARGEST = 1 << 24


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has finite components only."""
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vector").isNotNull() & ~broken)


def whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Scaled components rounded down, one row for each vector; short vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(np.asarray(column.flatten(), dtype=np.float64) * scale)
    out = np.zeros((len(column), width), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.clip(values, -LARGEST, LARGEST)
    return out


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of ``entries`` to each row of ``part``, the first among equals, and its squared distance."""
    distances = np.zeros((len(part), len(entries)), dtype=np.int64)
    for d in range(part.shape[1]):
        dictionary, codes = np.unique(part[:, d], return_inverse=True)
        table = (dictionary[:, None] - entries[:, d]) ** 2
        distances += table[codes]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(part)), best]


def assigned(batch: pa.RecordBatch, codebooks: np.ndarray, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of a batch: first row, whole numbers by part, entry of each part, squared distances."""
    parts, _, size = codebooks.shape
    for first in range(0, batch.num_rows, BLOCK):
        numbers = whole_numbers(batch.column("vector").slice(first, BLOCK), parts * size, scale)
        numbers = numbers.reshape(len(numbers), parts, size)
        found = [nearest(numbers[:, p], codebooks[p]) for p in range(parts)]
        yield first, numbers, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def entry_sums(codebooks: np.ndarray, scale: int):
    """Count and component sums of the parts that each task's vectors assign to each entry."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, dtype=np.int64), np.zeros((parts * entries, size), dtype=np.int64)
        for batch in batches:
            for _, numbers, codes, _ in assigned(batch, codebooks, scale):
                at = (codes + np.arange(parts) * entries).ravel()
                counts += np.bincount(at, minlength=len(counts))
                np.add.at(sums, at, numbers.reshape(-1, size))
        used = np.flatnonzero(counts)
        place = np.repeat(used * size, size) + np.tile(np.arange(size), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.repeat(counts[used], size)), pa.array(sums[used].ravel())],
                                         names=["place", "n", "total"])

    return add


def encode(codebooks: np.ndarray, scale: int):
    """The codes of each vector and their summed squared distance."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, codes, distances in assigned(batch, codebooks, scale):
                offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
                rows = batch.slice(first, len(codes))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.ListArray.from_arrays(offsets, codes.ravel().astype(np.int32)), pa.array(distances.sum(axis=1))],
                    names=["vec_id", "label", "codes", "error"])

    return write


def trained(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks as an array by part, entry and position. Only they pass through the session's
    own process, never the vectors."""
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    size = -(-longest // parts)
    smallest = vectors.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries)
    start = (vectors.join(F.broadcast(smallest), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
             .orderBy("vec_id").select("vector").toArrow())
    first = whole_numbers(start["vector"].combine_chunks(), parts * size, scale) if len(start) else np.zeros((1, parts * size), np.int64)
    codebooks = np.ascontiguousarray(first.reshape(len(first), parts, size).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(entry_sums(codebooks, scale), "place long, n long, total long")
                .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
        place = np.asarray(sums["place"])
        codebooks = codebooks.copy()
        codebooks.ravel()[place] = np.asarray(sums["total"]) // np.asarray(sums["n"])
    return codebooks


def compressed(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes, error`` for the rows of ``vectors`` (``vec_id``, ``vector``, ``label``;
    other columns are ignored), and the codebooks.

    Components count as ``floor(scale * x)``. Vectors are cut into ``parts`` equal parts. Each place's
    codebook starts with the parts of the ``entries`` smallest ids, and each of ``rounds`` rounds moves every
    entry to the mean, rounded down, of the parts nearest to it. Equal distances go to the earlier entry, and
    an entry without parts stays. ``error`` is the squared distance between a vector and what its codes stand for.

    Vectors that are null or have null or non-finite components are left out. Shorter vectors count as
    if they went on with zeros, and so does a length that isn't a multiple of ``parts``. An id that comes
    repeatedly starts one entry, from the smallest of its vectors; all its rows are encoded. With fewer
    ids than ``entries``, codebooks are shorter. An empty table gives an empty result.
    """
    vectors = stored(usable(vectors.select("vec_id", "vector", "label")))
    codebooks = trained(vectors, parts, entries, rounds, scale)
    label = vectors.schema["label"].dataType.simpleString()
    ids = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(encode(codebooks, scale), f"vec_id {ids}, label {label}, codes array<int>, error long"), codebooks


def restored(codes: np.ndarray, codebooks: np.ndarray, scale: int = 256) -> np.ndarray:
    """Vectors that rows of ``codes`` stand for."""
    return (codebooks[np.arange(codebooks.shape[0]), codes] / scale).reshape(len(codes), -1)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code as hexadecimal digits, its error, the error of all embeddings of the same label,
    and a hash of the codebooks."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    codes, codebooks = compressed(table)
    codes = stored(codes)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", digits.alias("code"), "error", "label_error",
                    F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256).alias("codebooks_sha256")))
