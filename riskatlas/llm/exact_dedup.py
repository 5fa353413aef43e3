"""Exact de-duplication of documents, with the most frequent texts taken out of
the shuffle.

Two texts are equal when they are identical once every run of ASCII white space
is one space. A text that makes up a large part of the corpus would send all
its copies to one task. So a Misra-Gries summary of each partition first names
the digests that may be frequent; their true counts and first documents are then
counted exactly and broadcast, and the copies are marked where they lie. All other
digests go through an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.storage import stored

#: A text with at least one copy in so many rows is frequent: at most this many are broadcast.
FREQUENT_SHARE = 1000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def misra_gries(counters: int):
    """Summarise the ``key`` column of a partition to at most ``counters`` keys
    with lower bounds of their counts. Each bound is too low by at most the
    partition's rows divided by ``counters + 1``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            new = np.asarray(batch.column("key"))
            every, at = np.unique(np.concatenate((keys, new)), return_inverse=True)
            total = np.bincount(at, weights=np.concatenate((counts, np.ones(len(new)))), minlength=len(every))
            if len(every) > counters:
                total -= np.partition(total, -counters - 1)[-counters - 1]
            keys, counts = every[total > 0], total[total > 0].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])

    return summarise


def frequent_texts(digests: DataFrame, share: int = FREQUENT_SHARE) -> DataFrame:
    """Texts with more than one in ``share`` of all rows, with their exact row
    count and first document. There are fewer than ``share`` of them.

    With twice as many counters as ``share``, the summed lower bounds of such a
    text exceed half its count, so none is missed, and fewer than twice
    ``share`` candidates are left to be counted.
    """
    rows = digests.count()
    counters = 2 * share
    candidates = (digests.select(F.xxhash64("text_sha256").alias("key"))
                  .mapInArrow(misra_gries(counters), "key long, n long")
                  .groupBy("key").agg(F.sum("n").alias("n"))
                  .where(F.col("n") > rows / (counters + 1)).select("key"))
    return (digests.join(F.broadcast(candidates), F.xxhash64("text_sha256") == F.col("key"), "left_semi")
            .groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .where(F.col("copies") > max(1.0, rows / share)))


def exact_copies(docs: DataFrame, share: int = FREQUENT_SHARE) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest doc_id among the rows of equal text. Null texts
    count as empty ones. A null doc_id stays only where no copy has an id; its
    ``keep_id`` is then null. Rows that repeat the kept doc_id and text are all
    marked as kept, since nothing tells them apart (``drop_copies`` leaves one of
    them). An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")))
    frequent = stored(frequent_texts(digests, share))
    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    rest = marked.where(F.col("copies").isNull()).select("doc_id", "text_sha256")
    # Counted before the shuffle and joined back, so that no group has to fit one task.
    groups = rest.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    return (marked.where(F.col("copies").isNotNull()).unionByName(rest.join(groups, "text_sha256"))
            .select("doc_id", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, share: int = FREQUENT_SHARE) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest
    doc_id; all columns stay as they are."""
    kept = (exact_copies(docs, share).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")).distinct())
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id"))
                      & (F.sha2(normalised(F.col("row.text")), 256) == F.col("kept_sha256")))
            .dropDuplicates(["kept_id", "kept_sha256"]).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of the corpus, one row per document."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
