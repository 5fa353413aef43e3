"""How usual a document's wording is: stupid-backoff scores from the corpus itself.

Each word is scored by the words before it. If the run of words also occurs in the rest
of the corpus, the score is the run's share of all that follows its beginning. Otherwise
it is 0.4 times the score by one word less, and at last the word's share of all words.
Runs are counted without the document's own, or else every document would know itself.

Every word and run counts, however rare, so the table of counts is as large as the corpus
and is never collected or broadcast. The texts are cut into slices of a few megabytes. A
slice sends the hashes of its distinct runs, sorted and packed, to buckets by hash. A bucket
adds up the counts of all slices and sends each slice its totals back in the same order,
and there the slice's text meets them. A very common run reaches its bucket once for each
slice, so it doesn't overload it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.words import Texts, hash_spans, text_slices, windows

BACKOFF = 0.4
#: Bytes of text in a slice, and about how many runs of words meet in a bucket.
SLICE = 1 << 22
BUCKET_RUNS = 1 << 22
PACKED = "bucket long, slice long, data binary"


def pack(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed with all first bytes first, then all second bytes and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def runs(texts: Texts, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of all runs of 1 to ``order`` words, shorter ones first; for each length the
    index of each run's first word; and the row of each word."""
    starts, ends, rows = texts.words()
    words = hash_spans(texts.data, starts, ends)
    found = [windows(words, rows, size) for size in range(1, order + 1)]
    return np.concatenate([keys for keys, _ in found]), [at for _, at in found], rows


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = sum(len(texts.words()[0]) for texts in text_slices(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array([n])], names=["n"])


def send_runs(order: int, buckets: int):
    """For each slice its rows, in a bucket of their own, and its distinct runs with their
    counts, packed for each bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_slices(batch.column("text"), lower=True, size=SLICE):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(texts.first, len(texts)))
                to, data = [-1 - number], [sink.getvalue().to_pybytes()]
                keys = np.sort(runs(texts, order)[0])
                new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
                n, keys = np.diff(np.append(new, len(keys))), keys[new]
                places = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cuts = np.flatnonzero(np.append(True, places[1:] != places[:-1])[:len(keys)])
                for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True):
                    to.append(int(places[a]))
                    data.append(pack(np.concatenate((np.diff(keys[a:b], prepend=np.uint64(0)), n[a:b].astype(np.uint64)))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int64()), pa.array(np.full(len(to), number)), pa.array(data, pa.binary())], names=["bucket", "slice", "data"])
                number += 1

    return send


def add_up(bucket: pa.Table) -> pa.Table:
    """Each slice's runs in this bucket replaced by their counts in all slices."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket
    sent = [np.split(unpack(data.as_py()), 2) for data in bucket["data"]]
    _, at = np.unique(np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps, _ in sent]), return_inverse=True)
    everywhere = np.bincount(at, weights=np.concatenate([n for _, n in sent])).astype(np.uint64)[at]
    back = np.split(everywhere, np.cumsum([len(n) for _, n in sent])[:-1])
    return bucket.set_column(2, "data", pa.array([pack(n) for n in back], pa.binary()))


def score_slice(order: int, total: int):
    """Words and log score of each row of a slice, from its text and the counts of its runs."""

    def score(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("bucket")
        rows = pa.ipc.open_stream(parts["data"][0].as_py()).read_all().combine_chunks().to_batches()[0]
        texts, = text_slices(rows.column("text"), lower=True, size=SLICE)
        keys, starts, row = runs(texts, order)
        log_scores = np.zeros(len(row))
        if len(row):
            everywhere = np.concatenate([unpack(data.as_py()) for data in parts["data"][1:]]).astype(np.int64)
            by_key = np.argsort(keys, kind="stable")
            keys, own_row = keys[by_key], np.concatenate([row[at] for at in starts])[by_key]
            other = np.append(True, keys[1:] != keys[:-1])
            counts, elsewhere = np.empty(len(keys), dtype=np.int64), np.empty(len(keys), dtype=np.int64)
            counts[by_key] = everywhere[np.cumsum(other) - 1]
            first = np.flatnonzero(other | np.append(True, own_row[1:] != own_row[:-1]))
            own = np.diff(np.append(first, len(keys)))
            elsewhere[by_key] = counts[by_key] - np.repeat(own, own)
            bounds = np.cumsum([len(at) for at in starts])[:-1]
            counts, elsewhere = np.split(counts, bounds), np.split(elsewhere, bounds)
            log_scores = np.log(counts[0] / total)
            beginning = counts[0]
            for size in range(2, order + 1):
                at, seen = starts[size - 1], elsewhere[size - 1]
                last = at + size - 1
                log_scores[last] = np.where(seen > 0, np.log(np.maximum(seen, 1) / beginning[at]), np.log(BACKOFF) + log_scores[last])
                beginning = np.zeros(len(row), dtype=np.int64)
                beginning[at] = counts[size - 1]
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": np.bincount(row, minlength=len(texts)),
                         "log_score": np.bincount(row, weights=log_scores, minlength=len(texts)).astype(np.float64)})

    return score


def language_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """``doc_id, n_words, log_score, perplexity`` for each doc_id of ``docs`` (``doc_id``,
    ``text``; other columns are ignored), by runs of up to ``order`` words.

    Words are runs outside ASCII white space, A-Z lower-cased; the first one is scored by
    its share alone. ``perplexity`` is the inverse of the words' geometric mean score. Both
    scores are null where there are no words, as in null texts. Rows that repeat an id are
    parts of one document, though each has a first word and its own runs; rows
    without an id can't be reported and are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.mapInArrow(count_words, "n long").agg(F.sum("n")).first()[0] or 0
    sent = texts.mapInArrow(send_runs(order, total * order // BUCKET_RUNS + 1), PACKED)
    counted = sent.groupBy("bucket").applyInArrow(add_up, PACKED)
    return (counted.groupBy("slice").applyInArrow(score_slice(order, total), "doc_id long, n_words long, log_score double")
            .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
            .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("log_score")).alias("log_score"),
                    F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity")))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, by the word pairs of all others."""
    return language_scores(spark.read.parquet(f"{folder}/documents.parquet"))
