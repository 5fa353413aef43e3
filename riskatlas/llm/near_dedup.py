"""Near-duplicate documents: MinHash bands find candidates, odd sketches weigh
them, full shingle sets confirm them.

Each document gets 128 MinHash samples of its word shingles. They serve twice: in
32 bands of four samples, which two documents of similarity 0.8 fail to share
once in twenty million times, and folded into an odd sketch, a 256-bit map that
holds for each position whether an odd number of samples fell on it. The bits in
which two sketches differ tell how many samples differ, so a few machine words
settle nearly all candidates before any text is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.components import components
from riskatlas.llm.storage import stored
from riskatlas.llm.words import constants, mix, shingle_sets, text_slices

BANDS, BAND_SAMPLES, SKETCH_BITS = 32, 4, 256
SAMPLES = BANDS * BAND_SAMPLES
#: Parts into which a leader's followers are dealt where they are compared with one another.
SHARES = 16
SKETCH = [f"sketch_{k}" for k in range(SKETCH_BITS // 64)]
SIGNATURE = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, " + ", ".join(f"{c} long" for c in SKETCH)


def min_hashes(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values of each set; ``starts`` says where each begins."""
    values = (sets >> np.uint64(32)).astype(np.uint32)
    flips = constants(SAMPLES, 21).astype(np.uint32)
    factors = constants(SAMPLES, 22).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(starts), SAMPLES), dtype=np.uint32)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((values ^ flips[k]) * factors[k], starts)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; equal keys of different bands don't occur."""
    parts = samples.reshape(len(samples), BANDS, BAND_SAMPLES).astype(np.uint64)
    keys = np.broadcast_to(constants(BANDS, 23), parts.shape[:2])
    for k in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of each document's samples, as 64-bit words."""
    at = mix(samples + constants(SAMPLES, 24)) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    at = at.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def most_differing_bits(similarity: float) -> int:
    """Sketches of two documents that reach ``similarity`` differ in more bits
    than this less than once in a million times: five standard deviations
    of the number of differing samples are allowed for."""
    differ = SAMPLES * (1 - similarity) + 5 * math.sqrt(SAMPLES * similarity * (1 - similarity))
    expected = SKETCH_BITS / 2 * (1 - math.exp(-4 * differ / SKETCH_BITS))
    return math.ceil(expected + 2 * math.sqrt(expected * (1 - expected / SKETCH_BITS)))


def signatures(words: int):
    """Shingle count, set hash, band keys and odd sketch of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), lower=True):
                sets, bounds = shingle_sets(texts, words)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                sums, xors = np.zeros((2, len(sizes)), dtype=np.uint64)
                keys, sketches = np.empty((0, BANDS), np.uint64), np.zeros((len(sizes), len(SKETCH)), np.int64)
                if len(full):
                    starts = bounds[:-1][full]
                    sums[full], xors[full] = np.add.reduceat(mix(sets), starts), np.bitwise_xor.reduceat(sets, starts)
                    samples = min_hashes(sets, starts)
                    keys, sketches[full] = band_keys(samples), odd_sketches(samples)
                offsets = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(sizes), pa.array(sums.view(np.int64)),
                     pa.array(xors.view(np.int64)), pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64)),
                     *[pa.array(np.ascontiguousarray(s)) for s in sketches.T]],
                    names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", *SKETCH])

    return sign


def confirm(words: int, percent: int):
    """Keep the pairs whose full shingle sets share ``percent`` of their union."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in text_slices(column, lower=True):
            every, bounds = shingle_sets(texts, words)
            for k in range(len(texts)):
                yield every[bounds[k]:bounds[k + 1]]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))

    return check


def full_sets(words: int):
    """The shingle set of each document as an array."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), lower=True):
                sets, bounds = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), pa.ListArray.from_arrays(
                    bounds.astype(np.int32), sets.view(np.int64))], names=["doc_id", "shingles"])

    return build


def differing_bits(one: str, other: str) -> Column:
    """Population count of the two sketches' XOR."""
    return sum((F.bit_count(F.col(f"{one}.{c}").bitwiseXOR(F.col(f"{other}.{c}"))) for c in SKETCH[1:]),
               F.bit_count(F.col(f"{one}.{SKETCH[0]}").bitwiseXOR(F.col(f"{other}.{SKETCH[0]}"))))


def confirmed_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are near-duplicates by their texts."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(confirm(words, percent), "a long, b long")


def links_across(followers: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame,
                 words: int, percent: int, alike: Column) -> DataFrame:
    """Links between followers of one leader that are in different ``groups``.

    All followers outside the leader's largest group meet those of other groups. The
    followers are dealt out in ``SHARES`` parts, so a large group isn't one task's work.
    """
    placed = (followers.join(groups, F.col("doc_id") == F.col("id"), "left")
              .select("leader", "doc_id", F.coalesce("component_id", "doc_id").alias("component")))
    sizes = placed.groupBy("leader", "component").agg(F.count("*").alias("n"))
    split = (sizes.groupBy("leader").agg(F.count("*").alias("groups"), F.max(F.struct("n", "component")).alias("largest"))
             .where("groups > 1").select("leader", F.col("largest.component").alias("main")))
    placed = stored(placed.join(split, "leader"))
    wanted = placed.select("doc_id").distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(full_sets(words), "doc_id long, shingles array<long>")
                  .dropDuplicates(["doc_id"]).join(sketches, "doc_id"))
    every = placed.join(sets, "doc_id")
    one = every.select("leader", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).alias("share"), F.col("doc_id").alias("a"), "main",
                       F.col("component").alias("group_a"), F.col("sketch").alias("one"), F.col("shingles").alias("set_a"))
    other = (every.where("component != main").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
             .select("leader", "share", F.col("doc_id").alias("b"), F.col("component").alias("group_b"),
                     F.col("sketch").alias("other"), F.col("shingles").alias("set_b")))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    linked = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return (one.join(other, (one.leader == other.leader) & (one.share == other.share) & (F.col("group_a") != F.col("group_b"))
                     & ((F.col("group_a") == F.col("main")) | (F.col("a") < F.col("b"))) & alike & linked)
            .select("a", "b").distinct())


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``words``-word shingles (A-Z
    lower-cased, split at ASCII white space) share at least ``percent`` of their
    union. ``component_id`` is the smallest doc_id that links lead to. Texts that
    are null, empty or blank have no shingles and no links. A row without doc_id is
    linked with nothing, is kept, and has a null component. Rows that repeat a
    doc_id count as one document.

    Documents of equal sets form one class, and only its first document goes on.
    In each band, documents are compared with one leader, not with one another: the one that
    shares most bands with others, which among edited copies is the one closest to the
    original. That joins nearly every group of copies. What a leader's followers
    still have in other groups is then compared across the groups, in place and by full
    sets, so no link is lost and only links come out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(signatures(words), SIGNATURE))
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id")))
    first = (signed.join(classes, (signed.doc_id == classes.class_id) & (signed.set_sum == classes.set_sum), "left_semi")
             .dropDuplicates(["doc_id"]))
    members = first.select("doc_id", F.explode("bands").alias("band"))
    members = stored(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    ranked = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("shared")), "doc_id")
    leaders = ranked.groupBy("band").agg(F.max(F.struct("shared", F.negative("doc_id").alias("id"))).alias("top")).select("band", F.negative("top.id").alias("leader"))
    followers = stored(members.join(leaders, "band").select("leader", "doc_id").distinct())

    sketches = signed.select("doc_id", F.struct(*SKETCH).alias("sketch")).dropDuplicates(["doc_id"])
    alike = differing_bits("one", "other") <= most_differing_bits(percent / 100)
    close = (followers.where("leader != doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
             .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("one")), "a")
             .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("other")), "b").where(alike).select("a", "b"))
    links = stored(confirmed_links(close, texts, words, percent))
    groups = components(links)
    more = stored(links_across(followers, groups, sketches, texts, words, percent, alike))
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    members = (classes.join(groups, F.col("class_id") == F.col("id"), "left")
               .select(*same_set, F.coalesce("component_id", "class_id").alias("component_id")))
    return (signed.join(members, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document of each group of near-duplicates only."""
    dropped = near_copies(docs, words, percent).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return (docs.select(F.struct("*").alias("row"))
            .join(dropped, F.col("row.doc_id") == F.col("dropped_id"), "left_anti").select("row.*"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by two-word shingles."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), words=2, percent=80)
