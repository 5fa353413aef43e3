"""Mix sources of documents to target weights, without sorting the documents.

Every document has a fixed pseudo-random spot, a 42-bit number. A source takes the
documents whose spot lies below a cut. To find the cut, word counts are summed by
source and by the first 14 bits of the spot; the bucket in which the running
sum passes the budget is the only one that is split further, by the next 14 bits,
and then once more. A smaller budget has a lower cut, so its documents are
among those of a larger one, and a second run takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskatlas.llm.storage import stored

BITS, LEVELS = 14, 3
#: Sources in order of their names get these weights in turn.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Runs of characters outside ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def spot(doc_id: Column, text: Column) -> Column:
    """The document's fixed place between 0 and 2**42, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    ``share`` of all words are dealt out by weight. No source gives more than
    ``most`` times its own words; what it can't give goes to the others by
    weight. So each source gives its weight times one common level or its own
    most, whichever is less, and the level follows from running sums over the
    sources in the order in which they reach their most. One row per source goes
    through these windows.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1))
            .withColumn("most", most * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source of ``sizes`` (``source, size, spot``): ``source, source_size,
    target, whole, cut, with_cut``. Each document is taken ``whole`` times, and once more
    if its spot lies below ``cut``, or on it where ``with_cut`` says so."""
    plan = (source_targets(sizes, weights, share, most)
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
            .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
            .withColumn("cut", F.lit(0).cast("long")))
    plan = stored(plan)
    # "cut" holds the spot's bits found so far, "budget" what is left for the bucket they name.
    for level in range(LEVELS):
        rest = BITS * (LEVELS - level)
        found = plan.select(F.col("source").alias("of"), F.col("cut").alias("prefix"), "budget")
        inside = sizes if level == 0 else sizes.where("size > 0")
        buckets = (inside.join(found, inside.source.eqNullSafe(F.col("of")) & (F.shiftright("spot", rest) == F.col("prefix")))
                   .groupBy("of", F.shiftright("spot", rest - BITS).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.first("budget").alias("budget")))
        running = Window.partitionBy("of").orderBy("bucket")
        edge = (buckets.withColumn("upto", F.sum("words").over(running))
                .where(F.col("upto") >= F.col("budget"))
                .groupBy("of").agg(F.min(F.struct("bucket", "upto", "words")).alias("edge")))
        plan = stored(plan.join(edge, plan.source.eqNullSafe(edge.of), "left").select(
            "source", "source_size", "target", "whole",
            F.coalesce("edge.bucket", F.shiftleft(F.col("cut") + 1, BITS) - 1).alias("cut"),
            (F.col("budget") - F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.lit(0))).alias("budget"),
            F.coalesce("edge.words", F.lit(0)).alias("words")))
    return plan.select("source", "source_size", "target", "whole", "cut", (F.col("budget") > F.col("words") / 2).alias("with_cut"))


def copies() -> Column:
    """How often the plan takes a document."""
    below = (F.col("spot") < F.col("cut")) | ((F.col("spot") == F.col("cut")) & F.col("with_cut"))
    return (F.col("whole") + below.cast("int")).cast("int")


def measured(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), spot(F.col("doc_id"), F.col("text")).alias("spot"))


def mixed_words(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text, source``; other columns are
    ignored): ``doc_id, size, source_size, target, taken``.

    Null texts have no words. A null source is a source of its own, after all
    others. Documents are taken whole, so a source misses its target by half
    a document at most, unless rows repeat both id and text: those share a spot and
    are taken together. Sources without words have the target 0.
    """
    sizes = stored(measured(docs))
    plan = mixing_plan(sizes, weights, share, most).withColumnRenamed("source", "of")
    return (sizes.join(plan, sizes.source.eqNullSafe(plan.of))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    plan = mixing_plan(stored(measured(docs)), weights, share, most).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), spot(F.col("doc_id"), F.col("text")).alias("spot"))
    return (rows.join(plan, F.col("from").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies()))).select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the mix of all sources."""
    return mixed_words(spark.read.parquet(f"{folder}/documents.parquet"))
