"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every node of ``links`` (``a``, ``b``), where
    ``component_id`` is the smallest id that can be reached.

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger ones, then the smaller ones, so a long chain shrinks by about half. The
    minimum of a node is combined before the shuffle, and the join that hands
    it back can be split, so a node with many links makes no long task. The
    rounds end when the links no longer change; each is written out, so plans
    stay short.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        larger = stored(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        links = stored(smaller)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()))
