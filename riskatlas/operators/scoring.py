"""Postcode and area scores.

Global statistics (growth percentiles, rate and growth ranges) are one-row
aggregates used as scalar subqueries: Spark computes them once per query and
ships the values to every task, so scoring is a single projection over the
postcode table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.bands import EROSION_PENALTIES, FLOOD_PENALTIES, map_label, score_band
from riskatlas.functions.numbers import exact_mean_half_even, round_half_even

# Weights of the five factors, in the order they are added.
WEIGHTS = {"flood": 0.25, "erosion": 0.20, "migration": 0.20, "price": 0.20, "heat": 0.15}
NEUTRAL_HEAT = 0.5
CLIP_QUANTILES = (0.05, 0.95)


def check_weights(weights: Mapping[str, float]) -> None:
    total = sum(weights.values())
    if abs(total - 1.0) > 1e-9:
        raise ValueError(f"score weights must sum to 1, got {total!r}")


def merged_layers(flood: DataFrame, erosion: DataFrame, migration: DataFrame, growth: DataFrame) -> DataFrame:
    """One row per spine postcode (the flood layer) with every scoring input.

    Penalties come from exact label maps; a missing erosion band, migration
    rate or price growth becomes 0.
    """
    m = (flood.select("postcode", "flood_zone")
         .join(erosion.select("postcode", "erosion_risk"), "postcode", "left")
         .join(migration.select("postcode", "net_migration_rate"), "postcode", "left")
         .join(growth.select("postcode", F.col("price_growth_pct").alias("__g")), "postcode", "left"))
    return m.select(
        "postcode", "flood_zone",
        map_label(F.col("flood_zone"), FLOOD_PENALTIES, 0.0).cast("double").alias("flood_penalty"),
        "erosion_risk",
        map_label(F.col("erosion_risk"), EROSION_PENALTIES, 0.0).cast("double").alias("erosion_penalty"),
        F.coalesce(F.col("net_migration_rate"), F.lit(0.0)).alias("net_migration_rate"),
        F.coalesce(F.col("__g"), F.lit(0.0)).alias("price_growth_pct"),
    )


def clip_bounds(merged: DataFrame) -> DataFrame:
    """The 5th and 95th growth percentiles, the migration-rate range and the
    range of the clipped growth (one row).

    Clipping is monotone, so the clipped range is the clipped raw range and all
    six figures come from one aggregate.
    """
    g = F.col("price_growth_pct")
    stats = merged.agg(
        F.percentile(g, CLIP_QUANTILES[0]).alias("p5"),
        F.percentile(g, CLIP_QUANTILES[1]).alias("p95"),
        F.min("net_migration_rate").alias("min_rate"),
        F.max("net_migration_rate").alias("max_rate"),
        F.min(g).alias("__lo"), F.max(g).alias("__hi"),
    )
    return stats.select(
        "p5", "p95", "min_rate", "max_rate",
        F.least(F.greatest(F.col("__lo"), F.col("p5")), F.col("p95")).alias("min_capped"),
        F.least(F.greatest(F.col("__hi"), F.col("p5")), F.col("p95")).alias("max_capped"),
    )


def min_max_scale(value: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0 when the range is empty."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def postcode_scores(merged: DataFrame, weights: Mapping[str, float] = WEIGHTS,
                    heat_score: Column | None = None) -> DataFrame:
    """Blend the five factors into a 0-100 score rounded half to even at 1 place.

    Flood and erosion scores are ``1 - penalty``; migration is min-max scaled;
    growth is clipped to its 5th-95th percentiles and then min-max scaled;
    heat is a neutral 0.5 unless a heat score column is given.
    """
    check_weights(weights)
    # One scalar subquery for every statistic: Spark evaluates it once and
    # reuses it wherever it is referenced.
    merged = merged.withColumn("__b", clip_bounds(merged).select(F.struct("*")).scalar())
    b = F.col("__b")
    p5, p95, lo_rate, hi_rate = b["p5"], b["p95"], b["min_rate"], b["max_rate"]
    g = F.col("price_growth_pct")
    capped = F.when(g.isNull(), g).otherwise(F.least(F.greatest(g, p5), p95))
    step = merged.withColumns({
        "flood_score": F.lit(1.0) - F.col("flood_penalty"),
        "erosion_score": F.lit(1.0) - F.col("erosion_penalty"),
        "migration_score": min_max_scale(F.col("net_migration_rate"), lo_rate, hi_rate),
        "price_growth_capped": capped,
        "heat_score": F.lit(NEUTRAL_HEAT) if heat_score is None else heat_score,
    })
    step = step.withColumn("price_score", min_max_scale(F.col("price_growth_capped"), b["min_capped"], b["max_capped"]))
    blend = (F.lit(weights["flood"]) * F.col("flood_score")
             + F.lit(weights["erosion"]) * F.col("erosion_score")
             + F.lit(weights["migration"]) * F.col("migration_score")
             + F.lit(weights["price"]) * F.col("price_score")
             + F.lit(weights["heat"]) * F.col("heat_score"))
    step = step.withColumn("climate_score", round_half_even(blend * 100.0, 1))
    return step.select(
        "postcode", "flood_penalty", "erosion_penalty", "net_migration_rate", "price_growth_pct",
        "flood_score", "erosion_score", "migration_score", "price_growth_capped", "price_score",
        "heat_score", "climate_score",
    )


def area_scores(areas: DataFrame, scores: DataFrame, assignment: DataFrame) -> DataFrame:
    """Mean scores per area (2 places), postcode count and band, for every area.

    The climate mean is computed exactly from the one-decimal scores summed
    as integer tenths; component means use decimal sums, so ties round the
    same way whatever the summation order. Areas without postcodes keep null
    scores, count and band.
    """
    scored = scores.join(assignment.where(F.col("area_code").isNotNull()).select("postcode", "area_code"), "postcode")
    tenths = F.rint(F.col("climate_score") * 10).cast("bigint")

    def dec_sum(c: str) -> Column:
        return F.sum(F.col(c).cast("DECIMAL(30,17)"))

    agg = scored.groupBy("area_code").agg(
        F.sum(tenths).alias("__tenths"),
        dec_sum("flood_score").alias("__f"), dec_sum("erosion_score").alias("__e"),
        dec_sum("migration_score").alias("__m"), dec_sum("price_score").alias("__p"),
        F.count(F.lit(1)).alias("postcode_count"),
    )
    n = F.col("postcode_count")
    agg = agg.select(
        "area_code",
        exact_mean_half_even(F.col("__tenths"), n * 10, 2).alias("climate_score"),
        exact_mean_half_even(F.col("__f"), n, 2).alias("flood_score"),
        exact_mean_half_even(F.col("__e"), n, 2).alias("erosion_score"),
        exact_mean_half_even(F.col("__m"), n, 2).alias("migration_score"),
        exact_mean_half_even(F.col("__p"), n, 2).alias("price_score"),
        "postcode_count",
    )
    out = areas.select("area_code", "area_name").join(agg, "area_code", "left")
    return out.withColumn("score_band", score_band(F.col("climate_score")))
