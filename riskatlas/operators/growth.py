"""Price growth per postcode district, and its imputation onto postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.numbers import round_half_even
from riskatlas.functions.text import postcode_district

BASELINE_YEARS = (2017, 2019)
RECENT_YEARS = (2022, 2024)


def district_price_growth(sales: DataFrame, baseline: tuple[int, int] = BASELINE_YEARS,
                          recent: tuple[int, int] = RECENT_YEARS) -> DataFrame:
    """Median price per district in the baseline and recent periods, and the
    percentage growth between them (2 places, half to even).

    Only districts with sales in both periods are kept; growth from a median of 0
    is null. The year filter sits ahead of the conditional medians; the exact
    median aggregate keeps only each district's distinct prices with their
    counts, and merges them partially before the shuffle.
    """
    in_base = F.col("year").between(*baseline)
    in_recent = F.col("year").between(*recent)
    rows = sales.where(in_base | in_recent).select(
        postcode_district("postcode").alias("district"), "year", F.col("price").cast("double").alias("price"))
    med = rows.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.median(F.when(in_base, F.col("price"))).alias("baseline_median"),
        F.median(F.when(in_recent, F.col("price"))).alias("recent_median"),
    ).where(F.col("baseline_median").isNotNull() & F.col("recent_median").isNotNull())
    growth = F.try_divide(F.col("recent_median") - F.col("baseline_median"), F.col("baseline_median")) * 100.0
    return med.withColumn("price_growth_pct", round_half_even(growth, 2))


def postcode_price_growth(sales: DataFrame, growth: DataFrame) -> DataFrame:
    """Every distinct sold postcode with its district's growth, or else the
    median growth over districts (each district once); ``imputed`` marks the
    fallback."""
    fallback = growth.agg(F.median("price_growth_pct")).scalar()
    postcodes = sales.where(F.col("postcode").isNotNull()).select("postcode").distinct().withColumn(
        "district", postcode_district("postcode"))
    joined = postcodes.join(growth.select("district", F.col("price_growth_pct").alias("__g")), "district", "left")
    return joined.select(
        "postcode",
        F.coalesce(F.col("__g"), fallback).alias("price_growth_pct"),
        F.col("__g").isNull().alias("imputed"),
    )


def growth_stats(growth: DataFrame) -> DataFrame:
    g = F.col("price_growth_pct")
    return growth.agg(
        F.count(F.lit(1)).alias("districts"),
        F.min(g).alias("min_growth"), F.max(g).alias("max_growth"),
        F.avg(g).alias("mean_growth"), F.median(g).alias("median_growth"),
    )
