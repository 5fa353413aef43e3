"""Origin-destination migration flows reduced to weighted degrees per area.

Each flow row is turned into two rows, (origin, out = moves) and
(destination, in = moves), and one ``groupBy`` sums both sides. The sums are
partial (map-side) aggregates, so an area that sends or receives a large
share of all rows does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.bands import migration_band
from riskatlas.functions.numbers import round_half_even


def flow_totals(flows: DataFrame, origin: str = "outla", destination: str = "inla", weight: str = "moves") -> DataFrame:
    """Per non-null code: outflow, inflow, net and rate (% of gross flow, 2 places).

    Codes are compared as exact text. Null weights are skipped; a code with no
    weighted rows gets 0. Self flows count on both sides. The rate is null when
    the gross flow is 0.
    """
    w = F.col(weight).cast("double")
    sides = flows.select(F.inline(F.array(
        F.struct(F.col(origin).alias("la_code"), w.alias("out_w"), F.lit(None).cast("double").alias("in_w")),
        F.struct(F.col(destination).alias("la_code"), F.lit(None).cast("double").alias("out_w"), w.alias("in_w")),
    )))
    totals = sides.where(F.col("la_code").isNotNull()).groupBy("la_code").agg(
        F.coalesce(F.sum("out_w"), F.lit(0.0)).alias("outflow"),
        F.coalesce(F.sum("in_w"), F.lit(0.0)).alias("inflow"),
    )
    gross = F.col("inflow") + F.col("outflow")
    return totals.withColumns({"net": F.col("inflow") - F.col("outflow")}).withColumn(
        "rate", F.when(gross != 0, round_half_even(F.col("net") / gross * 100.0, 2)))


def net_migration_by_area(areas: DataFrame, totals: DataFrame, area_code: str = "area_code") -> DataFrame:
    """Every area with its net flow, rate and trend band; areas without flows get 0.

    The area table is a small dimension, so the flow totals are joined to it
    by code (adaptive execution broadcasts whichever side is measured small).
    """
    joined = areas.select(F.col(area_code).alias("area_code")).join(
        totals.select(F.col("la_code").alias("area_code"), "net", "rate"), "area_code", "left")
    return joined.select(
        "area_code",
        F.coalesce(F.col("net"), F.lit(0.0)).alias("net_migration"),
        F.coalesce(F.col("rate"), F.lit(0.0)).alias("net_migration_rate"),
    ).withColumn("migration_trend", migration_band(F.col("net_migration_rate")))
