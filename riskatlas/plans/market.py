"""Price jobs that compare like with like: homes in and out of flood zones, and
homes sold in both growth periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions.text import normalise_code, postcode_district
from riskatlas.operators.growth import BASELINE_YEARS, RECENT_YEARS
from riskatlas.plans.layers import Layers


def flood_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much less or more homes in flood zone 3 sell for than homes outside
    flood zones, in percent of the latter, per year.

    Sales are compared within groups of one district, property type and year that
    hold both kinds; each group's gap between median prices weighs as many sales as
    it has in flood zone 3. Equal sales of a postcode are counted before the join.
    """
    layers = Layers(spark, folder)
    sales = layers.sales.groupBy("postcode", "property_type", "year", "price").agg(F.count("*").alias("n"))
    zones = layers.flood_risk.where(F.col("flood_zone").isin("FZ3", "none")).select(
        "postcode", (F.col("flood_zone") == "FZ3").alias("flooded"))
    rows = sales.join(zones, "postcode").withColumn("district", postcode_district("postcode")).dropna(
        subset=["district", "property_type", "year"])

    def median(kind) -> F.Column:
        return F.percentile(F.when(kind, F.col("price").cast("double")), 0.5, F.col("n"))

    groups = rows.groupBy("district", "property_type", "year").agg(
        median(F.col("flooded")).alias("wet"), median(~F.col("flooded")).alias("dry"),
        F.sum(F.when(F.col("flooded"), F.col("n"))).alias("flooded_sales")).where("wet is not null and dry > 0")
    gap = (F.col("wet") - F.col("dry")) / F.col("dry") * 100.0
    return groups.groupBy("year").agg(
        F.count("*").alias("groups"), F.sum("flooded_sales").alias("total"),
        F.sum(gap * F.col("flooded_sales")).alias("weighted"),
    ).select("year", "groups", F.col("total").alias("flooded_sales"), (F.col("weighted") / F.col("total")).alias("gap_pct"))


def matched_home_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Median price growth per district over homes sold in both growth periods,
    beside the growth of the district's medians, which also moves with the mix of homes sold.

    A home is a postcode with its house and flat names, whatever their letter case.
    """
    layers = Layers(spark, folder)
    first, second = F.col("year").between(*BASELINE_YEARS), F.col("year").between(*RECENT_YEARS)
    price = F.col("price").cast("double")
    homes = layers.sales.where(first | second).groupBy(
        "postcode", normalise_code("paon").alias("house"), normalise_code(F.coalesce("saon", F.lit(""))).alias("flat"),
    ).agg(F.median(F.when(first, price)).alias("before"), F.median(F.when(second, price)).alias("after"))
    growth = (F.col("after") - F.col("before")) / F.col("before") * 100.0
    matched = (homes.where("before > 0 and after is not null").withColumn("district", postcode_district("postcode"))
               .where("district is not null").groupBy("district")
               .agg(F.count("*").alias("homes"), F.median(growth).alias("matched_growth_pct")))
    return matched.join(layers.district_growth.select("district", F.col("price_growth_pct").alias("district_growth_pct")),
                        "district", "left")
