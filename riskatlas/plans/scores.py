"""Scoring jobs and the reports built on the scored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskatlas.functions.bands import score_band
from riskatlas.functions.numbers import exact_mean_half_even, round_decimal_half_up, round_half_even
from riskatlas.functions.text import postcode_district
from riskatlas.operators import scoring
from riskatlas.operators.profiling import shares, two_sided, yearly_median
from riskatlas.plans.layers import Layers
from riskatlas.sources.sinks import write_parquet

SCORE_EXTREMES = 15
MAP_RANKINGS = 10
NULL_COMPONENT_PCT = 50  # the map panel shows a missing component as 50 %


def merged_layers(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).merged


def growth_clip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.clip_bounds(Layers(spark, folder).merged).select("p5", "p95", "min_rate", "max_rate")


def postcode_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).postcode_scores


def area_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).area_scores


def score_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares(Layers(spark, folder).area_scores, "score_band", "areas")


def score_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return two_sided(Layers(spark, folder).area_scores, "climate_score", "area_code", SCORE_EXTREMES, "best",
                     "worst", ["area_code", "area_name", "climate_score", "score_band"])


def rank_areas(spark: SparkSession, folder: str) -> DataFrame:
    return two_sided(Layers(spark, folder).area_scores, "climate_score", "area_code", MAP_RANKINGS, "top",
                     "bottom", ["area_code", "area_name", "climate_score"])


def factor_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The map panel figures of every area: score (1 place, half up), band and
    components as whole percentages (50 when missing)."""
    a = Layers(spark, folder).area_scores

    def pct(c: str):
        return F.coalesce(F.rint(F.col(c) * 100).cast("int"), F.lit(NULL_COMPONENT_PCT))

    return a.select(
        "area_code", round_decimal_half_up("climate_score", 1).alias("score"),
        score_band(F.col("climate_score")).alias("score_band"),
        pct("flood_score").alias("flood_pct"), pct("erosion_score").alias("erosion_pct"),
        pct("migration_score").alias("migration_pct"), pct("price_score").alias("price_pct"),
    )


def area_flood_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Mean flood score of each area's postcodes (exact, 2 places), ranked."""
    layers = Layers(spark, folder)
    joined = layers.flood_risk.join(layers.assignment.select("postcode", "area_code"), "postcode").where(
        F.col("area_code").isNotNull())
    halves = F.when(F.col("flood_zone") == "FZ3", 0).when(F.col("flood_zone") == "FZ2", 1).otherwise(2)
    per_area = joined.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("postcodes"), F.sum(halves).cast("bigint").alias("__halves"))
    per_area = per_area.select(
        "area_code", "postcodes",
        exact_mean_half_even(F.col("__halves"), F.col("postcodes") * 2, 2).alias("mean_flood_score"))
    # One row per area: a small dimension, so a single ordered window is cheap.
    order = Window.orderBy(F.col("mean_flood_score").desc(), F.col("area_code").asc())
    return per_area.withColumn("rank", F.row_number().over(order).cast("int"))


def postcode_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return (layers.assignment.select("postcode", "area_code")
            .join(layers.flood_risk.select("postcode", "flood_zone"), "postcode", "left")
            .join(layers.erosion_risk.select("postcode", "erosion_risk"), "postcode", "left")
            .join(layers.heat_risk.select("postcode", "heat_days_per_year", "heat_risk"), "postcode", "left")
            .join(layers.migration.select("postcode", "net_migration_rate", "migration_trend"), "postcode", "left")
            .join(layers.merged.select("postcode", "price_growth_pct"), "postcode", "left")
            .join(layers.postcode_scores.select("postcode", "climate_score"), "postcode", "left"))


def district_growth_flood_exposure(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    spine = layers.flood_risk.withColumn("district", postcode_district("postcode"))
    joined = spine.join(layers.district_growth.select("district", "price_growth_pct"), "district")
    n = F.count(F.lit(1))
    return joined.groupBy("district", "price_growth_pct").agg(
        n.alias("postcodes"),
        (F.sum(F.when(F.col("flood_zone") == "FZ3", 1).otherwise(0)) * 100.0 / n).alias("fz3_pct"),
        (F.sum(F.when(F.col("flood_zone") == "FZ2", 1).otherwise(0)) * 100.0 / n).alias("fz2_pct"),
    )


def counted_sales(layers: Layers) -> DataFrame:
    """Equal prices of a postcode and year as one row with their number ``n``, so that a
    postcode with very many sales is small before it is joined."""
    return layers.sales.groupBy("postcode", "year", "price").agg(F.count("*").alias("n"))


def area_yearly_prices(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    placed = layers.assignment.where(F.col("area_code").isNotNull()).select("postcode", "area_code")
    return yearly_median(counted_sales(layers).join(placed, "postcode"), ["area_code", "year"], "price", "sales", "median_price", "n")


def area_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """How much an area's yearly median prices spread around their mean, in
    percent: a price risk beside growth. Null for a single year."""
    price = F.col("median_price")
    return area_yearly_prices(spark, folder).groupBy("area_code").agg(
        F.count(F.lit(1)).alias("years"), F.min(price).alias("min_median"), F.max(price).alias("max_median"),
        F.avg(price).alias("mean_median"), (F.try_divide(F.stddev_samp(price), F.avg(price)) * 100.0).alias("volatility_pct"))


def flood_zone_yearly_prices(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    sales = counted_sales(layers).join(layers.flood_risk.select("postcode", "flood_zone"), "postcode")
    return yearly_median(sales, ["flood_zone", "year"], "price", "sales", "median_price", "n")


def erosion_exposed_sales(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    exposed = layers.erosion_risk.where(F.col("erosion_risk") != "none").select("postcode", "erosion_risk")
    sales = layers.sales.groupBy("postcode").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    return sales.join(exposed, "postcode").groupBy("erosion_risk").agg(
        F.sum("n").alias("sales"), F.sum("total").cast("bigint").alias("total_price"),
        F.count_distinct("postcode").alias("postcodes"))


def area_hazard_counts(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    joined = (layers.assignment.where(F.col("area_code").isNotNull()).select("postcode", "area_code")
              .join(layers.flood_risk.select("postcode", "flood_zone"), "postcode")
              .join(layers.erosion_risk.select("postcode", "erosion_risk"), "postcode"))
    return joined.groupBy("area_code", "flood_zone", "erosion_risk").agg(F.count(F.lit(1)).alias("postcodes"))


def spine_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Join sanity figures in one row, each a scalar over the named layer."""
    layers = Layers(spark, folder)
    spine_n = layers.spine.agg(F.count(F.lit(1))).scalar()
    unlocated = layers.sold_postcodes.join(layers.spine.select("postcode"), "postcode", "left_anti").agg(
        F.count(F.lit(1))).scalar()
    unassigned = layers.assignment.agg(F.sum(F.when(F.col("area_code").isNull(), 1).otherwise(0))).scalar()
    without_flows = layers.areas.select("area_code").join(
        layers.flow_totals.select(F.col("la_code").alias("area_code")), "area_code", "left_anti").agg(
        F.count(F.lit(1))).scalar()
    max_dist = layers.nearest_cell.agg(F.max("distance_m")).scalar()
    return spark.range(1).select(
        spine_n.alias("spine_postcodes"), unlocated.alias("unlocated_sold_postcodes"),
        F.coalesce(unassigned, F.lit(0)).cast("bigint").alias("unassigned_postcodes"),
        without_flows.alias("areas_without_flows"), max_dist.alias("max_cell_distance_m"))


def rank_by(score: str | F.Column) -> F.Column:
    """Rank of an area, best first, ties by code. Areas are few, so one window holds them."""
    return F.row_number().over(Window.orderBy(F.desc(score) if isinstance(score, str) else score.desc(), F.asc("area_code"))).cast("int")


def area_heat_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Area scores and ranks with the neutral heat term, and with the heat days of
    the gridded projection in its place; the hottest postcodes score 0."""
    layers = Layers(spark, folder)
    heat = layers.gridded_heat.select("postcode", F.col("heat_days_per_year").alias("days"))
    bounds = heat.agg(F.min("days").alias("lo"), F.max("days").alias("hi")).select(F.struct("*")).scalar()
    heat = heat.withColumn("range", bounds).select("postcode", F.coalesce(
        1.0 - scoring.min_max_scale(F.col("days"), F.col("range.lo"), F.col("range.hi")), F.lit(scoring.NEUTRAL_HEAT)).alias("heat"))
    hot = scoring.postcode_scores(layers.merged.join(heat, "postcode"), heat_score=F.col("heat"))
    areas = scoring.area_scores(layers.areas.select("area_code", "area_name"), hot, layers.assignment)
    means = hot.join(layers.assignment, "postcode").groupBy("area_code").agg(F.avg("heat_score").alias("heat_score"))
    return (layers.area_scores.where("climate_score is not null").select("area_code", F.col("climate_score").alias("published_score"))
            .join(means, "area_code").join(areas.select("area_code", F.col("climate_score").alias("new_score")), "area_code")
            .withColumns({"published_rank": rank_by("published_score"), "new_rank": rank_by("new_score")}))


def area_rank_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How far an area's rank moves when one scoring factor is left out, and which
    factor moves it most. Published component scores are blended as exact decimals."""
    factors = [f for f in scoring.WEIGHTS if f != "heat"]
    parts = {f: F.col(f"{f}_score").cast("decimal(9,2)") * int(round(100 * scoring.WEIGHTS[f])) for f in factors}
    total = sum(parts.values())
    ranked = Layers(spark, folder).area_scores.where("climate_score is not null").select(
        "area_code", rank_by(total).alias("base_rank"), *[rank_by(total - parts[f]).alias(f) for f in factors])
    moves = F.array(*[F.struct(F.abs(F.col(f) - F.col("base_rank")).alias("by"), F.lit(-k).alias("order"), F.lit(f).alias("factor"))
                      for k, f in enumerate(factors)])
    return ranked.select("area_code", "base_rank", F.least(*factors).alias("best_rank"), F.greatest(*factors).alias("worst_rank"),
                         F.array_max(moves)["factor"].alias("main_factor"))


def postcode_score_changes(spark: SparkSession, folder: str, out: str, last_file: str = "pp-2023-12.csv") -> DataFrame:
    """Postcodes whose score band moved since the sales file ``last_file``: scores by the
    files up to it against scores by all files. Every postcode of the earlier run is in the later one too, at the same place, so
    its hazards and migration are found once. The postcode scores of both are kept under ``out``, as ``earlier`` and ``later``."""
    later, earlier = Layers(spark, folder), Layers(spark, folder, last_file=last_file)
    for layer in ("flood_risk", "erosion_risk", "migration"):
        setattr(earlier, layer, getattr(later, layer).join(earlier.sold_postcodes, "postcode", "left_semi"))
    runs = [spark.read.parquet(write_parquet(layers.postcode_scores, f"{out}/{name}")).select("postcode", F.col("climate_score").alias(f"{name}_score"),
                                          score_band(F.col("climate_score")).alias(f"{name}_band"))
            for name, layers in (("earlier", earlier), ("later", later))]
    return runs[0].join(runs[1], "postcode").where("earlier_band != later_band").select(
        "postcode", "earlier_score", "later_score", "earlier_band", "later_band",
        round_half_even(F.col("later_score") - F.col("earlier_score"), 1).alias("change"))
