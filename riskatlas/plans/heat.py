"""Heat-exposure jobs: cube profile, daily means, hot days, grid placement and
the nearest-cell join to postcodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators import climate
from riskatlas.operators.profiling import shares
from riskatlas.plans.layers import Layers
from riskatlas.sources.sinks import write_parquet

# What cube_profile returns, as DuckDB SQL over the raw table.
CUBE_PROFILE_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT cell_id) AS cells, COUNT(DISTINCT ensemble_member) AS members,
       COUNT(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                           THEN year * 10000 + month * 100 + day END) AS days,
       CAST(MIN(year * 10000 + month * 100 + day) AS INTEGER) AS first_day,
       CAST(MAX(year * 10000 + month * 100 + day) AS INTEGER) AS last_day
FROM heat_cube
"""

# What ensemble_daily_means returns: the window's rows, one Kelvin decision
# for the whole window, then the mean over members per cell and day.
ENSEMBLE_DAILY_MEANS_SQL = """
WITH win AS (
    SELECT * FROM heat_cube WHERE year * 10000 + month * 100 + day BETWEEN 20400101 AND 20601130
), kelvin AS (
    SELECT COALESCE(BOOL_OR(units LIKE '%K%'), FALSE) OR COALESCE(AVG(CAST(tas AS DOUBLE)) > 200, FALSE) AS k FROM win
)
SELECT cell_id, year, month, day, CAST(COUNT(tas) AS INTEGER) AS members,
       AVG(CASE WHEN (SELECT k FROM kelvin) THEN CAST(tas AS DOUBLE) - 273.15 ELSE CAST(tas AS DOUBLE) END) AS mean_c
FROM win GROUP BY cell_id, year, month, day
"""


def cube_profile(spark: SparkSession, folder: str) -> DataFrame:
    return climate.cube_profile(Layers(spark, folder).heat_cube)


def ensemble_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).daily_means


def heat_days_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).cell_heat


def heat_days_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The heat trend: hot days per climate cell and decade."""
    return climate.heat_days_by_decade(Layers(spark, folder).heat_cube)


def locate_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).grid_cells


def nearest_cell(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).nearest_cell


def heat_risk_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).heat_risk


def heat_risk_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares(Layers(spark, folder).heat_risk, "heat_risk", "postcodes")


def hot_postcodes_by_area(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    joined = layers.heat_risk.join(layers.assignment.select("postcode", "area_code"), "postcode").where(
        F.col("area_code").isNotNull())
    return joined.groupBy("area_code", "heat_risk").agg(
        F.count(F.lit(1)).alias("postcodes"), F.avg("heat_days_per_year").alias("mean_heat_days"))


def gridded_heat_by_postcode(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Heat days and band of every spine postcode from the gridded projection. The heat days of every
    grid cell are written to ``out``."""
    layers = Layers(spark, folder)
    layers.grid_heat = spark.read.parquet(write_parquet(layers.grid_heat, out))
    return layers.gridded_heat


def heat_days_of_cubes(cubes: dict[str, DataFrame]) -> DataFrame:
    """Heat days of every cell of delivered cubes, and the variable that was taken for the temperature."""
    found = [climate.heat_days_by_cell(climate.ensemble_daily_means(climate.cube_from_columns(cube))).select(
        F.lit(name).alias("cube"), "cell_id", F.lit(climate.temperature_variable(cube.columns)).alias("variable"),
        "hot_days", "heat_days_per_year", "heat_risk") for name, cube in cubes.items()]
    return reduce(DataFrame.unionByName, found)
