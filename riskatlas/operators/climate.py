"""Climate cube reductions on a 360-day calendar, and grid-cell placement.

The cube is a long table (cell, member, year, month, day, value). A day is
hot when the ensemble mean, taken first over members, is strictly above the
threshold; hot days are divided by the nominal number of years.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.bands import heat_band
from riskatlas.functions.dates import day_key
from riskatlas.functions.projection import rotated_to_true, wgs84_to_bng

WINDOW_START = 20400101  # 1 January 2040
WINDOW_END = 20601130  # 30 November 2060 (the last day of a 360-day November)
HOT_THRESHOLD_C = 30.0
WINDOW_YEARS = 20  # the divisor, although the window spans 20 years 11 months
KELVIN_OFFSET = 273.15
KELVIN_MEAN_GUESS = 200.0  # a window mean above this is taken to be Kelvin


def calendar_window(cube: DataFrame, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Rows whose (year, month, day) lies in [start, end]; the year bounds
    go first so that Parquet row groups outside them are skipped."""
    return cube.where(
        (F.col("year") >= F.lit(start // 10000)) & (F.col("year") <= F.lit(end // 10000))
        & day_key("year", "month", "day").between(start, end))


def ensemble_daily_means(cube: DataFrame, value: str = "tas", units: str = "units",
                         start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Per (cell, day) in the window: members with a value, and their mean in Celsius.

    The Kelvin decision is taken once for the whole window (any unit text
    containing ``K``, or a window mean above 200) as a scalar subquery, so
    every row is converted the same way.
    """
    window = calendar_window(cube, start, end)
    kelvin = window.agg(
        (F.coalesce(F.max(F.col(units).contains("K").cast("int")), F.lit(0)) == 1)
        | F.coalesce(F.avg(F.col(value).cast("double")) > F.lit(KELVIN_MEAN_GUESS), F.lit(False))).scalar()
    v = F.col(value).cast("double")
    celsius = F.when(kelvin, v - F.lit(KELVIN_OFFSET)).otherwise(v)
    return window.groupBy("cell_id", "year", "month", "day").agg(
        F.count(v).cast("int").alias("members"),
        F.avg(celsius).alias("mean_c"),
    )


def cube_from_slices(slices: DataFrame, prefix: str = "tas_") -> DataFrame:
    """Gridded slices to a long cube: one row per cell, day and ensemble member.

    A slice holds the axes of its grid and one list of values per member (the columns
    that start with ``prefix``), latitude by latitude. ``cell_id`` is the cell's pair
    of ``grid_latitude`` and ``grid_longitude``.
    """
    members = [c for c in slices.columns if c.startswith(prefix)]
    cells = slices.select("year", "month", "day", "units", "grid_latitude", "grid_longitude",
                          F.posexplode(F.arrays_zip(*members)).alias("at", "values"))
    width = F.size("grid_longitude")
    return cells.select(
        F.named_struct(F.lit("grid_latitude"), F.get("grid_latitude", F.floor(F.col("at") / width).cast("int")),
                       F.lit("grid_longitude"), F.get("grid_longitude", F.col("at") % width)).alias("cell_id"),
        "year", "month", "day", "units", F.explode(F.array(*[F.col("values")[m] for m in members])).alias("tas"))


def temperature_variable(columns: list[str]) -> str:
    """Name of the temperature variable among columns named ``<variable>_<member>``: the first one with
    "tas" or "temp" in it, in any letter case, or else the first variable."""
    variables = list(dict.fromkeys(m[1] for c in columns if (m := re.fullmatch(r"(.+)_[0-9]+", c))))
    if not variables:
        raise ValueError(f"no column of a variable and ensemble member among {columns}")
    return next((v for v in variables if re.search("tas|temp", v, re.IGNORECASE)), variables[0])


def cube_from_columns(wide: DataFrame) -> DataFrame:
    """A cube with one column per variable and ensemble member to a long one of its temperature variable:
    one row per cell, day and member."""
    variable = temperature_variable(wide.columns)
    members = [c for c in wide.columns if re.fullmatch(re.escape(variable) + "_[0-9]+", c)]
    keys = ["cell_id", "year", "month", "day", "units"]
    return wide.select(*keys, *[F.col(f"`{c}`").cast("double").alias(c) for c in members]).unpivot(keys, members, "member", "tas").withColumn(
        "ensemble_member", F.regexp_extract("member", "([0-9]+)$", 1).cast("int")).drop("member")


def heat_days_by_cell(daily: DataFrame, threshold: float = HOT_THRESHOLD_C, years: int = WINDOW_YEARS) -> DataFrame:
    """Hot days per cell (mean strictly above ``threshold``), per year, and band."""
    hot = F.coalesce(F.col("mean_c") > F.lit(threshold), F.lit(False))
    out = daily.groupBy("cell_id").agg(F.sum(F.when(hot, 1).otherwise(0)).cast("bigint").alias("hot_days"))
    out = out.withColumn("heat_days_per_year", F.col("hot_days").cast("double") / F.lit(float(years)))
    return out.withColumn("heat_risk", heat_band(F.col("heat_days_per_year")))


def heat_days_by_decade(cube: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Hot days per cell and decade over the whole cube, and per year that the decade has rows for."""
    daily = ensemble_daily_means(cube, start=0, end=99991231)
    hot = F.coalesce(F.col("mean_c") > F.lit(threshold), F.lit(False))
    decades = daily.groupBy("cell_id", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count_distinct("year").cast("int").alias("years"), F.count_if(hot).alias("hot_days"))
    return decades.withColumn("heat_days_per_year", F.col("hot_days") / F.col("years"))


def cube_profile(cube: DataFrame) -> DataFrame:
    """Rows, distinct cells, members and days, and the first and last day key."""
    key = day_key("year", "month", "day")
    return cube.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cell_id").alias("cells"),
        F.count_distinct("ensemble_member").alias("members"),
        F.count_distinct("year", "month", "day").alias("days"),
        F.min(key).alias("first_day"),
        F.max(key).alias("last_day"),
    )


def locate_grid_cells(cells: DataFrame) -> DataFrame:
    """Place each grid cell on the National Grid.

    True latitude/longitude are used when both are present; otherwise the
    rotated-pole coordinates are turned into true ones first.
    """
    rot = rotated_to_true(cells, "grid_latitude", "grid_longitude", lat="__rlat", lon="__rlon")
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    placed = rot.withColumns({
        "from_rotated": ~both,
        "__lat": F.when(both, F.col("latitude")).otherwise(F.col("__rlat")),
        "__lon": F.when(both, F.col("longitude")).otherwise(F.col("__rlon")),
    })
    placed = wgs84_to_bng(placed, "__lat", "__lon")
    return placed.select("cell_id", "x", "y", "from_rotated")
