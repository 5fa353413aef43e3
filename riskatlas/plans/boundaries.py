"""Boundary layers from delivered shapefiles, whatever their coordinates and column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions import geometry as G
from riskatlas.functions.projection import wgs84_to_bng_struct
from riskatlas.sources.shapefile import read_shapefiles
from riskatlas.sources.sinks import write_geoparquet
from riskatlas.sources.tables import read_table

DEGREES = r'(?i)^\s*GEOGCS\["[^"]*WGS[ _]?(19)?84'
NATIONAL_GRID = r'(?i)^\s*PROJCS\["[^"]*British[ _]?National[ _]?Grid'


def to_national_grid(geom: Column, prj: Column) -> Column:
    """``geom`` in National Grid metres; ``prj`` is the text that names its coordinate
    system. Another system than WGS 84 degrees or the National Grid fails the job."""
    projected = F.transform(geom, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: wgs84_to_bng_struct(v.y, v.x))))
    return (F.when(geom.isNull() | prj.rlike(NATIONAL_GRID), geom).when(prj.rlike(DEGREES), projected)
            .otherwise(F.raise_error(F.concat(F.lit("unknown coordinate system: "), F.coalesce(prj, F.lit("none"))))))


def first_value(*rules: Callable[[Column], Column]) -> Column:
    """Value of the first attribute column whose upper-case name meets the first rule that any column meets."""
    def meeting(rule: Callable[[Column], Column]) -> Column:
        return F.get(F.filter("attributes", lambda a: rule(F.upper(a["name"]))), F.lit(0))

    return F.coalesce(*map(meeting, rules))["value"]


def boundary_records(files: DataFrame) -> DataFrame:
    """One row per record of the shapefiles in ``files``: area code and name, counts, National Grid geometry.

    The code is in the first column whose name ends in CD, or else contains cd, code
    or lad, or else in the first column. The name is in the first column that
    ends in NM; a W just before or after marks the Welsh one, which isn't taken.
    """
    code = first_value(lambda n: n.endswith("CD"), lambda n: n.rlike("CD|CODE|LAD"), lambda n: F.lit(True))
    name = first_value(lambda n: n.endswith("NM") & ~F.right(n, F.lit(3)).contains("W"))
    return read_shapefiles(files.select("file_id", "prj", "shp", "dbf")).select(
        "file_id", "record_number", code.alias("area_code"), name.alias("area_name"), "parts", "holes",
        to_national_grid(F.col("geometry"), F.col("prj")).alias("geometry"))


def ingest_boundary_shapefiles(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write all delivered boundaries to ``out`` as one GeoParquet layer in National Grid, and
    return its records with their extents. Fails when nothing was delivered."""
    files = read_table(spark, folder, "boundary_files")
    if files.isEmpty():
        raise FileNotFoundError(f"no boundary shapefile under {folder}")
    records = boundary_records(files)
    layer = records.select("*", *[v.alias(k) for k, v in G.extent("geometry").items()])
    return spark.read.parquet(write_geoparquet(layer, out)).select(
        "file_id", "record_number", "area_code", "area_name", "parts", "holes", "min_x", "min_y", "max_x", "max_y")
