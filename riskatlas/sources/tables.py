"""Readers for the raw input tables, with declared schemas.

Every reader takes the folder (any Hadoop-compatible URI) that holds the
tables as ``<name>.parquet`` and returns a lazy DataFrame; Spark prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions.geometry import from_geojson
from riskatlas.operators.boxes import meets
from riskatlas.sources.wkb import with_wkb_geometry

SALES_COLUMNS = (
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "old_new", "duration",
    "paon", "saon", "street", "locality", "town_city", "district", "county", "ppd_category", "record_status",
)
# Raw sales lines: every column is text as delivered, plus the monthly file
# each line came in.
SALES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS + ("source_file",)])

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("pcds", T.StringType()), T.StructField("pcd", T.StringType()),
    T.StructField("dointr", T.StringType()), T.StructField("doterm", T.StringType()),
    T.StructField("usertype", T.IntegerType()), T.StructField("osgrdind", T.IntegerType()),
    T.StructField("ctry", T.StringType()), T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType()),
])

FLOOD_FEATURE_SCHEMA = T.StructType([
    T.StructField("feature_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("start_index", T.IntegerType()),
    T.StructField("properties", T.StructType([
        T.StructField("flood_zone", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("source_ref", T.StringType())])),
    T.StructField("geometry", T.StringType()),
])

HEAT_CUBE_SCHEMA = T.StructType([
    T.StructField("cell_id", T.LongType()), T.StructField("ensemble_member", T.IntegerType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("tas", T.FloatType()), T.StructField("units", T.StringType()),
])

FLOWS_SCHEMA = T.StructType([
    T.StructField("outla", T.StringType()), T.StructField("inla", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("sex", T.StringType()), T.StructField("moves", T.DoubleType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price-paid lines with every column as text."""
    return read_table(spark, folder, "price_paid", SALES_TEXT_SCHEMA)


def read_postcode_directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "postcode_directory", DIRECTORY_SCHEMA)


def read_flood_features(spark: SparkSession, folder: str) -> DataFrame:
    """Paged flood features; ``geometry`` stays GeoJSON text, ``shape`` is parsed."""
    df = read_table(spark, folder, "flood_features", FLOOD_FEATURE_SCHEMA)
    return df.withColumns({"flood_zone": F.col("properties.flood_zone"), "shape": from_geojson("geometry")})


def read_wkb_layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A shapefile-derived layer with its WKB geometry decoded to arrays."""
    return with_wkb_geometry(read_table(spark, folder, name))


def read_heat_cube(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heat_cube", HEAT_CUBE_SCHEMA)


def read_migration_flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "migration_flows", FLOWS_SCHEMA)


def read_climate_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "climate_cells")


# Text that a CSV reader takes for a missing value (the usual pandas
# defaults). A field of blanks is not missing.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
_OVERFLOW = "_extra"


def price_paid_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Monthly price-paid CSV files (headerless, 16 quoted columns) as text lines.

    Spark splits the files across tasks. A short line is padded with nulls, and missing-value
    tokens become null. ``source_file`` is the file's name, as in the Parquet table; ``overlong``
    marks lines with more than 16 fields, whose values may stand in the wrong columns.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS]
                          + [T.StructField(_OVERFLOW, T.StringType())])
    lines = (spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE")
             .option("quote", '"').option("escape", '"').option("encoding", "UTF-8").csv(path))
    return lines.select(
        *[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in SALES_COLUMNS],
        F.col("_metadata.file_name").alias("source_file"), F.col(_OVERFLOW).isNotNull().alias("overlong"),
    )


def read_price_paid_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lines of monthly price-paid files that have at most 16 fields."""
    return price_paid_csv_lines(spark, path).where("not overlong").drop("overlong")


def read_postcode_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """``pcds``, ``lat`` and ``long`` from the wide directory CSV (with header).

    Every column is read as text, so codes keep their padding; coordinates
    that do not parse become null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select("pcds", F.col("lat").try_cast("double").alias("lat"),
                      F.col("long").try_cast("double").alias("long"))


def read_flows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Origin-destination flows from CSV: area codes stay text, ``moves`` is a double."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    extra = [F.col(c) for c in ("age", "sex") if c in raw.columns]
    return raw.select("outla", "inla", *extra, F.col("moves").try_cast("double").alias("moves"))


def read_geoparquet(spark: SparkSession, path: str, geometry: str = "geometry",
                    box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """A GeoParquet dataset with its WKB geometry decoded to arrays on the executors.

    ``box`` (least x and y, greatest x and y) keeps the rows whose extents meet it. It needs the ``bbox``
    column of :func:`riskatlas.sources.sinks.write_geoparquet`, by which Spark skips row groups elsewhere.
    """
    layer = spark.read.parquet(path)
    return with_wkb_geometry(layer if box is None else layer.where(meets(F.col("bbox"), *box)), geometry, geometry)


GEOJSON_FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("properties", T.StringType()),
    T.StructField("geometry", T.StringType()),
])


def read_geojson(spark: SparkSession, path: str, feature_per_line: bool = False,
                 properties_schema: T.StructType | str | None = None) -> DataFrame:
    """One row per GeoJSON feature: ``id``, ``properties`` and parsed ``geometry``.

    By default each file is one FeatureCollection document, read whole; with
    ``feature_per_line`` each line is one Feature, so large files split
    across tasks. Fields are read as JSON text (the reader keeps the raw text
    of an object read into a string field), so mixed geometry types never
    confuse schema inference. Polygon and MultiPolygon geometries are parsed,
    others give null; ``properties`` stays JSON text unless a schema is given.
    """
    if feature_per_line:
        features = spark.read.schema(GEOJSON_FEATURE_SCHEMA).json(path)
    else:
        doc = T.StructType([T.StructField("features", T.ArrayType(GEOJSON_FEATURE_SCHEMA))])
        features = spark.read.schema(doc).option("multiLine", True).json(path).select(F.inline("features"))
    props = F.col("properties")
    if properties_schema is not None:
        props = F.from_json(props, properties_schema)
    return features.select("id", props.alias("properties"), from_geojson("geometry").alias("geometry"))
