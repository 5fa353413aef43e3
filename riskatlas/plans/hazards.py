"""Spine, flood, coastal erosion and area-boundary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions import geometry as G
from riskatlas.functions.bands import erosion_band
from riskatlas.functions.numbers import parse_double
from riskatlas.functions.projection import bng_to_wgs84
from riskatlas.operators.boxes import BOX, bounding_box, in_boxes
from riskatlas.operators.coverage import covered_area
from riskatlas.operators.polygons import clean_polygons, geometry_extent, meets_box
from riskatlas.operators.profiling import shares
from riskatlas.operators.spatial import point_in_polygon_join
from riskatlas.operators.validity import with_validity
from riskatlas.plans.layers import FLOOD_CELL_M, FLOOD_LAYERS, Layers
from riskatlas.session import checkpoint_dir
from riskatlas.sources import features as remote
from riskatlas.sources.tables import FLOOD_FEATURE_SCHEMA

# Test request box of the feature service, National Grid metres.
DEFAULT_BOX = (350000.0, 150000.0, 450000.0, 250000.0)
# Side of the squares in which features are counted to plan requests.
REQUEST_SQUARE_M = 10_000.0


def project_directory_points(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).directory_points


def locate_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).spine


def fetch_flood_feature_pages(spark: SparkSession, template: str, layers: dict[str, str],
                              boxes: dict[str, tuple[float, float, float, float]],
                              **options) -> DataFrame:
    """Every flood feature a remote service returns, per layer and request box.

    ``layers`` maps a layer label (``zone_2``, ``zone_3``) to the service's
    type name; ``options`` go to :func:`riskatlas.sources.features.fetch_features`
    (page size, attempts, waits, opener, tasks). The rows have the shape of
    the ``flood_features`` table. The download is kept, in the checkpoint folder
    if the session names one, so it runs once, and a job that gets no feature
    for one of the layers fails.
    """
    requests = remote.request_frame(spark, layers, boxes)
    raw = remote.fetch_features(requests, template, **options)
    fetched = remote.parse_properties(raw, FLOOD_FEATURE_SCHEMA["properties"].dataType)
    held = fetched.persist()
    if checkpoint_dir(spark) is None:
        return remote.require_layers(held, layers)
    # Without the held rows, a checkpoint would download everything twice.
    fetched = held.checkpoint()
    held.unpersist()
    return remote.require_layers(fetched, layers)


def ingest_flood_zones(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned polygon per distinct (layer, zone, coordinates), with counts and validity. Fails
    when one of the flood layers has no features."""
    layers = Layers(spark, folder)
    remote.require_layers(layers.flood_features, FLOOD_LAYERS)
    return layers.flood_zones.select(
        "feature_id", "layer", "flood_zone", "region", "parts", "rings", "vertices", "valid")


def flood_feature_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    fetched = layers.flood_features.groupBy("layer").agg(F.count(F.lit(1)).alias("fetched"))
    kept = layers.flood_zones.groupBy("layer").agg(F.count(F.lit(1)).alias("kept"))
    out = fetched.join(kept, "layer", "left").withColumn("kept", F.coalesce(F.col("kept"), F.lit(0)))
    return out.withColumn("removed", F.col("fetched") - F.col("kept"))


def repair_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched feature row: rings closed, repeats removed, rings dropped, validity."""
    ff = Layers(spark, folder).flood_features.select("feature_id", "region", "shape")
    cleaned = with_validity(clean_polygons(ff, "shape", "geometry"), "geometry")
    return cleaned.select("feature_id", "region", "closed_rings", "removed_vertices", "dropped_rings", "valid")


def point_in_flood_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).flood_pairs


def flood_risk_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).flood_risk


def flood_zone_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares(Layers(spark, folder).flood_risk, "flood_zone", "postcodes")


def flood_features_in_box(spark: SparkSession, folder: str, box: tuple[float, float, float, float] = DEFAULT_BOX
                          ) -> DataFrame:
    """Distinct (feature_id, layer) whose raw extent meets the closed box."""
    xmin, ymin, xmax, ymax = box
    ff = geometry_extent(Layers(spark, folder).flood_features.select("feature_id", "layer", "shape"), "shape")
    return ff.where(meets_box(xmin, ymin, xmax, ymax)).select("feature_id", "layer").distinct()


def flood_features_by_square(spark: SparkSession, folder: str, side: float = REQUEST_SQUARE_M) -> DataFrame:
    """Features of each flood layer in every square of a grid over the layers: how much a request for that square
    returns, which tells how to page a download. A feature on a border counts in each square it meets."""
    features = Layers(spark, folder).flood_features.select("feature_id", "layer", bounding_box("shape").alias("bbox")).distinct()
    spanned = features.agg(*[(F.floor(limit(f"bbox.{c}") / side)).alias(c) for limit, c in zip((F.min, F.min, F.max, F.max), BOX, strict=True)])
    squares = spanned.select(F.explode(F.sequence("xmin", "xmax")).alias("column"), "ymin", "ymax").select("column", F.explode(F.sequence("ymin", "ymax")).alias("line"))
    corner = {"xmin": F.col("column") * side, "ymin": F.col("line") * side}
    squares = squares.select(*[v.alias(k) for k, v in corner.items()], F.struct(
        corner["xmin"].alias("xmin"), corner["ymin"].alias("ymin"), (corner["xmin"] + side).alias("xmax"), (corner["ymin"] + side).alias("ymax")).alias("bbox"))
    return in_boxes(features, squares).groupBy("layer", "xmin", "ymin").agg(F.count("*").alias("features"))


def _layer_extent(df: DataFrame, geom_col: str, name: str) -> DataFrame:
    ext = geometry_extent(df.select(geom_col), geom_col)
    return ext.agg(
        F.lit(name).alias("layer"), F.count(F.lit(1)).alias("items"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))


def layer_extents(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    pts = layers.spine.agg(
        F.lit("postcodes").alias("layer"), F.count(F.lit(1)).alias("items"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    return (_layer_extent(layers.flood_features, "shape", "flood")
            .unionByName(_layer_extent(layers.raw_erosion, "geometry", "erosion"))
            .unionByName(_layer_extent(layers.raw_areas, "geometry", "areas"))
            .unionByName(pts))


def ingest_erosion_zones(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).erosion_zones.select("objectid", "smp_ref", "erosion_metres", "erosion_risk")


def erosion_risk_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).erosion_risk


def erosion_risk_2105(spark: SparkSession, folder: str) -> DataFrame:
    """Worst erosion band of every spine postcode for 2055 and for 2105."""
    layers = Layers(spark, folder)
    later = layers.erosion_zones.withColumn("erosion_risk", erosion_band(parse_double("nfi2105_95")))
    return (layers.erosion_risk.select("postcode", F.col("erosion_risk").alias("risk_2055"))
            .join(layers.worst_erosion(later).select("postcode", F.col("erosion_risk").alias("risk_2105")), "postcode"))


def erosion_risk_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares(Layers(spark, folder).erosion_risk, "erosion_risk", "postcodes")


def erosion_metres_stats(spark: SparkSession, folder: str) -> DataFrame:
    m = F.col("erosion_metres")
    return Layers(spark, folder).erosion_zones.agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum(F.when(m.isNull(), 1).otherwise(0)).cast("bigint").alias("missing"),
        F.min(m).alias("min_metres"), F.max(m).alias("max_metres"),
        F.avg(m).alias("mean_metres"), F.median(m).alias("median_metres"),
    )


def area_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).areas.select(
        "area_code", "area_name", F.col("raw_parts").alias("parts"), F.col("raw_holes").alias("holes"),
        F.col("raw_vertices").alias("vertices"))


def assign_area(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).assignment


def area_vertex_centres(spark: SparkSession, folder: str) -> DataFrame:
    areas = Layers(spark, folder).areas
    return areas.select("area_code", *[v.alias(k) for k, v in G.vertex_mean("raw_geometry").items()],
                        G.vertex_count("raw_geometry").alias("vertices"))


def area_vertices(areas: DataFrame, geom_col: str = "raw_geometry") -> DataFrame:
    """One row per stored vertex: area_code, part, ring, vertex (0-based), x, y."""
    parts = areas.select("area_code", F.posexplode(geom_col).alias("part", "__p"))
    rings = parts.select("area_code", "part", F.posexplode("__p").alias("ring", "__r"))
    verts = rings.select("area_code", "part", "ring", F.posexplode("__r").alias("vertex", "__v"))
    return verts.select("area_code", F.col("part").cast("int"), F.col("ring").cast("int"),
                        F.col("vertex").cast("int"), F.col("__v.x").alias("x"), F.col("__v.y").alias("y"))


def areas_to_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    verts = area_vertices(Layers(spark, folder).areas)
    return bng_to_wgs84(verts, "x", "y").select("area_code", "part", "ring", "vertex", "lon", "lat")


def flood_zone_by_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The highest flood zone of every spine postcode by the layer that polygons
    were fetched from, beside the zone by the labels that the service sent. They differ
    where labels are missing or wrong."""
    layers = Layers(spark, folder)
    zone = F.when(F.col("layer") == "zone_3", "FZ3").when(F.col("layer") == "zone_2", "FZ2")
    polygons = layers.flood_zones.select(zone.alias("layer_zone"), "geometry").where("layer_zone is not null")
    best = (point_in_polygon_join(layers.spine.select("postcode", "x", "y"), polygons, ["layer_zone"], cell_size=FLOOD_CELL_M, first_by=[F.desc("layer_zone")])
            .groupBy("postcode").agg(F.max("layer_zone").alias("layer_zone")))
    return layers.flood_risk.join(best, "postcode", "left").select(
        "postcode", F.coalesce("layer_zone", F.lit("none")).alias("layer_zone"), F.col("flood_zone").alias("sent_zone"))


def area_flood_cover(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each area's land lies in flood zone 3; land under several flood polygons counts once."""
    layers = Layers(spark, folder)
    zone = layers.flood_zones.where("flood_zone = 'FZ3'").select("feature_id", "geometry")
    cover = covered_area(layers.areas.select("area_code", "geometry"), "area_code", zone, "feature_id")
    return cover.select("area_code", "area_km2", F.col("covered_km2").alias("flooded_km2"),
                        F.try_divide(F.col("covered_km2") * 100, "area_km2").alias("flooded_pct"))
