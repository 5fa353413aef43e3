"""The whole scoring job: every stage from raw inputs to published scores.

Each stage reads what the stages before it wrote, so no layer is computed twice: raw sales are cleaned
once, for instance. Every dataset of a run is written under ``<out_root>/run=<id>/``; ``LATEST.txt`` is written
last, so readers only ever see complete runs. A run that was stopped goes on after its last finished dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.plans.layers import FLOOD_LAYERS, Layers
from riskatlas.plans.sales import summary_of
from riskatlas.sources import publishing, sinks
from riskatlas.sources.features import require_layers
from riskatlas.sources.runs import Run, input_state, latest_dataset
from riskatlas.sources.tables import read_geoparquet, table_path

REQUIRED_TABLES = ("price_paid", "postcode_directory", "flood_features", "erosion_zones", "migration_flows",
                   "area_boundaries", "climate_cells", "heat_cube")

# Datasets that a run reports; others are only steps on the way.
REPORTED = ("land_registry_clean", "validation_log", "flood_zones", "postcodes_flood_risk", "coastal_erosion", "postcodes_coastal_risk",
            "cell_heat", "postcodes_heat_risk", "postcodes_migration", "postcode_scores", "la_scores")

# Published datasets per layer (silver: cleaned and joined, gold: scored areas).
PUBLISHED = {
    "silver": ("postcodes_flood_risk", "postcodes_coastal_risk", "postcodes_migration", "postcode_scores",
               "land_registry_clean", "flood_zones", "coastal_erosion"),
    "gold": ("la_scores", "la_scores_geojson"),
}


def check_inputs(spark: SparkSession, folder: str, names: tuple[str, ...] = REQUIRED_TABLES) -> None:
    missing = [n for n in names if not sinks.path_exists(spark, table_path(folder, n))]
    if missing:
        raise FileNotFoundError(f"required inputs missing under {folder}: {', '.join(missing)}")


def scored_areas(layers: Layers) -> DataFrame:
    """Area scores with the cleaned boundary geometry of every area."""
    return layers.area_scores.join(layers.areas.select("area_code", "geometry"), "area_code", "left")


def export_area_geojson(areas: DataFrame, path: str) -> str:
    """Scored areas as one GeoJSON FeatureCollection in WGS84 longitude/latitude. Code and name have
    the names that the web map looks for."""
    props = ["LAD23CD", "LAD23NM", "climate_score", "flood_score", "erosion_score", "migration_score",
             "price_score", "postcode_count", "score_band"]
    named = areas.withColumnsRenamed({"area_code": "LAD23CD", "area_name": "LAD23NM"})
    return sinks.write_feature_collection(sinks.geojson_features(named, "geometry", "LAD23CD", props, to_wgs84=True), path)


def full_score_run(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Run every stage and write every dataset; one row per reported dataset with its row count."""
    check_inputs(spark, folder)
    run = Run(spark, out_root, input_state(spark, [table_path(folder, name) for name in REQUIRED_TABLES]))
    layers = Layers(spark, folder, materialize=False)

    def table(name: str, layer: str, partition_by: list[str] | None = None) -> None:
        """Write a layer, and have all later ones read what was written."""
        columns: list[str] = getattr(layers, layer).columns
        setattr(layers, layer, run.kept(name, lambda: getattr(layers, layer), lambda df, path: sinks.write_parquet(df, path, partition_by),
                                        lambda spark, path: spark.read.parquet(path).select(*columns)))

    def points(name: str, layer: str) -> None:
        """The same for a layer of postcodes, written with their places."""
        columns = getattr(layers, layer).columns

        def placed() -> DataFrame:
            df = getattr(layers, layer)
            return df if "x" in columns else df.join(layers.spine.select("postcode", "x", "y"), "postcode", "left")

        setattr(layers, layer, run.kept(name, placed, lambda df, path: sinks.write_geoparquet(df, path, point_xy=("x", "y")),
                                        lambda spark, path: spark.read.parquet(path).select(*columns)))

    def polygons(name: str, layer: str, columns: list[str]) -> None:
        setattr(layers, layer, run.kept(name, lambda: getattr(layers, layer).select(*columns), sinks.write_geoparquet,
                                        lambda spark, path: read_geoparquet(spark, path).select(*columns)))

    table("land_registry_clean", "sales", ["year"])
    table("validation_log", "quality_log")
    run.kept("validation_log_csv", lambda: layers.quality_log, sinks.write_audit_csv, lambda spark, path: spark.read.csv(path, header=True))
    # The log has the number of all lines, so the summary reads no raw sales again.
    run.kept("ingest_summary", lambda: summary_of(F.coalesce(layers.quality_log.agg(F.sum("rows_in")).scalar(), F.lit(0)), layers.sales))
    points("postcodes", "spine")
    require_layers(layers.flood_features, FLOOD_LAYERS)
    polygons("flood_zones", "flood_zones", layers.flood_zones.columns)
    points("postcodes_flood_risk", "flood_risk")
    polygons("coastal_erosion", "erosion_zones", ["objectid", "smp_ref", "erosion_metres", "erosion_risk", "geometry"])
    points("postcodes_coastal_risk", "erosion_risk")
    table("cell_heat", "cell_heat")
    table("nearest_cells", "nearest_cell")
    points("postcodes_heat_risk", "heat_risk")
    polygons("areas", "areas", ["area_code", "area_name", "geometry"])
    table("postcode_areas", "assignment")
    points("postcodes_migration", "migration")
    table("district_growth", "district_growth")
    table("merged_layers", "merged")
    table("postcode_scores", "postcode_scores")
    scored = run.kept("la_scores", lambda: scored_areas(layers), sinks.write_geoparquet, read_geoparquet)
    run.kept("la_scores_geojson", lambda: scored, lambda df, path: export_area_geojson(df, f"{path}.geojson"), lambda spark, path: spark.read.text(f"{path}.geojson"))
    run.complete()
    counts = [(name, spark.read.parquet(run.written[name]).count()) for name in REPORTED]
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def publish_layers(spark: SparkSession, out_root: str, target: str) -> DataFrame:
    """Publish the latest run's silver and gold datasets under ``<target>/<layer>/<name>``, sending only files that changed;
    returns files and bytes per dataset, in all and sent now."""
    found = {layer: {name: latest_dataset(spark, out_root, name) for name in names} for layer, names in PUBLISHED.items()}
    found["gold"]["la_scores_geojson"] = found["gold"]["la_scores_geojson"] and f"{found['gold']['la_scores_geojson']}.geojson"
    return publishing.publish(spark, found, target)
