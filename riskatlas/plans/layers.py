"""The derived datasets of the scoring job, built lazily from the raw tables.

``Layers(spark, folder)`` exposes every intermediate result (clean sales, the
postcode spine, hazard layers, migration, growth, scores) as a DataFrame
property. Each property is built once per ``Layers`` object and composed
from the ones it depends on, so a query plan holds exactly the operators it
needs, and Spark can reuse identical exchanges inside one plan. With a
checkpoint folder, layers that others reuse are computed when first needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions import geometry as G
from riskatlas.functions.bands import EROSION_RANKS, FLOOD_ZONE_RANKS, erosion_band, map_label
from riskatlas.functions.numbers import parse_double
from riskatlas.functions.projection import wgs84_to_bng
from riskatlas.functions.text import normalise_code
from riskatlas.operators import climate, flows, growth, scoring
from riskatlas.operators.cleaning import clean_sales, quality_log
from riskatlas.operators.polygons import clean_polygons, dedupe_copies
from riskatlas.operators.spatial import nearest_join, point_in_polygon_join, polygons_around
from riskatlas.operators.validity import with_validity
from riskatlas.session import checkpoint_dir
from riskatlas.sources import tables


def first_column(columns: list[str], suffix: str, exclude_suffix: str | None = None) -> str:
    """First column whose name ends in ``suffix`` (e.g. ``CD``) in any letter case, skipping names
    that end in ``exclude_suffix`` (e.g. ``NMW``)."""
    for c in columns:
        if c.upper().endswith(suffix) and not (exclude_suffix and c.upper().endswith(exclude_suffix)):
            return c
    raise ValueError(f"no column ending in {suffix!r} among {columns}")


# Grid cell sizes (metres) of the point-in-polygon index, near the typical
# part size of each layer. They change speed only, never results.
FLOOD_CELL_M = 500.0
EROSION_CELL_M = 2000.0
AREA_CELL_M = 10000.0


#: Flood layers that a download must have brought.
FLOOD_LAYERS = ("zone_2", "zone_3")


class Layers:
    """Datasets over the raw tables in ``folder``.

    With ``materialize`` (the default whenever the session names a checkpoint
    folder) the layers that many others reuse (spine, cleaned polygons,
    per-postcode hazard layers, scores) are written once with a reliable
    ``checkpoint`` when first needed. Later plans then read them instead of
    repeating their lineage, which keeps plans small and lets a lost executor
    be recovered from the written files. Without it every layer stays lazy.
    """

    def __init__(self, spark: SparkSession, folder: str, materialize: bool | None = None, last_file: str | None = None):
        self.spark = spark
        self.last_file = last_file
        self.folder = folder
        self.materialize = checkpoint_dir(spark) is not None if materialize is None else materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, computing it once.

        A reliable checkpoint writes its files in a second job after the one
        that counts the rows; persisting first lets that job read the
        persisted partitions instead of recomputing the lineage. The cache is
        released once the files are written.
        """
        if not self.materialize:
            return df
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return held.checkpoint(eager=True)
        finally:
            held.unpersist()

    # -- raw inputs ---------------------------------------------------------

    @cached_property
    def raw_sales(self) -> DataFrame:
        """All sales lines, or those of files named up to ``last_file``."""
        lines = tables.read_price_paid(self.spark, self.folder)
        return lines if self.last_file is None else lines.where(F.col("source_file") <= self.last_file)

    @cached_property
    def directory(self) -> DataFrame:
        return tables.read_postcode_directory(self.spark, self.folder)

    @cached_property
    def flood_features(self) -> DataFrame:
        return tables.read_flood_features(self.spark, self.folder)

    @cached_property
    def raw_erosion(self) -> DataFrame:
        return tables.read_wkb_layer(self.spark, self.folder, "erosion_zones")

    @cached_property
    def raw_areas(self) -> DataFrame:
        return tables.read_wkb_layer(self.spark, self.folder, "area_boundaries")

    @cached_property
    def heat_cube(self) -> DataFrame:
        return tables.read_heat_cube(self.spark, self.folder)

    @cached_property
    def climate_cells(self) -> DataFrame:
        return tables.read_climate_cells(self.spark, self.folder)

    @cached_property
    def migration_flows(self) -> DataFrame:
        return tables.read_migration_flows(self.spark, self.folder)

    # -- sales ----------------------------------------------------------------

    @cached_property
    def sales(self) -> DataFrame:
        """Clean typed sales."""
        return clean_sales(self.raw_sales)

    @cached_property
    def report_sales(self) -> DataFrame:
        """The columns of clean sales that reports need, computed once."""
        return self._keep(self.sales.select("transaction_id", "price", "property_type", "year", "town_city", "postcode"))

    @cached_property
    def quality_log(self) -> DataFrame:
        return quality_log(self.raw_sales)

    # -- postcode spine -------------------------------------------------------

    @cached_property
    def directory_points(self) -> DataFrame:
        """Located directory postcodes projected to the National Grid."""
        located = self.directory.where(
            F.col("lat").isNotNull() & F.col("long").isNotNull() & F.col("lat").between(-90.0, 90.0))
        pts = wgs84_to_bng(located.select(normalise_code("pcds").alias("postcode"), "lat", "long"), "lat", "long")
        return pts.select("postcode", "x", "y")

    @cached_property
    def sold_postcodes(self) -> DataFrame:
        """Distinct non-null clean sale postcodes; the map-side distinct keeps a
        postcode holding a large share of all sales from skewing later joins. They
        are few beside the sales, so they are kept rather than found by cleaning all sales again."""
        return self._keep(self.sales.where(F.col("postcode").isNotNull()).select("postcode").distinct())

    @cached_property
    def spine(self) -> DataFrame:
        """Directory points of postcodes with a clean sale: every postcode-level
        layer uses exactly these postcodes and points."""
        return self._keep(self.directory_points.join(self.sold_postcodes, "postcode", "left_semi"))

    # -- flood ----------------------------------------------------------------

    @cached_property
    def flood_zones(self) -> DataFrame:
        """One cleaned polygon per distinct (layer, zone label, coordinates)."""
        ff = self.flood_features.select("feature_id", "layer", "region", "start_index", "flood_zone", "shape")
        kept = dedupe_copies(ff, ["layer", "flood_zone"], geom_col="shape")
        cleaned = clean_polygons(kept, "shape", "geometry").drop("shape")
        return self._keep(with_validity(cleaned, "geometry"))

    @cached_property
    def flood_pairs(self) -> DataFrame:
        polys = self.flood_zones.select("feature_id", "flood_zone", "geometry")
        return point_in_polygon_join(self.spine, polys, ["feature_id", "flood_zone"], cell_size=FLOOD_CELL_M).select(
            "postcode", "feature_id", "flood_zone")

    @cached_property
    def flood_risk(self) -> DataFrame:
        """Highest flood zone per spine postcode: FZ3 over FZ2 over any other
        label (the smallest such label wins); ``none`` without a labelled match."""
        rank = map_label(F.col("flood_zone"), FLOOD_ZONE_RANKS, 0)
        labelled = self.flood_zones.select("flood_zone", "geometry").where(F.col("flood_zone").isNotNull())
        pairs = point_in_polygon_join(self.spine, labelled, ["flood_zone"], cell_size=FLOOD_CELL_M, first_by=[rank.desc(), F.asc("flood_zone")])
        best = pairs.groupBy("postcode").agg(
            F.max(rank).alias("__rank"), F.min(F.when(rank == 0, F.col("flood_zone"))).alias("__other"))
        label = (F.when(F.col("__rank") == 2, F.lit("FZ3")).when(F.col("__rank") == 1, F.lit("FZ2"))
                 .otherwise(F.col("__other")))
        joined = self.spine.join(best, "postcode", "left")
        return self._keep(joined.select("postcode", "x", "y", F.coalesce(label, F.lit("none")).alias("flood_zone")))

    # -- coastal erosion ----------------------------------------------------

    @cached_property
    def erosion_zones(self) -> DataFrame:
        """Erosion zones with lower-cased column names, metres, band and cleaned geometry."""
        raw = self.raw_erosion
        lowered = raw.toDF(*[c.lower() for c in raw.columns])
        zoned = lowered.withColumns({
            "erosion_metres": parse_double("nfi2055_95"),
        }).withColumn("erosion_risk", erosion_band(F.col("erosion_metres")))
        return self._keep(clean_polygons(zoned, "geometry", "geometry"))

    @cached_property
    def erosion_risk(self) -> DataFrame:
        return self._keep(self.worst_erosion(self.erosion_zones))

    def worst_erosion(self, zones: DataFrame) -> DataFrame:
        """Highest ``erosion_risk`` of ``zones`` around each spine postcode, or ``none``."""
        around = polygons_around(self.spine.select("postcode", "x", "y"), zones, "erosion_risk", cell_size=EROSION_CELL_M)
        rank = map_label(F.col("erosion_risk"), EROSION_RANKS, -1)
        best = around.groupBy("postcode").agg(F.max(rank).alias("__rank"), F.sum("polygons").alias("__n"))
        by_rank = None
        for label, r in EROSION_RANKS.items():
            by_rank = (F.when if by_rank is None else by_rank.when)(F.col("__rank") == r, F.lit(label))
        joined = self.spine.select("postcode").join(best, "postcode", "left")
        return joined.select(
            "postcode",
            F.coalesce(by_rank.otherwise(F.lit(None)), F.lit("none")).alias("erosion_risk"),
            F.coalesce(F.col("__n"), F.lit(0)).cast("int").alias("matched_zones"),
        )

    # -- areas --------------------------------------------------------------

    @cached_property
    def areas(self) -> DataFrame:
        """Area dimension: code, name and cleaned geometry; raw counts kept."""
        raw = self.raw_areas
        code = first_column(raw.columns, "CD")
        name = first_column(raw.columns, "NM", exclude_suffix="NMW")
        dim = raw.select(
            F.col(code).alias("area_code"), F.col(name).alias("area_name"),
            G.part_count("geometry").alias("raw_parts"), G.hole_count("geometry").alias("raw_holes"),
            G.vertex_count("geometry").alias("raw_vertices"), F.col("geometry").alias("raw_geometry"),
            "geometry",
        )
        return self._keep(clean_polygons(dim, "geometry", "geometry"))

    @cached_property
    def assignment(self) -> DataFrame:
        """The containing area of each spine postcode (smallest code wins), or null."""
        polys = self.areas.select("area_code", "geometry")
        pairs = point_in_polygon_join(self.spine.select("postcode", "x", "y"), polys, ["area_code"], cell_size=AREA_CELL_M)
        best = pairs.groupBy("postcode").agg(F.min("area_code").alias("area_code"))
        names = self.areas.select("area_code", "area_name")
        return (self._keep(self.spine.select("postcode").join(best, "postcode", "left")
                .join(names, "area_code", "left").select("postcode", "area_code", "area_name")))

    # -- migration ----------------------------------------------------------

    @cached_property
    def flow_totals(self) -> DataFrame:
        return flows.flow_totals(self.migration_flows)

    @cached_property
    def net_migration(self) -> DataFrame:
        return flows.net_migration_by_area(self.areas.select("area_code"), self.flow_totals)

    @cached_property
    def migration(self) -> DataFrame:
        """Each spine postcode with its area's net migration, rate and trend."""
        joined = self.assignment.select("postcode", "area_code").join(
            self.net_migration, "area_code", "left")
        return self._keep(joined.select(
            "postcode", "area_code", "net_migration", "net_migration_rate",
            F.coalesce(F.col("migration_trend"), F.lit("unknown")).alias("migration_trend"),
        ))

    # -- price growth -------------------------------------------------------

    @cached_property
    def district_growth(self) -> DataFrame:
        return self._keep(growth.district_price_growth(self.sales))

    @cached_property
    def postcode_growth(self) -> DataFrame:
        return self._keep(growth.postcode_price_growth(self.sold_postcodes, self.district_growth))

    # -- heat ---------------------------------------------------------------

    @cached_property
    def daily_means(self) -> DataFrame:
        return climate.ensemble_daily_means(self.heat_cube)

    @cached_property
    def cell_heat(self) -> DataFrame:
        return self._keep(climate.heat_days_by_cell(self.daily_means))

    @cached_property
    def grid_cells(self) -> DataFrame:
        return climate.locate_grid_cells(self.climate_cells)

    @cached_property
    def nearest_cell(self) -> DataFrame:
        """Nearest heat-cube cell (by centre) for every spine postcode."""
        # The search reads its targets twice; keep them so the projection runs once.
        targets = self._keep(self.grid_cells.join(self.cell_heat.select("cell_id"), "cell_id", "inner"))
        best = nearest_join(self.spine, targets, "postcode", "cell_id")
        return self._keep(self.spine.select("postcode").join(best, "postcode", "left"))

    @cached_property
    def heat_risk(self) -> DataFrame:
        joined = self.nearest_cell.join(
            self.cell_heat.select("cell_id", "heat_days_per_year", "heat_risk"), "cell_id", "left")
        return joined.select(
            "postcode", "cell_id", "distance_m", "heat_days_per_year",
            F.coalesce(F.col("heat_risk"), F.lit("unknown")).alias("heat_risk"),
        )

    @cached_property
    def grid_heat(self) -> DataFrame:
        """Hot days of each cell of the gridded projection that has values (sea cells have none)."""
        cube = climate.cube_from_slices(tables.read_table(self.spark, self.folder, "heat_grid"))
        return self._keep(climate.heat_days_by_cell(climate.ensemble_daily_means(cube).where("members > 0")))

    @cached_property
    def gridded_heat(self) -> DataFrame:
        """Heat figures of the nearest gridded cell for every spine postcode."""
        unknown = F.lit(None).cast("double")
        cells = self.grid_heat.select("cell_id", "cell_id.*", unknown.alias("latitude"), unknown.alias("longitude"))
        best = nearest_join(self.spine, self._keep(climate.locate_grid_cells(cells)), "postcode", "cell_id")
        found = best.join(self.grid_heat, "cell_id")
        return self._keep(self.spine.select("postcode").join(found, "postcode", "left").select(
            "postcode", "cell_id.grid_longitude", "cell_id.grid_latitude", "distance_m", "heat_days_per_year",
            F.coalesce("heat_risk", F.lit("unknown")).alias("heat_risk")))

    # -- scores -------------------------------------------------------------

    @cached_property
    def merged(self) -> DataFrame:
        return self._keep(scoring.merged_layers(self.flood_risk, self.erosion_risk, self.migration, self.postcode_growth))

    @cached_property
    def postcode_scores(self) -> DataFrame:
        return self._keep(scoring.postcode_scores(self.merged))

    @cached_property
    def area_scores(self) -> DataFrame:
        return scoring.area_scores(self.areas.select("area_code", "area_name"), self.postcode_scores, self.assignment)
