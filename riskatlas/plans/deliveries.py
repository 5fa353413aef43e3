"""The scoring datasets from files as their publishers deliver them, without a conversion to tables first.

A delivery is a folder with ``price_paid`` (monthly CSV files without a header), ``postcode_directory`` and
``migration_flows`` (CSV files with one) and ``flood_features`` (GeoJSON, one feature a line). Each may be a
folder of many files; Spark splits them across tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators.cleaning import quality_log
from riskatlas.plans.layers import FLOOD_LAYERS, Layers
from riskatlas.sources import tables
from riskatlas.sources.features import require_layers


class DeliveredLayers(Layers):
    """``Layers`` whose sales, directory, flows and flood features come from delivered files."""

    @cached_property
    def raw_sales(self) -> DataFrame:
        return tables.read_price_paid_csv(self.spark, f"{self.folder}/price_paid")

    @cached_property
    def quality_log(self) -> DataFrame:
        """The log of the lines that can be read, and for each file the number of those that can't."""
        lines = tables.price_paid_csv_lines(self.spark, f"{self.folder}/price_paid")
        overlong = lines.groupBy("source_file").agg(F.count_if("overlong").alias("overlong_lines"))
        counts = quality_log(lines.where("not overlong"))
        # A file of overlong lines alone has no other counts.
        return overlong.join(counts, "source_file", "left").fillna(0).select(*counts.columns, "overlong_lines")

    @cached_property
    def directory(self) -> DataFrame:
        return tables.read_postcode_directory_csv(self.spark, f"{self.folder}/postcode_directory")

    @cached_property
    def migration_flows(self) -> DataFrame:
        return tables.read_flows_csv(self.spark, f"{self.folder}/migration_flows")

    @cached_property
    def flood_features(self) -> DataFrame:
        features = tables.read_geojson(self.spark, f"{self.folder}/flood_features", feature_per_line=True,
                                       properties_schema="layer string, region string, flood_zone string")
        return features.select(F.col("id").alias("feature_id"), "properties.*", F.lit(0).alias("start_index"), F.col("geometry").alias("shape"))


def delivered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed sales from the monthly files."""
    return DeliveredLayers(spark, folder).sales


def delivered_sales_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: lines, missing, zero and badly typed values, and lines with too many fields to be read."""
    return DeliveredLayers(spark, folder).quality_log


def delivered_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes with a sale and their places, from the directory file and the monthly files."""
    return DeliveredLayers(spark, folder).spine


def delivered_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Moves into and out of each area, from the flow files."""
    return DeliveredLayers(spark, folder).flow_totals


def delivered_flood_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Highest flood zone of each sold postcode, all from delivered files."""
    layers = DeliveredLayers(spark, folder)
    require_layers(layers.flood_features, FLOOD_LAYERS)
    return layers.flood_risk
