"""Migration jobs: flow totals, area net migration and its postcode layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.operators.profiling import shares, two_sided
from riskatlas.plans.layers import Layers

FLOW_EXTREMES = 10

# What flow_totals returns, as DuckDB SQL over the raw table: both sides of
# every flow, summed per exact code; the rate rounds half to even.
FLOW_TOTALS_SQL = """
WITH sides AS (
    SELECT outla AS la_code, CAST(moves AS DOUBLE) AS out_w, CAST(NULL AS DOUBLE) AS in_w FROM migration_flows
    UNION ALL
    SELECT inla AS la_code, CAST(NULL AS DOUBLE) AS out_w, CAST(moves AS DOUBLE) AS in_w FROM migration_flows
), totals AS (
    SELECT la_code, COALESCE(SUM(out_w), 0) AS outflow, COALESCE(SUM(in_w), 0) AS inflow
    FROM sides WHERE la_code IS NOT NULL GROUP BY la_code
)
SELECT la_code, outflow, inflow, inflow - outflow AS net,
       CASE WHEN inflow + outflow <> 0
            THEN round_even((inflow - outflow) / (inflow + outflow) * 100 * 100, 0) / 100 END AS rate
FROM totals
"""

# What net_migration_by_area returns: every boundary area, flows matched on
# the exact code, missing values as 0, banded right-closed.
NET_MIGRATION_BY_AREA_SQL = """
WITH totals AS (""" + FLOW_TOTALS_SQL + """), joined AS (
    SELECT a.LAD23CD AS area_code, COALESCE(t.net, 0) AS net_migration, COALESCE(t.rate, 0) AS net_migration_rate
    FROM area_boundaries a LEFT JOIN totals t ON a.LAD23CD = t.la_code
)
SELECT area_code, net_migration, net_migration_rate,
       CASE WHEN net_migration_rate IS NULL THEN 'unknown'
            WHEN net_migration_rate <= -5 THEN 'strong_decline'
            WHEN net_migration_rate <= -1 THEN 'mild_decline'
            WHEN net_migration_rate <= 1 THEN 'stable'
            WHEN net_migration_rate <= 5 THEN 'mild_growth'
            ELSE 'strong_growth' END AS migration_trend
FROM joined
"""


def flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).flow_totals


def net_migration_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).net_migration


def flow_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten codes with the highest and the ten with the lowest net flow."""
    return two_sided(Layers(spark, folder).flow_totals, "net", "la_code", FLOW_EXTREMES, "top", "bottom",
                     ["la_code", "net"])


def migration_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).migration


def migration_trend_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares(Layers(spark, folder).migration, "migration_trend", "postcodes")
