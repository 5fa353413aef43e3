"""Sales ingest, audit and exploration jobs.

Each function takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions.numbers import round_half_even
from riskatlas.functions.text import OUTER_WHITE_SPACE, postcode_district
from riskatlas.operators import growth
from riskatlas.operators.profiling import describe, ranked_top, shares, yearly_median
from riskatlas.plans.layers import Layers

RECENT_YEAR_SPAN = 10  # "the last ten years": max year - 10 onwards, so eleven years
TOP_TOWNS = 20
TOP_GROWTH = 5
APPROX_ACCURACY = 10000  # percentile_approx accuracy: rank error at most 1/10000
APPROX_DISTINCT_RSD = 0.01

# The kept sales lines as DuckDB SQL over the raw table: the keep rules of
# the cleaning (complete, standard 'A' lines, a decimal price above zero, a
# real calendar date in the strict layout), with the typed price, the
# normalised property type and the year. A common table expression for the
# reference queries below.
KEPT_SALES_SQL = """
WITH stripped AS (
    SELECT *, trim(price, '""" + OUTER_WHITE_SPACE + """') AS price_text,
           upper(trim(property_type, '""" + OUTER_WHITE_SPACE + """')) AS type_label
    FROM price_paid
), kept AS (
    SELECT *, CAST(trunc(TRY_CAST(price_text AS DECIMAL(38, 10))) AS BIGINT) AS price_value,
           try_strptime(date_of_transfer, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS transfer_ts
    FROM stripped
    WHERE price IS NOT NULL AND price <> '' AND postcode IS NOT NULL AND postcode <> ''
      AND date_of_transfer IS NOT NULL AND date_of_transfer <> ''
      AND ppd_category = 'A' AND record_status = 'A'
      AND regexp_full_match(price_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      AND TRY_CAST(price_text AS DECIMAL(38, 10)) > 0
      AND regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
), sales AS (
    SELECT price_value AS price, type_label AS property_type, CAST(year(transfer_ts) AS INTEGER) AS year
    FROM kept WHERE transfer_ts IS NOT NULL
)
"""

# What yearly_prices returns: rows and interpolated median price per year.
YEARLY_PRICES_SQL = KEPT_SALES_SQL + """
SELECT year, COUNT(*) AS transactions, CAST(median(price) AS DOUBLE) AS median_price FROM sales GROUP BY year
"""

# What property_type_shares returns: rows per normalised label and their
# share of all kept rows.
PROPERTY_TYPE_SHARES_SQL = KEPT_SALES_SQL + """
SELECT property_type, COUNT(*) AS sales, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM sales) AS pct
FROM sales WHERE property_type IS NOT NULL GROUP BY property_type
"""

# What describe_price returns: count, mean, sample deviation, min,
# interpolated quartiles and max of the kept prices.
DESCRIBE_PRICE_SQL = KEPT_SALES_SQL + """
SELECT COUNT(price) AS count, AVG(price) AS mean, stddev_samp(price) AS std, CAST(MIN(price) AS DOUBLE) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       CAST(MAX(price) AS DOUBLE) AS max
FROM sales
"""


def ingest_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed sales from raw price-paid lines."""
    return Layers(spark, folder).sales


def sales_quality_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: raw lines and counts of missing, zero and badly typed values."""
    return Layers(spark, folder).quality_log


def summary_of(rows_in: Column, sales: DataFrame) -> DataFrame:
    """One row on an ingest of ``rows_in`` lines that gave the clean ``sales``."""
    out = sales.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.min("date_of_transfer").cast("date").alias("first_transfer"),
        F.max("date_of_transfer").cast("date").alias("last_transfer"),
        F.count_distinct("postcode").alias("distinct_postcodes"),
        F.count_distinct("town_city").alias("distinct_towns"),
    )
    dropped = rows_in - F.col("rows_out")
    return out.select(
        rows_in.alias("rows_in"), "rows_out", dropped.alias("rows_dropped"),
        round_half_even(F.try_divide(dropped.cast("double"), rows_in.cast("double")) * 100.0, 1).alias("pct_dropped"),
        "first_transfer", "last_transfer", "distinct_postcodes", "distinct_towns",
    )


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in and out, share dropped, transfer date range, distinct postcodes and towns."""
    layers = Layers(spark, folder)
    return summary_of(layers.raw_sales.agg(F.count(F.lit(1))).scalar(), layers.sales)


def describe_price(spark: SparkSession, folder: str) -> DataFrame:
    return describe(Layers(spark, folder).sales, "price")


def property_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    return shares(Layers(spark, folder).sales, "property_type", "sales")


def yearly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_median(Layers(spark, folder).sales, ["year"], "price", "transactions", "median_price")


def recent_prices(sales: DataFrame) -> DataFrame:
    """Yearly counts and medians from the latest year minus ten onwards. Of a table that is
    split into folders by year, only the folders of those years are read."""
    latest = sales.agg(F.max("year")).scalar()
    return yearly_median(sales.where(F.col("year") >= latest - RECENT_YEAR_SPAN), ["year"], "price", "transactions", "median_price")


def recent_yearly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return recent_prices(Layers(spark, folder).sales)


def coverage_of_keys(sales: DataFrame) -> DataFrame:
    """Distinct and missing postcodes, and distinct postcode districts."""
    return sales.agg(
        F.count_distinct("postcode").alias("distinct_postcodes"),
        F.sum(F.when(F.col("postcode").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_postcodes"),
        F.count_distinct(postcode_district("postcode")).alias("distinct_districts"),
    )


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_of_keys(Layers(spark, folder).sales)


def towns_by_sales(sales: DataFrame) -> DataFrame:
    """The towns with most sales, ties by name."""
    counts = sales.where(F.col("town_city").isNotNull()).groupBy("town_city").agg(F.count("transaction_id").alias("transactions"))
    return ranked_top(counts, [F.col("transactions").desc(), F.col("town_city").asc()], TOP_TOWNS)


def top_towns(spark: SparkSession, folder: str) -> DataFrame:
    return towns_by_sales(Layers(spark, folder).sales)


def district_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).district_growth


def top_growth_districts(spark: SparkSession, folder: str) -> DataFrame:
    g = Layers(spark, folder).district_growth.select("district", "price_growth_pct")
    return ranked_top(g, [F.col("price_growth_pct").desc(), F.col("district").asc()], TOP_GROWTH)


def postcode_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).postcode_growth


def growth_stats(spark: SparkSession, folder: str) -> DataFrame:
    return growth.growth_stats(Layers(spark, folder).district_growth)


def approx_district_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per postcode district (rank error within 1%)."""
    sales = Layers(spark, folder).sales.withColumn("district", postcode_district("postcode"))
    return sales.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", 0.5, APPROX_ACCURACY).cast("bigint").alias("approx_median"),
    )


def approx_price_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per year (rank error within 1%)."""
    sales = Layers(spark, folder).sales
    q = sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], APPROX_ACCURACY).alias("__q"),
    )
    return q.select("year", "sales", *[F.col("__q")[i].cast("bigint").alias(n) for i, n in
                                       enumerate(("p10", "p50", "p90"))])


def approx_distinct_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per year and an estimate of distinct sold postcodes (HyperLogLog++)."""
    sales = Layers(spark, folder).sales
    return sales.groupBy("year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("postcode", APPROX_DISTINCT_RSD).cast("bigint").alias("approx_postcodes"),
    )


def explore_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Exploration report as long rows (section, item, value): price
    description, property type counts, yearly medians, top towns and postcode
    coverage. The sales are cleaned once for all sections."""
    sales = Layers(spark, folder).report_sales
    desc = describe(sales, "price")
    price = desc.select(F.lit("price").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in desc.columns])))
    types = shares(sales, "property_type", "sales").select(
        F.lit("property_type").alias("section"), F.col("property_type").alias("item"),
        F.col("sales").cast("double").alias("value"))
    years = yearly_median(sales, ["year"], "price", "transactions", "median_price").select(
        F.lit("yearly_median_price").alias("section"), F.col("year").cast("string").alias("item"),
        F.col("median_price").alias("value"))
    towns = towns_by_sales(sales).select(
        F.lit("top_towns").alias("section"), F.col("town_city").alias("item"),
        F.col("transactions").cast("double").alias("value"))
    cov = coverage_of_keys(sales)
    coverage = cov.select(F.lit("coverage").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in cov.columns])))
    return price.unionByName(types).unionByName(years).unionByName(towns).unionByName(coverage)
