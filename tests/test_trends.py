"""Trend jobs against plain Python over the same rows."""

from collections import defaultdict
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from riskatlas.functions.bands import EROSION_RANKS
from riskatlas.operators.climate import heat_days_by_decade
from riskatlas.operators.growth import district_price_growth
from riskatlas.plans import hazards, scores


def test_heat_days_by_decade(spark):
    rows = [(1, m, y, 7, d, None if d == 3 else 300.0 + d + m, "K") for m in (1, 2) for y in (2039, 2040, 2041) for d in (1, 2, 3, 4)]
    cube = spark.createDataFrame([*rows, (2, 1, 2055, 7, 1, None, "K")],
                                 "cell_id long, ensemble_member int, year int, month int, day int, tas float, units string")
    # Day 2 averages 303.5 K, just above 30 degrees; day 1 stays below.
    assert sorted(map(tuple, heat_days_by_decade(cube).collect())) == [(1, 2030, 1, 2, 2.0), (1, 2040, 2, 4, 2.0), (2, 2050, 1, 0, 0.0)]


def test_area_price_volatility(spark, small):
    yearly = defaultdict(list)
    for r in scores.area_yearly_prices(spark, small).collect():
        yearly[r.area_code].append(r.median_price)
    got = scores.area_price_volatility(spark, small).collect()
    assert len(got) == len(yearly) > 0
    for r in got:
        own = yearly[r.area_code]
        assert (r.years, r.min_median, r.max_median) == (len(own), min(own), max(own))
        assert r.volatility_pct == (pytest.approx(100 * stdev(own) / mean(own), abs=1e-9) if len(own) > 1 else None)


def test_erosion_risk_for_both_horizons(spark, small):
    got = hazards.erosion_risk_2105(spark, small)
    first = hazards.erosion_risk_by_postcode(spark, small).select("postcode", F.col("erosion_risk").alias("risk_2055"))
    assert sorted(got.select("postcode", "risk_2055").collect()) == sorted(first.collect())
    assert {r.risk_2105 for r in got.collect()} <= {*EROSION_RANKS, "none"}
    assert got.where("(risk_2055 = 'none') != (risk_2105 = 'none')").count() == 0  # the same zones


def test_growth_from_a_median_of_zero_is_null(spark):
    sales = spark.createDataFrame([("AB1 1AA", 2018, 0), ("AB1 1AA", 2023, 5)], "postcode string, year int, price long")
    assert district_price_growth(sales).first().price_growth_pct is None
