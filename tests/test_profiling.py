import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.operators.profiling import describe, exact_quantiles
from riskatlas.plans.sales import coverage_of_keys, recent_prices, towns_by_sales


def test_quantiles_of_many_distinct_values(spark):
    """Ten million different values, mixed by multiplying."""
    n = 10_000_019
    values = spark.range(n).select(((F.col("id") * 7_654_321) % n).cast("double").alias("v"))
    fractions = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert exact_quantiles(values, fractions) == pytest.approx([q * (n - 1) for q in fractions], rel=1e-15)


@pytest.mark.parametrize("seed", range(4))
def test_quantiles_equal_numpy(spark, seed):
    """Made-up columns: few values often, values far apart, and values that differ in the last digits only."""
    rng = random.Random(seed)
    rows = [rng.choice([5.0, 5.0, rng.gauss(0, 1), 10 ** rng.uniform(-300, 300), 1e15 + rng.randrange(9), -1.7e308, 1.7e308][:3 + 2 * seed]) for _ in range(500)]
    fractions = [0.1, 0.25, 0.5, 0.75]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in [*rows, None, float("nan")]], "v double"), fractions)
    ranked = np.sort(rows)
    for q, value in zip(fractions, got, strict=True):
        place = q * (len(rows) - 1)
        low, high = ranked[int(place)], ranked[int(np.ceil(place))]
        assert value == pytest.approx(low * (1 - place % 1) + high * (place % 1) if low != high else low, rel=1e-12)


def test_description_of_few_rows(spark):
    assert tuple(describe(spark.createDataFrame([], "price long"), "price").first()) == (0, *[None] * 7)
    assert tuple(describe(spark.createDataFrame([(4,), (None,)], "price long"), "price").first()) == (1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)


def test_recent_years_read_their_folders_only(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="riskatlas-years-"), "sales")
    rows = [(100 * year + k, year) for year in range(2000, 2025) for k in range(3)]
    spark.createDataFrame(rows, "price long, year int").repartition(1).write.partitionBy("year").parquet(path)
    recent = recent_prices(spark.read.parquet(path))
    assert sorted(tuple(r) for r in recent.collect()) == [(year, 3, 100.0 * year + 1) for year in range(2014, 2025)]
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year[^\]]*>=", plan)


def test_towns_and_coverage(spark):
    rows = [(str(k), town, code) for k, (town, code) in enumerate(
        [("Bath", "BA1 1AA"), ("Bath", "BA1 1AA"), ("Ayr", "KA7 1AA"), ("Ayr", None), ("Deal", "CT14 6AA"), (None, "BA1 2BB")])]
    sales = spark.createDataFrame(rows, "transaction_id string, town_city string, postcode string")
    assert [tuple(r) for r in towns_by_sales(sales).orderBy("rank").collect()] == [("Ayr", 2, 1), ("Bath", 2, 2), ("Deal", 1, 3)]
    assert tuple(coverage_of_keys(sales).first()) == (4, 1, 3)
