from pyspark.sql import functions as F

from riskatlas.operators.flows import flow_totals
from riskatlas.operators.growth import district_price_growth, postcode_price_growth
from riskatlas.operators.scoring import clip_bounds, postcode_scores


def test_net_flows_example(spark):
    flows = spark.createDataFrame([("A", "B", 3.0), ("B", "A", 1.0), ("C", "A", 2.0), ("A", None, None)],
                                  "outla string, inla string, moves double")
    got = {r.la_code: (r.net, r.rate) for r in flow_totals(flows).collect()}
    assert got == {"A": (0.0, 0.0), "B": (2.0, 50.0), "C": (-2.0, -100.0)}


def test_growth_and_imputation(spark):
    sales = spark.createDataFrame([
        ("AB1 1AA", 2017, 100), ("AB1 1AB", 2019, 200), ("AB1 1AA", 2023, 180),
        ("CD2 2BB", 2023, 500), ("123", 2023, 1),
    ], "postcode string, year int, price bigint")
    growth = district_price_growth(sales)
    assert [(r.district, r.price_growth_pct) for r in growth.collect()] == [("AB1", 20.0)]
    got = {r.postcode: (r.price_growth_pct, r.imputed) for r in postcode_price_growth(sales, growth).collect()}
    assert got == {"AB1 1AA": (20.0, False), "AB1 1AB": (20.0, False), "CD2 2BB": (20.0, True), "123": (20.0, True)}


def merged(spark, rows):
    return spark.createDataFrame(rows, "postcode string, flood_zone string, flood_penalty double, erosion_risk string, "
                                       "erosion_penalty double, net_migration_rate double, price_growth_pct double")


def test_clip_bounds_interpolate(spark):
    rows = [(str(i), "none", 0.0, "none", 0.0, 1.0, g) for i, g in enumerate([1.0, 2.0, 4.0, 8.0, 30.0, 31.0])]
    b = clip_bounds(merged(spark, rows)).first()
    assert (b.p5, b.p95) == (1.25, 30.75)


def test_score_range_and_constant_columns(spark):
    rows = [("best", "none", 0.0, "none", 0.0, 10.0, 50.0), ("worst", "FZ3", 1.0, "critical", 1.0, -10.0, -50.0),
            ("mid", "FZ2", 0.5, "low", 0.25, 0.0, 0.0)]
    got = {r.postcode: r for r in postcode_scores(merged(spark, rows)).collect()}
    assert got["best"].climate_score == 92.5 and got["worst"].climate_score == 7.5
    const = [(str(i), "none", 0.0, "none", 0.0, 3.0, 5.0) for i in range(3)]
    for r in postcode_scores(merged(spark, const)).collect():
        assert r.migration_score == 0.0 and r.price_score == 0.0


def test_weights_are_checked(spark):
    import pytest
    with pytest.raises(ValueError):
        postcode_scores(merged(spark, [("a", "none", 0.0, "none", 0.0, 0.0, 0.0)]),
                        weights={"flood": 0.5, "erosion": 0.5, "migration": 0.5, "price": 0.0, "heat": 0.0})
