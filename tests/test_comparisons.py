"""Comparing jobs against plain Python over the layers they start from."""

import tempfile
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from riskatlas.functions.text import postcode_district
from riskatlas.operators.climate import cube_from_slices, ensemble_daily_means
from riskatlas.plans import hazards, heat, market, sales, scores


@pytest.fixture(scope="module")
def clean(spark, medium):
    return sales.ingest_price_paid(spark, medium).withColumn("area", postcode_district("postcode")).collect()


@pytest.fixture(scope="module")
def zones(spark, medium):
    return {r.postcode: r.flood_zone for r in hazards.flood_risk_by_postcode(spark, medium).collect()}


def test_flood_price_gap(spark, medium, clean, zones):
    groups = defaultdict(lambda: {"FZ3": [], "none": []})
    for r in clean:
        if zones.get(r.postcode) in ("FZ3", "none") and r.area and r.property_type:
            groups[r.year, r.area, r.property_type][zones[r.postcode]].append(r.price)
    want = defaultdict(list)
    for (year, *_), g in groups.items():
        if g["FZ3"] and g["none"] and median(g["none"]) > 0:
            want[year].append((len(g["FZ3"]), 100 * (median(g["FZ3"]) / median(g["none"]) - 1)))
    got = {r.year: r for r in market.flood_price_gap(spark, medium).collect()}
    assert got.keys() == want.keys() and want
    for year, found in want.items():
        n = sum(k for k, _ in found)
        assert (got[year].groups, got[year].flooded_sales) == (len(found), n)
        assert got[year].gap_pct == pytest.approx(sum(k * gap for k, gap in found) / n)


def test_yearly_prices_by_flood_zone(spark, medium, clean, zones):
    want = defaultdict(list)
    for r in clean:
        if r.postcode in zones:
            want[zones[r.postcode], r.year].append(r.price)
    got = {(r.flood_zone, r.year): (r.sales, r.median_price) for r in scores.flood_zone_yearly_prices(spark, medium).collect()}
    assert got == {k: (len(v), median(v)) for k, v in want.items()}


def test_matched_home_growth(spark, medium, clean):
    homes = defaultdict(lambda: ([], []))
    for r in clean:
        for k, years in enumerate((range(2017, 2020), range(2022, 2025))):
            if r.year in years and r.area:
                homes[r.area, r.postcode, r.paon.strip().upper(), (r.saon or "").strip().upper()][k].append(r.price)
    want = defaultdict(list)
    for (area, *_), (before, after) in homes.items():
        if before and after and median(before) > 0:
            want[area].append(100 * (median(after) / median(before) - 1))
    got = {r.district: r for r in market.matched_home_growth(spark, medium).collect()}
    assert {k: r.homes for k, r in got.items()} == {k: len(v) for k, v in want.items()} and want
    assert all(got[k].matched_growth_pct == pytest.approx(median(v)) for k, v in want.items())
    assert all(r.district_growth_pct is not None for r in got.values())


def test_slices_become_cells(spark):
    rows = [([1.0, 2.0, 3.0], [50.0, 51.0], [300.0, 301.0, None, 303.0, 304.0, 305.0], [302.0, None, None, 303.0, 304.0, 305.0])]
    slices = spark.createDataFrame(rows, "grid_longitude array<double>, grid_latitude array<double>, tas_01 array<float>, tas_04 array<float>")
    cube = cube_from_slices(slices.selectExpr("*", "2050 as year", "7 as month", "1 as day", "'K' as units"))
    got = {tuple(r.cell_id): (r.members, r.mean_c and round(r.mean_c + 273.15, 6)) for r in ensemble_daily_means(cube).collect()}
    assert got == {(50.0, 1.0): (2, 301.0), (50.0, 2.0): (1, 301.0), (50.0, 3.0): (0, None),
                   (51.0, 1.0): (2, 303.0), (51.0, 2.0): (2, 304.0), (51.0, 3.0): (2, 305.0)}


def test_areas_with_heat_and_without_a_factor(spark, small):
    areas = {r.area_code: r for r in scores.area_scores(spark, small).collect() if r.climate_score is not None}
    weights = {"flood": 25, "erosion": 20, "migration": 20, "price": 20}

    def ranks(left_out=None):
        blend = {a: sum(w * round(100 * r[f"{f}_score"]) for f, w in weights.items() if f != left_out) for a, r in areas.items()}
        return {a: k for k, a in enumerate(sorted(areas, key=lambda a: (-blend[a], a)), 1)}

    base, without = ranks(), {f: ranks(f) for f in weights}
    got = {r.area_code: tuple(r)[1:] for r in scores.area_rank_sensitivity(spark, small).collect()}
    assert got == {a: (base[a], min(w[a] for w in without.values()), max(w[a] for w in without.values()),
                       max(weights, key=lambda f: abs(without[f][a] - base[a]))) for a in areas}

    heated = scores.area_heat_effect(spark, small).collect()
    assert {r.area_code: r.published_score for r in heated} == {a: r.climate_score for a, r in areas.items()}
    # Heat weighs 15 of 100 points; both scores are rounded.
    assert all(r.new_score - r.published_score == pytest.approx(15 * (r.heat_score - 0.5), abs=0.12) for r in heated)
    assert [r.area_code for r in sorted(heated, key=lambda r: r.new_rank)] == [
        r.area_code for r in sorted(heated, key=lambda r: (-r.new_score, r.area_code))]


def test_flood_zone_by_layer_and_gridded_heat_cover_the_spine(spark, small):
    spine = hazards.locate_postcodes(spark, small).count()
    by_layer = hazards.flood_zone_by_layer(spark, small)
    assert by_layer.count() == spine
    # A sent label never ranks a postcode outside every polygon.
    assert by_layer.where("layer_zone = 'none' and sent_zone != 'none'").count() == 0
    out = tempfile.mkdtemp(prefix="riskatlas-heat-") + "/cells"
    gridded = heat.gridded_heat_by_postcode(spark, small, out)
    assert {r.heat_days_per_year for r in gridded.collect()} <= {r.heat_days_per_year for r in spark.read.parquet(out).collect()} | {None}
    assert gridded.count() == spine and gridded.where(F.col("distance_m").isNull()).count() == 0


def test_score_changes_between_two_runs(spark, small):
    out = tempfile.mkdtemp(prefix="riskatlas-changes-")
    got = scores.postcode_score_changes(spark, small, f"{out}/a").collect()
    later = {r.postcode: r.climate_score for r in scores.postcode_scores(spark, small).collect()}
    assert {r.postcode: r.climate_score for r in spark.read.parquet(f"{out}/a/later").collect()} == later
    assert got and all(r.later_score == later[r.postcode] and r.earlier_band != r.later_band for r in got)
    assert all(r.change == pytest.approx(r.later_score - r.earlier_score, abs=0.01) for r in got)
    assert scores.postcode_score_changes(spark, small, f"{out}/b", last_file="pp-9999-12.csv").count() == 0
