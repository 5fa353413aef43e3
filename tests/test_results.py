"""Results of the reporting jobs, recomputed row by row in plain Python from the tables and layers that they stand on."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from riskatlas.functions.geometry import from_geojson
from riskatlas.functions.numbers import parse_double
from riskatlas.operators.polygons import dedupe_copies
from riskatlas.plans import hazards, heat, migration, sales, scores
from riskatlas.plans.layers import Layers, first_column


@pytest.fixture(scope="module")
def rows(spark, medium):
    """Rows of a job as dictionaries, computed once; a name stands for a raw table."""
    @cache
    def of(job):
        table = spark.read.parquet(f"{medium}/{job}.parquet") if isinstance(job, str) else job(spark, medium)
        return [r.asDict() for r in table.collect()]

    return of


def by(rows, key):
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def rounded(value, places, how=ROUND_HALF_EVEN):
    value = Fraction(value)
    scaled = Decimal(value.numerator) / Decimal(value.denominator)
    return float(scaled.quantize(Decimal(1).scaleb(-places), how))


def shares(rows, label, count):
    n = Counter(r[label] for r in rows)
    return {(k, v, v / len(rows) * 100) for k, v in n.items() if k is not None}, (label, count, "pct")


def quantile(values, q):
    values, at = sorted(values), q * (len(values) - 1)
    low = values[int(at)]
    return low + (values[min(int(at) + 1, len(values) - 1)] - low) * (at - int(at))


def test_highest_flood_zone(rows):
    rank = lambda label: {"FZ3": (0, ""), "FZ2": (1, "")}.get(label, (2, label))
    zones = defaultdict(set)
    for r in rows(hazards.point_in_flood_polygons):
        if r["flood_zone"] is not None:
            zones[r["postcode"]].add(r["flood_zone"])
    want = {(p["postcode"], p["x"], p["y"], min(zones[p["postcode"]], key=rank, default="none")) for p in rows(hazards.locate_postcodes)}
    got = rows(hazards.flood_risk_by_postcode)
    assert {tuple(r[c] for c in ("postcode", "x", "y", "flood_zone")) for r in got} == want and len({z for *_, z in want}) >= 3
    expected, columns = shares(got, "flood_zone", "postcodes")
    assert {tuple(r[c] for c in columns) for r in rows(hazards.flood_zone_shares)} == expected


def test_highest_erosion_band(spark, medium, rows):
    """Points tested against every zone, one edge at a time."""
    zones = [(r.erosion_risk, r.geometry) for r in Layers(spark, medium).erosion_zones.select("erosion_risk", "geometry").collect()]
    boxed = [(label, shape, *(f(v[c] for part in shape for ring in part for v in ring) for c in "xy" for f in (min, max))) for label, shape in zones if shape]

    def inside(x, y, shape):
        odd = False
        for part in shape:
            for ring in part:
                for a, b in zip(ring, ring[1:], strict=False):
                    odd ^= (a["y"] > y) != (b["y"] > y) and x < (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return odd

    order = ["critical", "high", "medium", "low", "unknown", "none"]
    want = {}
    for p in rows(hazards.locate_postcodes):
        x, y = p["x"], p["y"]
        found = [label for label, shape, x0, x1, y0, y1 in boxed if x0 < x < x1 and y0 < y < y1 and inside(x, y, shape)]
        want[p["postcode"]] = (min(found, key=order.index, default="none"), len(found))
    got = {r["postcode"]: (r["erosion_risk"], r["matched_zones"]) for r in rows(hazards.erosion_risk_by_postcode)}
    assert got == want and len(set(want.values())) > 2


def test_merged_layers_bounds_and_postcode_scores(rows):
    erosion, moves, growth = (by(rows(job), "postcode") for job in (hazards.erosion_risk_by_postcode, migration.migration_by_postcode, sales.postcode_price_growth))
    flood_penalty, erosion_penalty = {"FZ3": 1.0, "FZ2": 0.5}, {"critical": 1.0, "high": 0.75, "medium": 0.5, "low": 0.25}
    merged = by(rows(scores.merged_layers), "postcode")
    assert merged.keys() == {r["postcode"] for r in rows(hazards.locate_postcodes)}
    for r in rows(hazards.flood_risk_by_postcode):
        p = r["postcode"]
        assert merged[p] == {"postcode": p, "flood_zone": r["flood_zone"], "flood_penalty": flood_penalty.get(r["flood_zone"], 0.0), "erosion_risk": erosion[p]["erosion_risk"],
                             "erosion_penalty": erosion_penalty.get(erosion[p]["erosion_risk"], 0.0), "net_migration_rate": moves[p]["net_migration_rate"] or 0.0,
                             "price_growth_pct": growth.get(p, {}).get("price_growth_pct") or 0.0}
    rates, growths = ([r[c] for r in merged.values()] for c in ("net_migration_rate", "price_growth_pct"))
    p5, p95 = quantile(growths, 0.05), quantile(growths, 0.95)
    [bounds] = rows(scores.growth_clip_bounds)
    assert [bounds[c] for c in ("p5", "p95", "min_rate", "max_rate")] == pytest.approx([p5, p95, min(rates), max(rates)])
    clipped = {p: min(max(r["price_growth_pct"], p5), p95) for p, r in merged.items()}
    scale = lambda v, values: (v - min(values)) / (max(values) - min(values))
    low, high = [min(rates), max(rates)], [min(clipped.values()), max(clipped.values())]
    for r in rows(scores.postcode_scores):
        m = merged[r["postcode"]]
        score = 25 * (1 - m["flood_penalty"]) + 20 * (1 - m["erosion_penalty"]) + 20 * scale(m["net_migration_rate"], low) + 20 * scale(clipped[r["postcode"]], high) + 7.5
        assert abs(r["climate_score"] - score) <= 0.05 + 1e-9 and round(r["climate_score"], 1) == r["climate_score"]


def test_area_scores_rankings_and_breakdown(rows):
    area_of = {r["postcode"]: r["area_code"] for r in rows(hazards.assign_area)}
    members = defaultdict(list)
    for r in rows(scores.postcode_scores):
        members[area_of[r["postcode"]]].append(r)
    areas = by(rows(scores.area_scores), "area_code")
    assert {(c, a["area_name"]) for c, a in areas.items()} == {(r["LAD23CD"], r["LAD23NM"]) for r in rows("area_boundaries")}
    bands = [(75, "A — Very Attractive"), (60, "B — Attractive"), (45, "C — Average"), (30, "D — At Risk"), (-1, "E — High Risk")]
    for code, a in areas.items():
        own = members.get(code)
        if own is None:
            assert {a[c] for c in a if c not in ("area_code", "area_name")} == {None}
            continue
        mean = rounded(Fraction(sum(round(10 * r["climate_score"]) for r in own), 10 * len(own)), 2)
        assert (a["climate_score"], a["postcode_count"], a["score_band"]) == (mean, len(own), next(b for least, b in bands if mean >= least))
        for c in ("flood_score", "erosion_score", "migration_score", "price_score"):
            assert a[c] == pytest.approx(fmean(r[c] for r in own), abs=0.005 + 1e-9) and round(a[c], 2) == a[c]
    scored = [a for a in areas.values() if a["climate_score"] is not None]
    for job, k, sides in ((scores.rank_areas, 10, ("top", "bottom")), (scores.score_extremes, 15, ("best", "worst"))):
        want = [(side, a["area_code"], a["area_name"], a["climate_score"], n) for side, sign in zip(sides, (-1, 1), strict=True)
                for n, a in enumerate(sorted(scored, key=lambda a: (sign * a["climate_score"], a["area_code"]))[:k], 1)]
        assert {tuple(r[c] for c in ("side", "area_code", "area_name", "climate_score", "rank")) for r in rows(job)} == set(want)
    expected, columns = shares(list(areas.values()), "score_band", "areas")
    assert {tuple(r[c] for c in columns) for r in rows(scores.score_band_shares)} == expected
    for r in rows(scores.factor_breakdown):
        a = areas[r["area_code"]]
        assert r["score"] == (None if a["climate_score"] is None else rounded(Fraction(str(a["climate_score"])), 1, ROUND_HALF_UP)) and r["score_band"] == a["score_band"]
        assert [r[f"{c}_pct"] for c in ("flood", "erosion", "migration", "price")] == [
            50 if a[f"{c}_score"] is None else round(100 * a[f"{c}_score"]) for c in ("flood", "erosion", "migration", "price")]


def test_flood_safety_and_heat_by_area(rows):
    area_of = {r["postcode"]: r["area_code"] for r in rows(hazards.assign_area)}
    halves, warm = defaultdict(list), defaultdict(list)
    for r in rows(hazards.flood_risk_by_postcode):
        halves[area_of[r["postcode"]]].append({"FZ3": 0, "FZ2": 1}.get(r["flood_zone"], 2))
    for r in rows(heat.heat_risk_by_postcode):
        warm[area_of[r["postcode"]], r["heat_risk"]].append(r["heat_days_per_year"])
    safe = sorted((-rounded(Fraction(sum(v), 2 * len(v)), 2), code, len(v)) for code, v in halves.items() if code)
    assert {(r["area_code"], r["postcodes"], r["mean_flood_score"], r["rank"]) for r in rows(scores.area_flood_safety)} == {(c, n, -m, k) for k, (m, c, n) in enumerate(safe, 1)}
    hot = {(r["area_code"], r["heat_risk"]): (r["postcodes"], r["mean_heat_days"]) for r in rows(heat.hot_postcodes_by_area)}
    assert hot == {k: (len(v), pytest.approx(fmean(v))) for k, v in warm.items() if k[0]}
    cells = by(rows(heat.heat_days_by_cell), "cell_id")
    near = by(rows(heat.nearest_cell), "postcode")
    for r in rows(heat.heat_risk_by_postcode):
        cell = cells[near[r["postcode"]]["cell_id"]]
        assert (r["distance_m"], r["heat_days_per_year"], r["heat_risk"]) == (near[r["postcode"]]["distance_m"], cell["heat_days_per_year"], cell["heat_risk"])


def test_migration_of_postcodes_and_extremes(rows):
    net = by(rows(migration.net_migration_by_area), "area_code")
    got = rows(migration.migration_by_postcode)
    for r in got:
        a = net.get(r["area_code"], {"net_migration": None, "net_migration_rate": None, "migration_trend": "unknown"})
        assert all(r[c] == a[c] for c in ("net_migration", "net_migration_rate", "migration_trend"))
    assert {r["postcode"]: r["area_code"] for r in got} == {r["postcode"]: r["area_code"] for r in rows(hazards.assign_area)}
    expected, columns = shares(got, "migration_trend", "postcodes")
    assert {tuple(r[c] for c in columns) for r in rows(migration.migration_trend_shares)} == expected
    want = {(side, r["la_code"], r["net"], k) for side, sign in (("top", -1), ("bottom", 1))
            for k, r in enumerate(sorted(rows(migration.flow_totals), key=lambda r: (sign * r["net"], r["la_code"]))[:10], 1)}
    assert {tuple(r[c] for c in ("side", "la_code", "net", "rank")) for r in rows(migration.flow_extremes)} == want


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_quality_log_and_ingest_summary(rows):
    want = defaultdict(Counter)
    for r in rows("price_paid"):
        want[r["source_file"]].update(rows_in=1, null_price=not r["price"], null_postcode=not r["postcode"], null_date=not r["date_of_transfer"],
                                      zero_price=number(r["price"]) == 0, bad_property_type=r["property_type"] not in ("D", "S", "T", "F", "O"))
    log = by(rows(sales.sales_quality_log), "source_file")
    assert {k: {c: v for c, v in r.items() if c != "source_file"} for k, r in log.items()} == {k: dict(v) for k, v in want.items()}
    clean, lines = rows(sales.ingest_price_paid), len(rows("price_paid"))
    dates = [r["date_of_transfer"] for r in clean]
    day = lambda d: d.date() if hasattr(d, "date") else d
    [got] = rows(sales.ingest_summary)
    assert got == {"rows_in": lines, "rows_out": len(clean), "rows_dropped": lines - len(clean), "pct_dropped": rounded(Fraction(100 * (lines - len(clean)), lines), 1),
                   "first_transfer": day(min(dates)), "last_transfer": day(max(dates)), "distinct_postcodes": len({r["postcode"] for r in clean} - {None}),
                   "distinct_towns": len({r["town_city"] for r in clean} - {None})}
    best = sorted(rows(sales.district_price_growth), key=lambda r: (-r["price_growth_pct"], r["district"]))[:5]
    assert {(r["district"], r["price_growth_pct"], r["rank"]) for r in rows(sales.top_growth_districts)} == {(r["district"], r["price_growth_pct"], k) for k, r in enumerate(best, 1)}


def test_layers_and_spine_figures(rows):
    spine, points = rows(hazards.locate_postcodes), by(rows(hazards.project_directory_points), "postcode")
    sold = {r["postcode"] for r in rows(sales.ingest_price_paid)} - {None}
    assert {r["postcode"]: r for r in spine} == {p: r for p, r in points.items() if p in sold} and len(spine) < len(points)
    fetched, kept = Counter(r["layer"] for r in rows("flood_features")), Counter(r["layer"] for r in rows(hazards.ingest_flood_zones))
    assert {(r["layer"], r["fetched"], r["kept"], r["removed"]) for r in rows(hazards.flood_feature_dedup_counts)} == {(k, n, kept[k], n - kept[k]) for k, n in fetched.items()}
    extent = by(rows(hazards.layer_extents), "layer")
    assert extent["postcodes"] == {"layer": "postcodes", "items": len(spine), "min_x": min(r["x"] for r in spine), "max_x": max(r["x"] for r in spine),
                                   "min_y": min(r["y"] for r in spine), "max_y": max(r["y"] for r in spine)}
    assert {k: r["items"] for k, r in extent.items() if k != "postcodes"} == {"flood": len(rows("flood_features")), "erosion": len(rows("erosion_zones")), "areas": len(rows("area_boundaries"))}
    metres = [r["erosion_metres"] for r in rows(hazards.ingest_erosion_zones)]
    known = [m for m in metres if m is not None]
    [stats] = rows(hazards.erosion_metres_stats)
    assert stats == {"zones": len(metres), "missing": len(metres) - len(known), "min_metres": min(known), "max_metres": max(known),
                     "mean_metres": pytest.approx(fmean(known)), "median_metres": median(known)}
    codes = {r["la_code"] for r in rows(migration.flow_totals)}
    [figures] = rows(scores.spine_diagnostics)
    assert figures == {"spine_postcodes": len(spine), "unlocated_sold_postcodes": len(sold - {r["postcode"] for r in spine}),
                       "unassigned_postcodes": sum(r["area_code"] is None for r in rows(hazards.assign_area)),
                       "areas_without_flows": sum(r["LAD23CD"] not in codes for r in rows("area_boundaries")),
                       "max_cell_distance_m": max(r["distance_m"] for r in rows(heat.nearest_cell))}


def test_copies_of_a_feature_keep_the_smallest_id_and_box(spark):
    """Made-up features: the same triangle from several boxes, and one that differs in a coordinate."""
    shape = lambda x: f'{{"type": "Polygon", "coordinates": [[[{x}, 0], [4, 0], [4, 4], [{x}, 0]]]}}'
    made = [("b", "zone_2", "box_1", shape(0)), ("a", "zone_2", "box_10", shape(0)), ("a", "zone_2", "box_9", shape("-0.0")), ("c", "zone_3", "box_1", shape(0)), ("d", "zone_2", "box_2", shape(1))]
    features = spark.createDataFrame(made, "feature_id string, layer string, region string, shape string").withColumn("geometry", from_geojson("shape")).drop("shape")
    got = {(r.feature_id, r.layer, r.region) for r in dedupe_copies(features, ["layer"]).collect()}
    assert got == {("a", "zone_2", "box_9"), ("c", "zone_3", "box_1"), ("d", "zone_2", "box_2")}
    assert [r[0] for r in spark.createDataFrame([(" 7.5 ",), ("n/a",), ("",), (None,)], "t string").select(parse_double(F.col("t"))).collect()] == [7.5, None, None, None]


def test_code_and_name_columns_are_found_in_any_letter_case():
    assert first_column(["fid", "lad23nmw", "lad23nm", "lad23cd"], "CD") == "lad23cd"
    assert first_column(["fid", "lad23nmw", "lad23nm", "lad23cd"], "NM", exclude_suffix="NMW") == "lad23nm"
    with pytest.raises(ValueError, match="CD"):
        first_column(["fid"], "CD")
