import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskatlas.functions import geometry as G
from riskatlas.operators import spatial
from riskatlas.operators.spatial import nearest_join, point_in_polygon_join
from riskatlas.plans.layers import Layers

SHELL = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
HOLE = [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]
ISLAND = [[20, 20], [24, 20], [22, 24], [20, 20]]


def polygons(spark, shapes):
    rows = [(k, json.dumps(g)) for k, g in shapes.items()]
    return spark.createDataFrame(rows, "pid string, gj string").select("pid", G.from_geojson("gj").alias("geometry"))


def matches(spark, pts, polys, cell):
    df = spark.createDataFrame(pts, "name string, x double, y double")
    out = point_in_polygon_join(df, polys, ["pid"], cell_size=cell)
    return sorted((r.name, r.pid) for r in out.collect())


def test_boundaries_holes_and_parts(spark):
    polys = polygons(spark, {"p": {"type": "MultiPolygon", "coordinates": [[SHELL, HOLE], [ISLAND]]}})
    pts = [("edge", 10.0, 5.0), ("vertex", 0.0, 0.0), ("hole", 5.0, 5.0), ("hole_edge", 4.0, 5.0),
           ("inside", 2.0, 2.0), ("island", 22.0, 21.0), ("level_with_vertex", 1.0, 4.0),
           ("outside", 15.0, 5.0), ("island_vertex_level", 21.0, 20.0)]
    for cell in (3.0, 5.0, 100.0):  # cell borders at 5 and 10 fall on edges and points
        assert matches(spark, pts, polys, cell) == [("inside", "p"), ("island", "p"), ("level_with_vertex", "p")]


def test_point_on_cell_border_matches_once(spark):
    polys = polygons(spark, {"p": {"type": "Polygon", "coordinates": [SHELL]}})
    assert matches(spark, [("border", 5.0, 5.0)], polys, 5.0) == [("border", "p")]


def _even_odd(px, py, geom):
    """Brute-force reference: a point is inside when some part has odd crossings
    and it lies on no edge."""
    odd_part, on_edge = False, False
    for part in geom:
        crossings = 0
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    on_edge = True
                if (y1 > py) != (y2 > py) and x1 + (py - y1) * (x2 - x1) / (y2 - y1) > px:
                    crossings += 1
        odd_part |= crossings % 2 == 1
    return odd_part and not on_edge


def test_flood_pairs_equal_brute_force(spark, medium):
    layers = Layers(spark, medium, materialize=False)
    polys = [(r.feature_id, [[[(v.x, v.y) for v in ring] for ring in part] for part in r.geometry])
             for r in layers.flood_zones.select("feature_id", "geometry").collect()]
    pts = [(r.postcode, r.x, r.y) for r in layers.spine.collect()]
    expected = sorted((pc, fid) for pc, x, y in pts for fid, g in polys if _even_odd(x, y, g))
    got = sorted((r.postcode, r.feature_id) for r in layers.flood_pairs.collect())
    assert got == expected and len(got) > 0


def test_area_assignment_equals_brute_force(spark, medium):
    layers = Layers(spark, medium, materialize=False)
    areas = [(r.area_code, [[[(v.x, v.y) for v in ring] for ring in part] for part in r.geometry])
             for r in layers.areas.select("area_code", "geometry").collect()]
    pts = [(r.postcode, r.x, r.y) for r in layers.spine.collect()]
    expected = {}
    for pc, x, y in pts:
        inside = sorted(code for code, g in areas if _even_odd(x, y, g))
        expected[pc] = inside[0] if inside else None
    got = {r.postcode: r.area_code for r in layers.assignment.collect()}
    assert got == expected


def test_nearest_far_target_and_ties(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 100.0, 0.0), ("c", 5e5, 5e5)], "pk string, x double, y double")
    # "b" is equidistant from targets 7 and 3: the smaller id wins. "c" is far from everything.
    targets = spark.createDataFrame([(7, 100.0, 10.0), (3, 100.0, -10.0), (9, 1.0, 1.0)],
                                    "tk long, x double, y double")
    got = {r.pk: (r.tk, r.distance_m) for r in nearest_join(points, targets, "pk", "tk", base_cell=50.0).collect()}
    assert got["a"] == (9, math.sqrt(2))
    assert got["b"] == (3, 10.0)
    assert got["c"][0] == 7


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    p = rng.uniform(0, 1e5, size=(300, 2))
    t = np.vstack([rng.uniform(0, 1e5, size=(25, 2)), rng.uniform(9e5, 1e6, size=(5, 2))])
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(p)], "pk long, x double, y double")
    targets = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(t)], "tk long, x double, y double")
    got = {r.pk: r.tk for r in nearest_join(points, targets, "pk", "tk", base_cell=2000.0).collect()}
    d2 = ((p[:, None, :] - t[None, :, :]) ** 2).sum(axis=2)
    assert got == {i: int(np.argmin(d2[i])) for i in range(len(p))}


def test_nearest_cell_has_every_spine_postcode(spark, medium):
    layers = Layers(spark, medium, materialize=False)
    got = layers.nearest_cell
    assert got.count() == layers.spine.count()
    assert got.where(F.col("cell_id").isNull()).count() == 0


def test_polygon_of_thousands_of_parts(spark):
    parts = [[[[x, y], [x + 6, y], [x + 6, y + 6], [x, y + 6], [x, y]]] for x in range(0, 600, 10) for y in range(0, 600, 10)]
    polys = polygons(spark, {"p": {"type": "MultiPolygon", "coordinates": parts}})
    pts = [(f"{x},{y}", float(x), float(y)) for x in range(-3, 610, 7) for y in range(1, 610, 11)]
    inside = sorted((n, "p") for n, x, y in pts if 0 < x < 596 and y < 596 and 0 < x % 10 < 6 and 0 < y % 10 < 6)
    assert matches(spark, pts, polys, 50.0) == inside


def test_points_of_a_crowded_cell_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spatial, "POINTS_AT_ONCE", 50)
    pts = [(f"{x},{y}", x / 4, y / 4) for x in range(-4, 48) for y in range(-4, 48)] + [("nowhere", None, 1.0)]
    df = spark.createDataFrame(pts, "name string, x double, y double")
    blocks = [len(r[0]) for r in spatial.point_blocks(df, "x", "y", 100.0).select("__points").collect()]
    assert max(blocks) == 50 and sum(blocks) == len(pts) - 1
    shapes = {f"p{k}": {"type": "Polygon", "coordinates": [[[a + k / 10, b] for a, b in SHELL], HOLE]} for k in range(20)}
    expected = sorted((n, f"p{k}") for n, x, y in pts[:-1] for k in range(20)
                      if _even_odd(x, y, [[[(a, b) for a, b in ring] for ring in shapes[f"p{k}"]["coordinates"]]]))
    assert matches(spark, pts, polygons(spark, shapes), 100.0) == expected


def test_only_points_within_a_polygons_width_and_height_are_tested(spark, monkeypatch):
    polys = polygons(spark, {"p": {"type": "Polygon", "coordinates": [[[50, 0], [60, 0], [60, 10], [50, 10], [50, 0]]]}})
    df = spark.createDataFrame([("left", 5.0, 5.0), ("right", 95.0, 5.0), ("above", 55.0, 50.0), ("inside", 55.0, 5.0)], "name string, x double, y double")
    cells = spatial.polygon_cells(polys, ["pid"], "geometry", 100.0)
    pairs = spatial.point_blocks(df, "x", "y", 100.0).join(cells, ["cx", "cy"]).toArrow().to_batches()
    tested, exact = [], spatial.strictly_inside
    monkeypatch.setattr(spatial, "strictly_inside", lambda *a: tested.extend(a[-2]) or exact(*a))
    found = [r for batch in spatial._matches(pairs, ["pid"], ["name", "x", "y", "pid"]) for r in batch.to_pylist()]
    assert [(r["name"], r["pid"]) for r in found] == [("inside", "p")]
    assert tested == [55.0]


def crowded(spark):
    """A grid of points, and squares that overlap in most places, with a letter each."""
    pts = spark.createDataFrame([(f"{x},{y}", x / 2, y / 2) for x in range(-4, 48) for y in range(-4, 48)] + [("nowhere", None, 1.0)],
                                "name string, x double, y double")
    shapes = {f"{'cab'[k % 3]}{k:03}": {"type": "Polygon", "coordinates": [[[a + k % 10, b + k % 7] for a, b in SHELL]]} for k in range(300)}
    return pts, polygons(spark, shapes).withColumn("letter", F.substring("pid", 1, 1))


def test_each_point_gets_the_first_of_its_polygons(spark):
    pts, polys = crowded(spark)
    every = point_in_polygon_join(pts, polys, ["pid", "letter"], cell_size=7.0)
    best = {r.name: r.pid for r in every.groupBy("name").agg(F.max_by("pid", F.struct("letter", "pid")).alias("pid")).collect()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for rows in ("7", "10000"):  # a cell's rows in many batches, and many cells in one
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            first = point_in_polygon_join(pts, polys, ["pid", "letter"], cell_size=7.0, first_by=[F.desc("letter"), F.desc("pid")]).collect()
            assert {r.name: r.pid for r in first} == best and len(first) == len(best) > 500
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_points_found_in_a_polygon_are_tested_no_more(spark, monkeypatch):
    pts, polys = crowded(spark)
    pts = pts.where("x >= 0 and y >= 0")
    cell = [spatial.placed_points(pts, "x", "y", 100.0).toArrow(), spatial.polygon_cells(polys, ["pid"], "geometry", 100.0).toArrow()]
    batches = pa.concat_tables(cell, promote_options="default").combine_chunks().to_batches()
    tested, exact = [], spatial.strictly_inside
    monkeypatch.setattr(spatial, "strictly_inside", lambda *a: tested.extend(a[-2]) or exact(*a))
    found = sum(b.num_rows for b in spatial._first_matches(batches, ["pid"], ["name", "x", "y", "pid"]))
    pairs = point_in_polygon_join(pts, polys, ["pid"]).count()
    assert pairs > 50 * found > 0 and len(tested) < 4 * found


def test_polygons_around_a_point_are_counted_without_a_row_for_each(spark):
    pts, polys = crowded(spark)
    polys = polys.withColumn("letter", F.when(F.col("letter") != "b", F.col("letter")))
    every = point_in_polygon_join(pts, polys, ["pid", "letter"], cell_size=7.0).groupBy("name", "letter").count().collect()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for rows in ("7", "10000"):  # a cell's rows in many batches, and many cells in one
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            around = spatial.polygons_around(pts, polys, "letter", cell_size=7.0)
            got = around.groupBy("name", "letter").agg(F.sum("polygons")).collect()
            assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, every)))
        assert around.count() == len(every) < sum(r["count"] for r in every) / 20
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
