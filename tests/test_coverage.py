import pytest

from riskatlas.functions.geometry import GEOMETRY
from riskatlas.operators.coverage import covered_area


def box(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def polygons(spark, rows):
    shapes = [(k, g and [[[(float(x), float(y)) for x, y in ring] for ring in part] for part in g]) for k, g in rows]
    return spark.createDataFrame(shapes, f"id string, geometry {GEOMETRY.simpleString()}")


def test_overlaps_count_once_and_holes_not_at_all(spark):
    areas = polygons(spark, [
        ("west", [[box(0, 0, 20000, 10000)]]),
        ("east", [[box(20000, 0, 10000, 10000), box(24000, 4000, 2000, 2000)], [box(50000, 0, 1000, 1000)]]),
        ("dry", [[box(0, 90000, 1000, 1000)]]), ("nowhere", None)])
    cover = polygons(spark, [
        ("a", [[box(18000, 1000, 4000, 2000)]]),  # across the border
        ("b", [[box(19000, 1500, 500, 500)]]),  # inside a
        ("c", [[box(17000, 2000, 2000, 3000)]]),  # overlaps a
        ("d", [[box(23000, 3000, 4000, 4000), box(23500, 3500, 3000, 3000)]]),  # a frame around the area's hole
        ("e", None)])
    got = {r.id: (r.area_km2, r.covered_km2) for r in covered_area(areas, "id", cover, "id").collect()}
    assert got["west"] == pytest.approx((200, 4 + 6 - 1))
    assert got["east"] == pytest.approx((97, 4 + 16 - 9))
    assert got["dry"] == (1, 0)
    assert got["nowhere"][1] == 0


def test_slanted_edges_and_polygons_within_others(spark):
    area = polygons(spark, [("a", [[box(-5000, -5000, 10000, 10000)]])])
    diamond = [(0, -1000), (1000, 0), (0, 1000), (-1000, 0), (0, -1000)]
    one = covered_area(area, "id", polygons(spark, [("d", [[diamond]])]), "id").first()
    both = covered_area(area, "id", polygons(spark, [("d", [[diamond]]), ("e", [[box(-100, -100, 200, 200)]])]), "id").first()
    assert one.covered_km2 == pytest.approx(2, rel=0.001)
    assert both == one
