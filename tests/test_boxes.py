import json
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskatlas.functions.geometry import curve_position, from_geojson
from riskatlas.operators.boxes import in_boxes
from riskatlas.plans.hazards import flood_features_by_square
from riskatlas.sources.crs import projjson
from riskatlas.sources.sinks import write_geoparquet
from riskatlas.sources.tables import read_geoparquet

BOXED = "bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>"


def touching(a, b):
    return a[2] >= b[0] and a[0] <= b[2] and a[3] >= b[1] and a[1] <= b[3]


def random_box(rng, sides):
    """Made-up boxes from points to half the country; many share borders."""
    x, y = (rng.choice([rng.uniform(0, 600_000), 250 * rng.randrange(2000)]) for _ in range(2))
    w, h = (rng.choice([0, rng.choice(sides), rng.uniform(0, rng.choice(sides))]) for _ in range(2))
    return (float(x), float(y), float(x + w), float(y + h))


def test_many_boxes_equal_brute_force(spark):
    rng = random.Random(8)
    features = [(k, random_box(rng, [10, 250, 1000, 4000, 30_000])) for k in range(1500)] + [(-1, None), (-2, (-5.0, -5.0, 9e6, 9e6))]
    boxes = [(k, random_box(rng, [250, 1000, 16_000, 300_000])) for k in range(1000)] + [(-1, None)]
    got = in_boxes(spark.createDataFrame(features, f"f long, {BOXED}"), spark.createDataFrame(boxes, f"b long, {BOXED}"))
    assert sorted(tuple(r) for r in got.select("f", "b").collect()) == sorted((f, b) for f, a in features for b, c in boxes if a and c and touching(a, c))


def squares(spark, n):
    """Small squares all over a grid of n by n kilometres, in random order."""
    rows = [(x, y, json.dumps({"type": "Polygon", "coordinates": [[[x * 1000 + a, y * 1000 + b] for a, b in ((0, 0), (9, 0), (9, 9), (0, 9), (0, 0))]]}))
            for x in range(n) for y in range(n)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "x int, y int, shape string").select("x", "y", from_geojson("shape").alias("geometry"))


def test_a_box_skips_most_row_groups_and_no_geometry_is_parsed_for_it(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="riskatlas-gpq-"), "layer")
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        write_geoparquet(squares(spark, 64), path)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    box = (10_000.0, 10_000.0, 13_500.0, 13_500.0)
    assert {(r.x, r.y) for r in read_geoparquet(spark, path, box=box).collect()} == {(x, y) for x in range(10, 14) for y in range(10, 14)}
    ranges = []
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            meta = pq.read_metadata(os.path.join(path, name))
            assert json.loads(meta.metadata[b"geo"])["columns"]["geometry"]["covering"]["bbox"]["ymax"] == ["bbox", "ymax"]
            for g in range(meta.num_row_groups):
                columns = {meta.row_group(g).column(c).path_in_schema: meta.row_group(g).column(c).statistics for c in range(meta.num_columns)}
                ranges.append((columns["bbox.xmin"].min, columns["bbox.ymin"].min, columns["bbox.xmax"].max, columns["bbox.ymax"].max))
    assert len(ranges) >= 64 and sum(touching(r, box) for r in ranges) <= len(ranges) / 8
    plan = spark.read.parquet(path).where("bbox.xmin <= 13500.0").select("x")._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(bbox.xmin" in plan and "geometry" not in plan


def test_curve_keeps_near_points_together(spark):
    place = curve_position(F.col("x").cast("double"), F.col("y").cast("double"), 0.0, 0.0, float(1 << 20))
    points = spark.createDataFrame([(x, y) for x in (0, 1, 5, 2**20 - 1, 2**21) for y in (0, 1, 3, 2**20 - 1, -7)], "x long, y long")
    for x, y, got in points.select("x", "y", place).collect():
        x, y = (min(max(v, 0), 2**20 - 1) for v in (x, y))
        assert got == sum((x >> k & 1) << 2 * k | (y >> k & 1) << 2 * k + 1 for k in range(20))


@pytest.mark.parametrize("crs", ["EPSG:27700", "EPSG:4326"])
def test_coordinate_systems_are_complete(crs):
    found = projjson(crs)
    needed = {"ProjectedCRS": {"name", "base_crs", "conversion", "coordinate_system"}, "GeographicCRS": {"name", "datum", "coordinate_system"}}
    assert needed[found["type"]] <= found.keys() and found["id"]["code"] == int(crs[5:])
    base = found.get("base_crs", found)
    assert needed["GeographicCRS"] <= base.keys()
    shape = base["datum"]["ellipsoid"]
    flattening = {27700: 299.3249646, 4326: 298.257223563}[int(crs[5:])]
    assert shape["semi_major_axis"] / (shape["semi_major_axis"] - shape["semi_minor_axis"]) == pytest.approx(flattening, abs=1e-4)
    assert all({"name", "abbreviation", "direction", "unit"} == a.keys() for a in found["coordinate_system"]["axis"])
    if "conversion" in found:
        assert len(found["conversion"]["parameters"]) == 5
    with pytest.raises(ValueError, match="EPSG:1"):
        projjson("EPSG:1")


def test_features_by_square_equal_plain_python(spark, small):
    seen = {}
    for r in spark.read.parquet(f"{small}/flood_features.parquet").collect():
        shape = json.loads(r.geometry)
        rings = [ring for part in ([shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]) for ring in part]
        xs, ys = zip(*[(p[0], p[1]) for ring in rings for p in ring], strict=True)
        seen[r.feature_id, r.layer, min(xs), min(ys), max(xs), max(ys)] = None
    want = {}
    for _, layer, *box in seen:
        for column in range(int(min(b[2] for b in seen) // 10_000), int(max(b[4] for b in seen) // 10_000) + 1):
            for line in range(int(min(b[3] for b in seen) // 10_000), int(max(b[5] for b in seen) // 10_000) + 1):
                if touching(box, (column * 1e4, line * 1e4, column * 1e4 + 1e4, line * 1e4 + 1e4)):
                    want[layer, column * 1e4, line * 1e4] = want.get((layer, column * 1e4, line * 1e4), 0) + 1
    assert {(r.layer, r.xmin, r.ymin): r.features for r in flood_features_by_square(spark, small).collect()} == want
