import json

from pyspark.sql import functions as F

from riskatlas.functions import geometry as G
from riskatlas.operators.polygons import clean_polygons
from riskatlas.operators.validity import with_validity
from riskatlas.sources.wkb import with_wkb_encoded, with_wkb_geometry


def geo_df(spark, features):
    rows = [(str(i), json.dumps(g)) for i, g in enumerate(features)]
    return spark.createDataFrame(rows, "id string, gj string").withColumn("geometry", G.from_geojson("gj"))


SQUARE = [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]


def test_geojson_polygon_is_one_part(spark):
    df = geo_df(spark, [{"type": "Polygon", "coordinates": [SQUARE]},
                        {"type": "MultiPolygon", "coordinates": [[SQUARE], [SQUARE, SQUARE]]},
                        {"type": "Point", "coordinates": [1, 1]}])
    r = df.select(G.part_count("geometry").alias("p"), G.ring_count("geometry").alias("r"),
                  G.hole_count("geometry").alias("h")).collect()
    assert [(x.p, x.r, x.h) for x in r] == [(1, 1, 0), (2, 3, 1), (0, 0, 0)]


def test_vertex_mean_counts_closing_vertex(spark):
    df = geo_df(spark, [{"type": "Polygon", "coordinates": [SQUARE]}])
    r = df.select(*[v.alias(k) for k, v in G.vertex_mean("geometry").items()]).first()
    assert (r.centre_x, r.centre_y) == (0.8, 0.8)


def test_cleaning_steps(spark):
    unclosed = [[0, 0], [4, 0], [4, 4], [0, 4]]
    repeated = [[0, 0], [4, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    spike = [[0, 0], [3, 3], [0, 0]]
    bowtie = [[0, 0], [4, 4], [4, 0], [0, 6], [0, 0]]
    df = geo_df(spark, [
        {"type": "Polygon", "coordinates": [unclosed]},
        {"type": "Polygon", "coordinates": [repeated, spike]},
        {"type": "MultiPolygon", "coordinates": [[spike, SQUARE], [SQUARE]]},
        {"type": "Polygon", "coordinates": [bowtie]},
    ])
    out = with_validity(clean_polygons(df, "geometry"), "geometry").orderBy("id").collect()
    assert [(r.closed_rings, r.removed_vertices, r.dropped_rings, r.parts, r.rings, r.vertices, r.valid)
            for r in out] == [
        (1, 0, 0, 1, 1, 5, True),
        (0, 1, 1, 1, 1, 5, True),
        (0, 0, 2, 1, 1, 5, True),
        (0, 0, 0, 1, 1, 5, False),
    ]


def test_touching_ring_is_invalid(spark):
    # The ring passes through (2, 0) twice: two non-adjacent edges share a point.
    touching = [[0, 0], [2, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]
    df = with_validity(geo_df(spark, [{"type": "Polygon", "coordinates": [touching]},
                                      {"type": "Polygon", "coordinates": [SQUARE]}]), "geometry")
    assert [r.valid for r in df.orderBy("id").collect()] == [False, True]


def test_wkb_round_trip(spark, small):
    raw = spark.read.parquet(f"{small}/area_boundaries.parquet").select("LAD23CD", "geometry")
    decoded = with_wkb_geometry(raw)
    again = with_wkb_geometry(with_wkb_encoded(decoded))
    a = decoded.select("LAD23CD", F.to_json("geometry").alias("g"))
    b = again.select("LAD23CD", F.to_json("geometry").alias("g"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert decoded.where(F.col("geometry").isNull()).count() == 0
