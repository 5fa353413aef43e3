"""Polygon geometry as nested Spark arrays, and array-function expressions
over it.

A geometry is ``ARRAY<ARRAY<ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>>``: parts,
then rings (ring 0 of a part is its shell, the others are holes), then
vertices. A Polygon is a MultiPolygon with one part. Coordinates are kept in
the layer's own coordinate system (National Grid metres for every layer
here).

Everything in this module is a higher-order array expression evaluated in
the JVM, one geometry at a time; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
PART = T.ArrayType(RING)
GEOMETRY = T.ArrayType(PART)
EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_geojson(col: Column | str) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon text into the geometry type.

    ``coordinates`` is first read as raw JSON text so that both depths can be
    parsed with their own schema; a Polygon is wrapped as one part. Other
    geometry types and malformed text give null.
    """
    head = F.from_json(_as_col(col), "type STRING, coordinates STRING")
    coords = head["coordinates"]
    parts = (
        F.when(head["type"] == "MultiPolygon", F.from_json(coords, "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"))
        .when(head["type"] == "Polygon", F.array(F.from_json(coords, "ARRAY<ARRAY<ARRAY<DOUBLE>>>")))
    )
    return F.transform(parts, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct(F.try_element_at(v, F.lit(1)).alias("x"), F.try_element_at(v, F.lit(2)).alias("y")))))


def to_geojson_coordinates(geom: Column | str) -> Column:
    """Geometry to the GeoJSON MultiPolygon coordinate arrays (``[x, y]`` pairs)."""
    return F.transform(_as_col(geom), lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v.x, v.y))))


def all_vertices(geom: Column | str) -> Column:
    """Every stored vertex of every ring of every part, in order."""
    return F.flatten(F.flatten(_as_col(geom)))


def vertex_count(geom: Column | str) -> Column:
    return F.coalesce(F.size(all_vertices(geom)), F.lit(0)).cast("int")


def ring_count(geom: Column | str) -> Column:
    return F.coalesce(F.size(F.flatten(_as_col(geom))), F.lit(0)).cast("int")


def hole_count(geom: Column | str) -> Column:
    g = _as_col(geom)
    holes = F.aggregate(g, F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0)))
    return F.coalesce(holes, F.lit(0)).cast("int")


def part_count(geom: Column | str) -> Column:
    return F.coalesce(F.size(_as_col(geom)), F.lit(0)).cast("int")


def extent(geom: Column | str) -> dict[str, Column]:
    """Least and greatest x and y over all vertices (null for no vertex)."""
    vs = all_vertices(geom)
    xs = F.transform(vs, lambda v: v.x)
    ys = F.transform(vs, lambda v: v.y)
    return {"min_x": F.array_min(xs), "max_x": F.array_max(xs), "min_y": F.array_min(ys), "max_y": F.array_max(ys)}


def curve_position(x: Column, y: Column, least_x: float, least_y: float, side: float) -> Column:
    """Place of a point along a Z-shaped curve that fills a square, so that near points are mostly near on it."""
    def spread(value: Column, least: float) -> Column:
        cell = F.floor((value - least) / side * float(1 << 20))
        out = F.greatest(F.least(cell, F.lit((1 << 20) - 1)), F.lit(0)).cast("long")
        for shift in (16, 8, 4, 2, 1):  # moves the bits apart, so that the other coordinate's fit between them
            kept = sum(((1 << shift) - 1) << k for k in range(0, 40, 2 * shift))
            out = out.bitwiseOR(F.shiftleft(out, shift)).bitwiseAND(F.lit(kept).cast("long"))
        return out

    return spread(x, least_x).bitwiseOR(F.shiftleft(spread(y, least_y), 1))


def vertex_mean(geom: Column | str) -> dict[str, Column]:
    """Plain mean of all stored vertices, closing vertices and holes included."""
    vs = all_vertices(geom)
    n = F.size(vs)
    sx = F.aggregate(vs, F.lit(0.0), lambda acc, v: acc + v.x)
    sy = F.aggregate(vs, F.lit(0.0), lambda acc, v: acc + v.y)
    return {"centre_x": sx / n, "centre_y": sy / n}


# ---------------------------------------------------------------------------
# Ring cleaning


def _first(ring: Column) -> Column:
    return F.try_element_at(ring, F.lit(1))


def _last(ring: Column) -> Column:
    return F.try_element_at(ring, F.lit(-1))


def ring_is_open(ring: Column) -> Column:
    """True when the last vertex differs from the first (empty rings are not open)."""
    return F.coalesce(_first(ring) != _last(ring), F.lit(False))


def close_ring(ring: Column) -> Column:
    return F.when(ring_is_open(ring), F.concat(ring, F.array(_first(ring)))).otherwise(ring)


def collapse_repeats(ring: Column) -> Column:
    """Drop each vertex equal to the one before it."""
    return F.filter(ring, lambda v, i: (i == 0) | (v != F.try_element_at(ring, i)))


def ring_twice_area(ring: Column) -> Column:
    """Shoelace sum (twice the signed area), on coordinates relative to the
    first vertex so that large National Grid values do not cancel badly."""
    n = F.size(ring)
    x0, y0 = _first(ring).x, _first(ring).y
    head = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    tail = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    terms = F.zip_with(head, tail, lambda p, q: (p.x - x0) * (q.y - y0) - (q.x - x0) * (p.y - y0))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def twice_surface(geom: Column | str) -> Column:
    """Twice the surface of all parts: shells less their holes."""
    return F.aggregate(_as_col(geom), F.lit(0.0), lambda total, part: total + F.aggregate(
        F.transform(part, lambda r, k: F.abs(ring_twice_area(r)) * F.when(k == 0, 1.0).otherwise(-1.0)),
        F.lit(0.0), lambda acc, a: acc + a))


def ring_is_usable(ring: Column) -> Column:
    """A closed, collapsed ring is kept with four or more vertices and a non-zero area."""
    return (F.size(ring) >= 4) & (ring_twice_area(ring) != F.lit(0.0))


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as (x1, y1, x2, y2) structs."""
    n = F.size(ring)
    head = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    tail = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    return F.zip_with(head, tail, lambda p, q: F.struct(
        p.x.alias("x1"), p.y.alias("y1"), q.x.alias("x2"), q.y.alias("y2")))


def collapse_geometry(closed: Column) -> Column:
    return F.transform(closed, lambda p: F.transform(p, collapse_repeats))


def flag_rings(collapsed: Column) -> Column:
    """Per part, per ring: struct(ring, ok) with ``ok`` from ``ring_is_usable``."""
    return F.transform(collapsed, lambda p: F.transform(
        p, lambda r: F.struct(r.alias("ring"), ring_is_usable(r).alias("ok"))))


def keep_usable(flagged: Column) -> Column:
    """Drop unusable rings, and whole parts whose shell is unusable."""
    kept_parts = F.filter(flagged, lambda p: F.coalesce(F.try_element_at(p, F.lit(1))["ok"], F.lit(False)))
    return F.transform(kept_parts, lambda p: F.transform(F.filter(p, lambda r: r["ok"]), lambda r: r["ring"]))


def count_open_rings(geom: Column) -> Column:
    return F.aggregate(F.flatten(geom), F.lit(0), lambda acc, r: acc + F.when(ring_is_open(r), 1).otherwise(0))
