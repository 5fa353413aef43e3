"""Ring self-intersection check, run on executors over Arrow batches.

A ring is invalid when two non-adjacent edges share a point (a crossing, a
touch, or a collinear overlap). Edges are dealt to horizontal strips, and in each
strip an edge is compared only with edges whose x-range overlaps its own. That
keeps long, winding boundaries near O(n log n) instead of all n^2 pairs. Pairs are
tested with NumPy in blocks of bounded size, many small rings at once, and a ring's first crossing ends its search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


#: Edges of rings that are tested together, and candidate pairs held in memory at once.
EDGES_AT_ONCE, PAIRS_AT_ONCE = 1 << 17, 1 << 20


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, cx, cy):
    return ((np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx))
            & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by)))


def ring_self_intersects(x: np.ndarray, y: np.ndarray) -> bool:
    """True when a closed ring (first vertex repeated last) touches or crosses itself."""
    return bool(self_intersecting(x, y, np.array([len(x)]))[0])


def self_intersecting(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which closed rings touch or cross themselves. Their vertices follow each other, ``sizes`` of each ring."""
    found = np.zeros(len(sizes), dtype=bool)
    start = np.cumsum(sizes) - sizes
    tested = np.flatnonzero(sizes > 4)  # in a triangle every pair of edges is adjacent
    whole = np.append(0, np.cumsum(~(np.isfinite(x) & np.isfinite(y))))
    odd = whole[start[tested] + sizes[tested]] > whole[start[tested]]
    # Rings are tested together, as many as fit. One with a missing or infinite coordinate would disturb others.
    reached = np.cumsum(np.where(odd, EDGES_AT_ONCE, sizes[tested]))
    first = 0
    while first < len(tested):
        done = reached[first - 1] if first else 0
        last = max(int(np.searchsorted(reached, done + EDGES_AT_ONCE, side="right")), first + 1)
        some = tested[first:last]
        n = sizes[some]
        vertex = np.arange(n.sum()) + np.repeat(start[some] - np.cumsum(n) + n, n)
        found[some] = _crossing(x[vertex], y[vertex], n)
        first = last
    return found


def _crossing(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    m = sizes - 1  # number of edges
    begins = np.cumsum(m) - m
    ring = np.repeat(np.arange(len(m)), m)
    corner = np.repeat(np.cumsum(sizes) - sizes, sizes)
    x, y = x - x[corner], y - y[corner]
    vertex = np.arange(len(ring)) + ring
    ax, ay, bx, by = x[vertex], y[vertex], x[vertex + 1], y[vertex + 1]
    xmin, xmax = np.minimum(ax, bx), np.maximum(ax, bx)
    ymin, ymax = np.minimum(ay, by), np.maximum(ay, by)

    # Strips as high as the ring's mean edge: an edge is in two or three of them on average.
    height = np.add.reduceat(ymax - ymin, begins) / m
    height = np.where(height == 0, 1.0, height)[ring]
    low = np.floor(ymin / height).astype(np.int64)
    n = np.floor(ymax / height).astype(np.int64) - low + 1
    lowest = np.minimum.reduceat(low, begins)
    strips = np.maximum.reduceat(low + n, begins) - lowest
    edge = np.repeat(np.arange(len(ring)), n)
    strip = (low - lowest[ring] + (np.cumsum(strips) - strips)[ring])[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(n) - n, n)
    # The strips of all rings are laid side by side on one axis, so one sort serves all of them. Rounding
    # there can only add candidates, which the exact test then settles.
    width = 2.0 * float(xmax.max() - xmin.min()) + 1.0
    base = strip * width - xmin.min()
    slack = 4 * np.spacing(np.abs(base).max() + width)
    order = np.argsort(base + xmin[edge], kind="stable")
    edge, begin, end = edge[order], (base + xmin[edge])[order], (base + xmax[edge] + slack)[order]
    counts = np.searchsorted(begin, end, side="right") - np.arange(len(edge)) - 1
    reached = np.cumsum(counts)
    found = np.zeros(len(m), dtype=bool)

    def cross(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The rings of those pairs of edges that share a point."""
        gap = np.abs(i - j)
        keep = (ring[i] == ring[j]) & (gap > 1) & (gap != m[ring[i]] - 1) & (ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i])
        i, j = i[keep], j[keep]
        p1x, p1y, p2x, p2y = ax[i], ay[i], bx[i], by[i]
        p3x, p3y, p4x, p4y = ax[j], ay[j], bx[j], by[j]
        d1 = _orient(p3x, p3y, p4x, p4y, p1x, p1y)
        d2 = _orient(p3x, p3y, p4x, p4y, p2x, p2y)
        d3 = _orient(p1x, p1y, p2x, p2y, p3x, p3y)
        d4 = _orient(p1x, p1y, p2x, p2y, p4x, p4y)
        proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
        touch = (((d1 == 0) & _on_segment(p3x, p3y, p4x, p4y, p1x, p1y))
                 | ((d2 == 0) & _on_segment(p3x, p3y, p4x, p4y, p2x, p2y))
                 | ((d3 == 0) & _on_segment(p1x, p1y, p2x, p2y, p3x, p3y))
                 | ((d4 == 0) & _on_segment(p1x, p1y, p2x, p2y, p4x, p4y)))
        return ring[i[proper | touch]]

    start = 0
    while start < len(edge):
        done = reached[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reached, done + PAIRS_AT_ONCE, side="right")))
        some = np.where(found[ring[edge[start:stop]]], 0, counts[start:stop])
        first = np.repeat(np.arange(start, stop), some)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(some) - some, some)
        found[cross(edge[first], edge[second])] = True
        if found.all():
            break
        start = stop
    return found


def lengths(arr: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def geometry_validity(geoms: pa.Array) -> pa.Array:
    """Per geometry: False when any of its rings touches or crosses itself."""
    n = len(geoms)
    g_len = lengths(geoms)
    parts = geoms.flatten()
    p_len = lengths(parts)
    rings = parts.flatten()
    r_len = lengths(rings)
    verts = rings.flatten()
    xs = verts.field("x").to_numpy(zero_copy_only=False)
    ys = verts.field("y").to_numpy(zero_copy_only=False)
    ring_geom = np.repeat(np.repeat(np.arange(n), g_len), p_len)
    valid = np.ones(n, dtype=bool)
    valid[ring_geom[self_intersecting(xs, ys, r_len)]] = False
    mask = pc.is_null(geoms).to_numpy(zero_copy_only=False)
    return pa.array(valid, pa.bool_(), mask=mask)


def with_validity(df: DataFrame, geom_col: str = "geometry", out_col: str = "valid") -> DataFrame:
    """Add a boolean column: True when no ring of the geometry touches or crosses itself."""
    names = [f.name for f in df.schema.fields if f.name != out_col]
    schema = T.StructType([f for f in df.schema.fields if f.name != out_col] + [T.StructField(out_col, T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(batch.schema.get_field_index(c)) for c in names]
            cols.append(geometry_validity(batch.column(batch.schema.get_field_index(geom_col))))
            yield pa.RecordBatch.from_arrays(cols, names=names + [out_col])

    return df.mapInArrow(run, schema)
