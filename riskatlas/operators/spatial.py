"""Spatial joins written as ordinary Spark plans.

Point in polygon
    Every polygon becomes one row per grid cell that its parts' bounding boxes
    cover. The row carries only the edges that can matter for a point in that
    cell: those of parts that reach the cell, at the cell's height and not left of
    it. Edges are dealt to the grid once, so a polygon with thousands of parts costs
    no more than as many polygons. A point has exactly one cell, so the join is an
    equi-join on (cx, cy) that Spark can hash-shuffle (or broadcast, when adaptive
    execution measures one side as small). The points of a cell are joined in blocks, so the edges
    are copied once for many points. The exact even-odd test
    runs in NumPy on a block and the carried edges: a ray to +x crosses an edge when
    ``(y1 > y) != (y2 > y)`` and the crossing lies to the right, decided with
    a cross product instead of a division. A point on any edge or vertex is
    not inside. Each point meets each polygon in at most one row, so no
    post-join de-duplication (and no second shuffle) is needed.

Nearest neighbour
    Exact k = 1 search over a hierarchy of grids, cell size ``c * 2^level``.
    For every point the first level whose 3x3 block around the point's cell
    holds a target is found with an equi-join against the (small) set of
    occupied blocks; the nearest target is then certainly within the 7x7
    block at that level (a target in the 3x3 block is at most 2*sqrt(2)
    cells away, anything outside the 7x7 block at least 3), so candidates
    come from one more equi-join and the winner is the least (squared
    distance, target id). There is no distance limit and no all-pairs step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions import geometry as G
from riskatlas.operators.validity import lengths

#: Edges held in memory before the rows that carry them are handed on.
EDGES_AT_ONCE = 1 << 18
#: Points of one cell that are tested together, and pairs of edge and point held in memory at once.
POINTS_AT_ONCE, PAIRS_AT_ONCE = 256, 1 << 20


def _edges(geoms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All edges (rows of x1, y1, x2, y2), with the geometry and the part that each belongs to."""
    parts = geoms.flatten()
    rings = parts.flatten()
    vertices = rings.flatten()
    xy = np.column_stack([vertices.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y")])
    part_of_ring = np.repeat(np.arange(len(parts)), lengths(parts))
    ring = np.repeat(np.arange(len(rings)), lengths(rings))
    joined = ring[:-1] == ring[1:]
    part = part_of_ring[ring[:-1][joined]]
    return np.hstack([xy[:-1], xy[1:]])[joined], np.repeat(np.arange(len(geoms)), lengths(geoms))[part], part


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate(([0], np.flatnonzero(changed) + 1))


def polygon_cells(polygons: DataFrame, key_cols: list[str], geom_col: str, cell: float) -> DataFrame:
    """One row per polygon and grid cell: ``key_cols``, ``cx``, ``cy``, ``__left``, the polygon's least x, and ``__parts``, the edges
    of each part whose bounding box reaches the cell. They share a height with the cell and don't lie left of it."""
    keys = polygons.select(*key_cols).schema.fields
    schema = T.StructType([*keys, T.StructField("cx", T.LongType()), T.StructField("cy", T.LongType()),
                           T.StructField("__left", T.DoubleType()), T.StructField("__parts", T.ArrayType(T.ArrayType(G.EDGE)))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, row, part = _edges(batch.column(len(keys)))
            if not len(edges):
                continue
            grid = np.floor(edges / cell).astype(np.int64)
            right = np.maximum(grid[:, 0], grid[:, 2])
            low, high = np.minimum(grid[:, 1], grid[:, 3]), np.maximum(grid[:, 1], grid[:, 3])
            begin = _starts(part)
            first = np.repeat(np.minimum.reduceat(np.minimum(grid[:, 0], grid[:, 2]), begin), np.diff([*begin, len(part)]))
            width = right - first + 1
            copies = (high - low + 1) * width
            reached = np.cumsum(copies)
            ends = np.append(_starts(row)[1:], len(row))
            least = np.full(batch.num_rows, np.inf)
            least[row[_starts(row)]] = np.minimum.reduceat(np.minimum(edges[:, 0], edges[:, 2]), _starts(row))
            start = 0
            while start < len(edges):
                done = reached[start - 1] if start else 0
                # Whole polygons, as many as fit, but at least one.
                left = ends[ends > start]
                stop = left[max(np.searchsorted(reached[left - 1], done + EDGES_AT_ONCE, side="right") - 1, 0)]
                n = copies[start:stop]
                edge = np.repeat(np.arange(start, stop), n)
                nth = np.arange(len(edge)) - np.repeat(np.cumsum(n) - n, n)
                cx, cy = first[edge] + nth % width[edge], low[edge] + nth // width[edge]
                order = np.lexsort((cx, cy, row[edge]))
                edge, cx, cy = edge[order], cx[order], cy[order]
                cells, parts = _starts(row[edge], cy, cx), _starts(row[edge], cy, cx, part[edge])
                values = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in edges[edge].T], names=G.EDGE.names)
                inner = pa.ListArray.from_arrays(np.append(parts, len(edge)).astype(np.int32), values)
                outer = np.append(np.searchsorted(parts, cells), len(parts)).astype(np.int32)
                source = pa.array(row[edge[cells]])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(source) for k in range(len(keys))), pa.array(cx[cells]), pa.array(cy[cells]),
                     pa.array(least[row[edge[cells]]]), pa.ListArray.from_arrays(outer, inner)], names=schema.names)
                start = stop

    return polygons.select(*key_cols, geom_col).mapInArrow(index, schema)


def placed_points(points: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    """The grid cell (``cx``, ``cy``) of each point that has a place, and the point as ``__point``."""
    return points.select(F.floor(F.col(x) / cell).alias("cx"), F.floor(F.col(y) / cell).alias("cy"),
                         F.struct(F.col(x).alias("__x"), F.col(y).alias("__y"), F.struct(*points.columns).alias("__row")).alias("__point")
                         ).where("cx is not null and cy is not null")


def point_blocks(points: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    """The points of each grid cell (``cx``, ``cy``) as lists ``__points`` of bounded length."""
    nth = F.row_number().over(Window.partitionBy("cx", "cy").orderBy("cx"))
    return (placed_points(points, x, y, cell).withColumn("__block", F.floor((nth - 1) / POINTS_AT_ONCE))
            .groupBy("cx", "cy", "__block").agg(F.collect_list("__point").alias("__points")).drop("__block"))


def strictly_inside(edges: np.ndarray, part: np.ndarray, point: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Which of the points ``0 .. len(px) - 1`` lie in one of their parts by the even-odd rule; points on any edge are
    outside. ``edges`` are listed by ``point`` and ``part``, those of each point anew."""
    x1, y1, x2, y2 = edges.T
    x, y = px[point], py[point]
    cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    rays = ((y1 > y) != (y2 > y)) & (cross * (y2 - y1) > 0)
    on_edge = ((cross == 0) & (x >= np.minimum(x1, x2)) & (x <= np.maximum(x1, x2))
               & (y >= np.minimum(y1, y2)) & (y <= np.maximum(y1, y2)))
    begin = _starts(point, part)
    inside = np.zeros(len(px), dtype=bool)
    inside[point[begin[np.add.reduceat(rays, begin, dtype=np.int64) % 2 == 1]]] = True
    inside[point[on_edge]] = False
    return inside


def _cell_edges(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The edges in a column ``__parts``, the part that each belongs to, and where those of each row begin."""
    row = np.repeat(np.arange(len(parts)), lengths(parts))
    parts = parts.flatten()
    part = np.repeat(np.arange(len(parts)), lengths(parts))
    flat = parts.flatten()
    return np.column_stack([flat.field(c).to_numpy(zero_copy_only=False) for c in G.EDGE.names]), part, _starts(row[part])


def _near(edges: np.ndarray, begin: np.ndarray, left: np.ndarray, polygon: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Places in a list of pairs of point and polygon where the point isn't beside, above or below all edges."""
    low, high = (f.reduceat(f(edges[:, 1], edges[:, 3]), begin) for f in (np.minimum, np.maximum))
    right = np.maximum.reduceat(np.maximum(edges[:, 0], edges[:, 2]), begin)
    return np.flatnonzero((py > low[polygon]) & (py < high[polygon]) & (px < right[polygon]) & (px > left[polygon]))


def _contained(edges: np.ndarray, part: np.ndarray, begin: np.ndarray, polygon: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Whether each point lies in the polygon listed beside it. Bounded numbers of edges are tested at once."""
    n = np.diff([*begin, len(part)])[polygon]
    reached = np.cumsum(n)
    inside, start = np.zeros(len(px), dtype=bool), 0
    while start < len(px):
        done = reached[start - 1] if start else 0
        stop = max(int(np.searchsorted(reached, done + PAIRS_AT_ONCE, side="right")), start + 1)
        each = n[start:stop]
        point = np.repeat(np.arange(stop - start), each)
        edge = np.arange(len(point)) + np.repeat(begin[polygon[start:stop]] - np.cumsum(each) + each, each)
        inside[start:stop] = strictly_inside(edges[edge], part[edge], point, px[start:stop], py[start:stop])
        start = stop
    return inside


def _matches(batches: Iterator[pa.RecordBatch], keys: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each point of a block that lies in the polygon beside it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        points = batch.column("__points")
        row = np.repeat(np.arange(batch.num_rows), lengths(points))
        points = points.flatten()
        edges, part, begin = _cell_edges(batch.column("__parts"))
        px, py = (points.field(c).to_numpy(zero_copy_only=False) for c in ("__x", "__y"))
        near = _near(edges, begin, batch.column("__left").to_numpy(), row, px, py)
        hits = near[_contained(edges, part, begin, row[near], px[near], py[near])]
        if len(hits):
            matched = points.field("__row").take(pa.array(hits))
            source = pa.array(row[hits])
            yield pa.RecordBatch.from_arrays([*matched.flatten(), *(batch.column(k).take(source) for k in keys)], names=names)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Points and polygons that share cells: the points, the cell of each, the polygons, the cell of each, and a mask of the points.

    The rows of a cell follow each other, its points before its polygons. If more polygons of a cell follow in the next batch,
    its points come again, but for those that the caller has cleared in the mask.
    """
    held, held_cell = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        cx, cy = batch.column("cx").to_numpy(), batch.column("cy").to_numpy()
        cell = np.zeros(batch.num_rows, dtype=np.int64)
        cell[_starts(cx, cy)[1:]] = 1
        cell = np.cumsum(cell)
        shapes = batch.column("__parts").is_valid()
        is_shape = shapes.to_numpy(zero_copy_only=False)
        points, home = batch.column("__point").filter(pc.invert(shapes)), cell[~is_shape]
        if held_cell == (cx[0], cy[0]):
            points, home = pa.concat_arrays([held, points]), np.concatenate([np.zeros(len(held), dtype=np.int64), home])
        free = np.ones(len(points), dtype=bool)
        if len(points) and is_shape.any():
            yield points, home, batch.filter(shapes), cell[is_shape], free
        held, held_cell = points.filter(pa.array(free & (home == cell[-1]))), (cx[-1], cy[-1])


def _pairs(rest: np.ndarray, home: np.ndarray, place: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs of the points ``rest`` and the polygons from ``start`` on in the same cells, and the next polygon to begin at: as
    many polygons as fit, but at least one."""
    first = np.searchsorted(home[rest], place[start:])
    n = np.searchsorted(home[rest], place[start:], side="right") - first
    some = max(int(np.searchsorted(np.cumsum(n), PAIRS_AT_ONCE, side="right")), 1)
    first, n = first[:some], n[:some]
    polygon = np.repeat(np.arange(start, start + some), n)
    return rest[np.arange(len(polygon)) + np.repeat(first - np.cumsum(n) + n, n)], polygon, start + some


def _first_matches(batches: Iterator[pa.RecordBatch], keys: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each point that lies in a polygon, with the first such polygon.

    A point that was found in a polygon is tested no more, so where many polygons overlap, a point meets few of them.
    """
    for points, home, polygons, place, free in _cells(batches):
        edges, part, begin = _cell_edges(polygons.column("__parts"))
        left = polygons.column("__left").to_numpy()
        px, py = (points.field(c).to_numpy(zero_copy_only=False) for c in ("__x", "__y"))
        hits, sources, start = [], [], 0
        while start < len(place):
            point, polygon, start = _pairs(np.flatnonzero(free), home, place, start)
            near = _near(edges, begin, left, polygon, px[point], py[point])
            near = near[np.argsort(point[near], kind="stable")]
            point, polygon, tries = point[near], polygon[near], 1
            while len(point):
                begins = _starts(point)
                now = np.arange(len(point)) - np.repeat(begins, np.diff([*begins, len(point)])) < tries
                inside = np.flatnonzero(now)[_contained(edges, part, begin, polygon[now], px[point[now]], py[point[now]])]
                found, at = np.unique(point[inside], return_index=True)
                hits.append(found)
                sources.append(polygon[inside[at]])
                free[found] = False
                later = ~now & free[point]
                point, polygon, tries = point[later], polygon[later], tries * 2
        if sum(map(len, hits)):
            matched, source = points.field("__row").take(pa.array(np.concatenate(hits))), pa.array(np.concatenate(sources))
            yield pa.RecordBatch.from_arrays([*matched.flatten(), *(polygons.column(k).take(source) for k in keys)], names=names)


def _counted_matches(batches: Iterator[pa.RecordBatch], key: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each point and value of ``key``, with the number of such polygons that hold the point."""
    for points, home, polygons, place, _ in _cells(batches):
        edges, part, begin = _cell_edges(polygons.column("__parts"))
        left = polygons.column("__left").to_numpy()
        px, py = (points.field(c).to_numpy(zero_copy_only=False) for c in ("__x", "__y"))
        labels = polygons.column(key).dictionary_encode(null_encoding="encode")
        label, every = labels.indices.to_numpy(), np.arange(len(points))
        held, counts, start = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0
        while start < len(place):
            point, polygon, start = _pairs(every, home, place, start)
            near = _near(edges, begin, left, polygon, px[point], py[point])
            point, polygon = point[near], polygon[near]
            inside = _contained(edges, part, begin, polygon, px[point], py[point])
            found, n = np.unique(point[inside] * len(labels.dictionary) + label[polygon[inside]], return_counts=True)
            held, at = np.unique(np.concatenate([held, found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(held)).astype(np.int64)
        if len(held):
            point, value = np.divmod(held, len(labels.dictionary))
            yield pa.RecordBatch.from_arrays([*points.field("__row").take(pa.array(point)).flatten(), labels.dictionary.take(pa.array(value)),
                                              pa.array(counts)], names=names)


def _by_cell(points: DataFrame, index: DataFrame, x: str, y: str, cell: float, order: list[Column]) -> DataFrame:
    """Points and the rows of ``polygon_cells`` by cell, the points of each cell first."""
    # A given number keeps Spark from merging these partitions by their bytes: they are small, but cost much work.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = index.unionByName(placed_points(points, x, y, cell), allowMissingColumns=True)
    return rows.repartition(tasks, "cx", "cy").sortWithinPartitions("cx", "cy", F.isnotnull("__parts"), *order)


def polygons_around(points: DataFrame, polygons: DataFrame, key: str, geom_col: str = "geometry", x: str = "x", y: str = "y",
                    cell_size: float = 2000.0) -> DataFrame:
    """How many polygons of each value of ``key`` strictly contain each point, by the rules of ``point_in_polygon_join``.

    Returns the point columns, ``key`` and the number ``polygons``. The polygons of one value may be counted in several rows, so
    sum them. Rows grow with the points, not with their product with the polygons, and a task holds the points of one cell.
    """
    schema = T.StructType([*points.schema.fields, polygons.schema[key], T.StructField("polygons", T.LongType())])
    index = polygon_cells(polygons, [key], geom_col, float(cell_size))
    return _by_cell(points, index, x, y, float(cell_size), []).mapInArrow(lambda batches: _counted_matches(batches, key, schema.names), schema)


def point_in_polygon_join(
    points: DataFrame,
    polygons: DataFrame,
    poly_keys: list[str],
    geom_col: str = "geometry",
    x: str = "x",
    y: str = "y",
    cell_size: float = 2000.0,
    first_by: list[Column] | None = None,
) -> DataFrame:
    """Inner join of points with the polygons that strictly contain them.

    Returns the point columns plus ``poly_keys``, one row per matching
    (point, polygon) pair. Points on an edge, on a vertex or in a hole do not
    match. Rings must be closed. ``cell_size`` (metres) only affects speed, never the result: cells near the typical
    size of a part keep both the cells per polygon and the candidates per point few.

    With ``first_by``, an order over ``poly_keys``, each point gets only the first of its polygons. All pairs grow with the
    product of points and polygons in a place; this doesn't, and a task holds the points of one cell.
    """
    index = polygon_cells(polygons, poly_keys, geom_col, float(cell_size))
    keys = [c for c in poly_keys if c not in points.columns]
    schema = T.StructType([*points.schema.fields, *polygons.select(*keys).schema.fields])
    if first_by is not None:
        by_cell = _by_cell(points, index, x, y, float(cell_size), first_by)
        return by_cell.mapInArrow(lambda batches: _first_matches(batches, keys, schema.names), schema)
    # A given number keeps Spark from merging these partitions by their bytes: they are small, but cost much work.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = index.repartition(tasks, "cx", "cy")
    candidates = point_blocks(points, x, y, float(cell_size)).join(spread, ["cx", "cy"]).select(*keys, "__left", "__parts", "__points")
    return candidates.mapInArrow(lambda batches: _matches(batches, keys, schema.names), schema)


def nearest_join(
    points: DataFrame,
    targets: DataFrame,
    point_key: str,
    target_key: str,
    x: str = "x",
    y: str = "y",
    target_x: str = "x",
    target_y: str = "y",
    base_cell: float = 12000.0,
    levels: int = 12,
) -> DataFrame:
    """Exact nearest target for every point: ``point_key``, ``target_key``, ``distance_m``.

    Ties in distance go to the smallest target key. Points with null
    coordinates, or an empty target set, get no row (callers left-join back).
    Levels ``0 .. levels-1`` use cells of ``base_cell * 2^level`` (up to
    24,576 km by default). One more level puts every point and target in a
    single cell, so a point that no finer level resolves still finds its
    nearest target, whatever the distance; with the defaults it stays empty.
    """
    pts = points.select(F.col(point_key).alias("__pk"), F.col(x).alias("__px"), F.col(y).alias("__py")).where(
        F.col("__px").isNotNull() & F.col("__py").isNotNull())
    tgs = targets.select(F.col(target_key).alias("__tk"), F.col(target_x).alias("__tx"),
                         F.col(target_y).alias("__ty")).where(F.col("__tx").isNotNull() & F.col("__ty").isNotNull())

    level_seq = F.sequence(F.lit(0), F.lit(levels))

    def cell_of(coord: Column, level: Column) -> Column:
        return F.when(level == F.lit(levels), F.lit(0).cast("long")).otherwise(
            F.floor(coord / (F.lit(base_cell) * F.pow(F.lit(2.0), level))))

    t_levels = tgs.select("*", F.explode(level_seq).alias("level")).withColumns({
        "tcx": cell_of(F.col("__tx"), F.col("level")), "tcy": cell_of(F.col("__ty"), F.col("level"))})
    near = [F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    occupied = t_levels.select("level", "tcx", "tcy").distinct().select(
        "level", F.inline(F.array(*near)), "tcx", "tcy").select(
        "level", (F.col("tcx") + F.col("dx")).alias("cx"), (F.col("tcy") + F.col("dy")).alias("cy")).distinct()

    p_levels = pts.select("__pk", "__px", "__py", F.explode(level_seq).alias("level")).withColumns({
        "cx": cell_of(F.col("__px"), F.col("level")), "cy": cell_of(F.col("__py"), F.col("level"))})
    first_level = p_levels.join(occupied, ["level", "cx", "cy"], "left_semi").groupBy("__pk").agg(
        F.min("level").alias("level"))
    located = pts.join(first_level, "__pk").withColumns({
        "cx": cell_of(F.col("__px"), F.col("level")), "cy": cell_of(F.col("__py"), F.col("level"))})

    wide = [F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in range(-3, 4) for dy in range(-3, 4)]
    t_wide = t_levels.select("__tk", "__tx", "__ty", "level", "tcx", "tcy", F.inline(F.array(*wide))).select(
        "__tk", "__tx", "__ty", "level",
        (F.col("tcx") + F.col("dx")).alias("cx"), (F.col("tcy") + F.col("dy")).alias("cy"))
    cand = located.join(t_wide, ["level", "cx", "cy"]).withColumn(
        "__d2", F.pow(F.col("__px") - F.col("__tx"), 2) + F.pow(F.col("__py") - F.col("__ty"), 2))
    best = cand.groupBy("__pk").agg(F.min(F.struct("__d2", "__tk")).alias("__b"))
    return best.select(
        F.col("__pk").alias(point_key),
        F.col("__b.__tk").alias(target_key),
        F.sqrt(F.col("__b.__d2")).alias("distance_m"),
    )


