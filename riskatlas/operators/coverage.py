"""Land covered by many overlapping polygons, measured along scan lines.

Every polygon is cut by the same set of horizontal lines, ``step`` metres apart.
On one line it is a few spans, so "covered by at least one polygon" becomes the
union of intervals, which a running maximum finds, and covered land is the length of the
spans times the distance of the lines. Lines are split into blocks, so
a place with very many polygons is spread over many small groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas.functions import geometry as G

LINE_STEP_M = 10.0
BLOCK_M = 10000.0
SPANS_AT_ONCE = 1 << 18


def part_spans(rings: list[np.ndarray], step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line numbers, starts and ends of the spans in which lines at
    ``(number + 0.5) * step`` run inside the closed ``rings`` by the even-odd rule."""
    ends = [(r[:-1], r[1:]) for r in rings]
    (x1, y1), (x2, y2) = np.concatenate([a for a, _ in ends]).T, np.concatenate([b for _, b in ends]).T
    first = np.ceil(np.minimum(y1, y2) / step - 0.5).astype(np.int64)
    n = np.ceil(np.maximum(y1, y2) / step - 0.5).astype(np.int64) - first
    edge = np.repeat(np.arange(len(n)), n)
    line = first[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(n) - n, n)
    x = x1[edge] + ((line + 0.5) * step - y1[edge]) * (x2 - x1)[edge] / (y2 - y1)[edge]
    order = np.lexsort((x, line))
    return line[order][::2], x[order][::2], x[order][1::2]


def scan_spans(polygons: DataFrame, key: str, geom_col: str = "geometry", step: float = LINE_STEP_M) -> DataFrame:
    """``key, line, block, x1, x2``: the spans of every polygon part, cut at block borders.
    Rings must be closed. Polygons without geometry have no spans."""
    field = polygons.schema[key]
    schema = T.StructType([field, T.StructField("line", T.LongType()), T.StructField("x1", T.DoubleType()),
                           T.StructField("x2", T.DoubleType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in range(batch.num_rows):
                for part in batch.column(1)[row].values or []:
                    rings = [np.column_stack([ring.values.field(c).to_numpy() for c in ("x", "y")]) for ring in part.values]
                    line, x1, x2 = part_spans(rings, step)
                    held.append((np.full(len(line), row), line, x1, x2))
                    size += len(line)
                if held and (size >= SPANS_AT_ONCE or row == batch.num_rows - 1):
                    rows, *spans = (np.concatenate(c) for c in zip(*held, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, spans)], names=schema.names)
                    held, size = [], 0

    spans = polygons.select(key, geom_col).mapInArrow(cut, schema)
    block = F.explode(F.sequence(F.floor(F.col("x1") / BLOCK_M), F.floor(F.col("x2") / BLOCK_M)))
    return (spans.withColumn("block", block)
            .select(key, "line", "block", F.greatest("x1", F.col("block") * BLOCK_M).alias("x1"),
                    F.least("x2", (F.col("block") + 1) * BLOCK_M).alias("x2")).where("x2 > x1"))


def union_spans(spans: DataFrame, *within: str) -> DataFrame:
    """Spans that cover the same land as ``spans``, without overlaps: of each span, what
    reaches beyond all spans that begin before it. ``within`` names columns to keep apart."""
    before = Window.partitionBy(*within, "line", "block").orderBy("x1", "x2").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("x1", F.max("x2").over(before))
    return spans.select(*within, "line", "block", reached.alias("x1"), "x2").where("x2 > x1")


def covered_area(areas: DataFrame, key: str, cover: DataFrame, cover_key: str, step: float = LINE_STEP_M) -> DataFrame:
    """``key, area_km2, covered_km2``: the surface of each of ``areas``, and how much of it lies in at
    least one polygon of ``cover``. Holes count in neither.

    ``area_km2`` is exact. ``covered_km2`` is exact along the lines and approximate between
    them; a smaller ``step`` brings it closer, for more work.
    """
    sizes = areas.select(key, (G.twice_surface("geometry") / 2e6).alias("area_km2"))
    land = union_spans(scan_spans(areas, key, step=step), key).withColumnsRenamed({"x1": "from", "x2": "to"})
    wet = union_spans(scan_spans(cover, cover_key, step=step))
    shared = F.least("x2", "to") - F.greatest("x1", "from")
    covered = (land.join(wet, ["line", "block"]).where(shared > 0).groupBy(key)
               .agg((F.sum(shared) * step / 1e6).alias("covered_km2")))
    return sizes.join(covered, key, "left").select(key, "area_km2", F.coalesce("covered_km2", F.lit(0.0)).alias("covered_km2"))
