"""Well-known binary (WKB) Polygon / MultiPolygon codec for DataFrames.

Shapefile-derived layers (erosion zones, area boundaries) carry geometry as
WKB. Spark has no WKB accessor for coordinates, so decoding runs on the
executors with ``mapInArrow``: each Arrow batch is decoded with ``struct`` for
the headers and ``numpy.frombuffer`` for the coordinate runs, and the nested
geometry column is assembled from offset arrays. Encoding is the reverse and
is used when writing geometry back to files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskatlas.functions.geometry import GEOMETRY

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6

_ARROW_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])


def _read_polygon(buf: bytes, pos: int, order: str, xs: list, ys: list, ring_sizes: list) -> tuple[int, int]:
    (n_rings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    dtype = np.dtype(order + "f8")
    for _ in range(n_rings):
        (n_pts,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        coords = np.frombuffer(buf, dtype=dtype, count=2 * n_pts, offset=pos)
        pos += 16 * n_pts
        xs.append(coords[0::2])
        ys.append(coords[1::2])
        ring_sizes.append(n_pts)
    return pos, n_rings


def _header(buf: bytes, pos: int) -> tuple[str, int, int]:
    order = "<" if buf[pos] == 1 else ">"
    (gtype,) = struct.unpack_from(order + "I", buf, pos + 1)
    return order, gtype, pos + 5


def decode_wkb_array(values: pa.Array) -> pa.Array:
    """Decode a binary Arrow array of WKB polygons into the geometry type.

    Null, empty or non-polygon values decode to null.
    """
    xs: list[np.ndarray] = []
    ys: list[np.ndarray] = []
    ring_sizes: list[int] = []
    part_sizes: list[int] = []
    geom_sizes: list[int] = []
    valid: list[bool] = []
    for item in values.to_pylist():
        if not item:
            geom_sizes.append(0)
            valid.append(False)
            continue
        buf = bytes(item)
        order, gtype, pos = _header(buf, 0)
        if gtype == WKB_POLYGON:
            _, n = _read_polygon(buf, pos, order, xs, ys, ring_sizes)
            part_sizes.append(n)
            geom_sizes.append(1)
            valid.append(True)
        elif gtype == WKB_MULTIPOLYGON:
            (n_parts,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            for _ in range(n_parts):
                sub_order, _sub_type, pos = _header(buf, pos)
                pos, n = _read_polygon(buf, pos, sub_order, xs, ys, ring_sizes)
                part_sizes.append(n)
            geom_sizes.append(n_parts)
            valid.append(True)
        else:
            geom_sizes.append(0)
            valid.append(False)
    x = np.concatenate(xs) if xs else np.empty(0)
    y = np.concatenate(ys) if ys else np.empty(0)
    vertices = pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], fields=list(_ARROW_VERTEX))
    rings = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ring_sizes)]).astype(np.int32)), vertices)
    parts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(part_sizes)]).astype(np.int32)), rings)
    offsets = pa.array(np.concatenate([[0], np.cumsum(geom_sizes)]).astype(np.int32))
    mask = pa.array([not v for v in valid])
    return pa.ListArray.from_arrays(offsets, parts, mask=mask)


def encode_wkb_array(values: pa.Array) -> pa.Array:
    """Encode a geometry Arrow array as little-endian WKB MultiPolygons."""
    out: list[bytes | None] = []
    for geom in values.to_pylist():
        if geom is None:
            out.append(None)
            continue
        chunks = [struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(geom))]
        for part in geom:
            chunks.append(struct.pack("<BII", 1, WKB_POLYGON, len(part)))
            for ring in part:
                chunks.append(struct.pack("<I", len(ring)))
                coords = np.array([(v["x"], v["y"]) for v in ring], dtype="<f8").reshape(-1)
                chunks.append(coords.tobytes())
        out.append(b"".join(chunks))
    return pa.array(out, pa.binary())


def _map_column(df: DataFrame, source: str, target: str, target_type: T.DataType, fn, drop_source: bool) -> DataFrame:
    keep = [f for f in df.schema.fields if not (drop_source and f.name == source) and f.name != target]
    schema = T.StructType(keep + [T.StructField(target, target_type, True)])
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(batch.schema.get_field_index(n)) for n in names]
            cols.append(fn(batch.column(batch.schema.get_field_index(source))))
            yield pa.RecordBatch.from_arrays(cols, names=names + [target])

    return df.mapInArrow(run, schema)


def with_wkb_geometry(df: DataFrame, wkb_col: str = "geometry", out_col: str = "geometry") -> DataFrame:
    """Replace a WKB column by the decoded nested geometry column."""
    return _map_column(df, wkb_col, out_col, GEOMETRY, decode_wkb_array, drop_source=True)


def with_wkb_encoded(df: DataFrame, geom_col: str = "geometry", out_col: str = "geometry") -> DataFrame:
    """Replace a nested geometry column by little-endian WKB MultiPolygons."""
    return _map_column(df, geom_col, out_col, T.BinaryType(), encode_wkb_array, drop_source=True)
