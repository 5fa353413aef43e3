"""Polygon shapefiles held as bytes, one file per row of a DataFrame.

Spark's ``binaryFile`` source, or a table of deliveries, brings the files to the
executors. Each is decoded there into one row per record, a bounded number of
records at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskatlas.functions.geometry import GEOMETRY

POLYGON_TYPES = (5, 15, 25)  # plain, with heights, with measures
HEADER_BYTES = 100
RECORDS_AT_ONCE = 500

RECORD = T.StructType([
    T.StructField("record_number", T.IntegerType()),
    T.StructField("attributes", T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("parts", T.IntegerType()),
    T.StructField("holes", T.IntegerType()),
    T.StructField("geometry", GEOMETRY),
])


def attribute_rows(dbf: bytes) -> Iterator[list[dict]]:
    """The attributes of each record, in column order, as trimmed text; blank is null."""
    count, header, width = struct.unpack_from("<IHH", dbf, 4)
    fields, at = [], 1
    for pos in range(32, header - 1, 32):
        if dbf[pos] == 0x0D:
            break
        name = dbf[pos:pos + 11].split(b"\0")[0].decode("utf-8", "replace").strip()
        fields.append((name, at, at + dbf[pos + 16]))
        at += dbf[pos + 16]
    for k in range(count):
        row = dbf[header + k * width:header + (k + 1) * width]
        yield [{"name": name, "value": row[a:b].decode("utf-8", "replace").strip(" \t\r\n\0") or None} for name, a, b in fields]


def _twice_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _holds(shell: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = shell[:-1].T, shell[1:].T
    crossed = (y1 > point[1]) != (y2 > point[1])
    at = x1[crossed] + (point[1] - y1[crossed]) * (x2 - x1)[crossed] / (y2 - y1)[crossed]
    return bool(np.count_nonzero(at > point[0]) % 2)


def nest_rings(rings: list[np.ndarray]) -> tuple[int, int, list[list[np.ndarray]]]:
    """Number of shells (clockwise rings) and of holes, and the polygon parts: each
    hole goes to the smallest shell around it. A hole outside all shells is a part
    of its own, so no ring is lost."""
    areas = [_twice_area(r) if len(r) else 0.0 for r in rings]
    shells = sorted((k for k, a in enumerate(areas) if a < 0), key=lambda k: -areas[k])
    parts = {k: [rings[k]] for k in sorted(shells)}
    for k, ring in enumerate(rings):
        if k not in parts and len(ring):
            middle = (ring[0] + ring[1]) / 2 if len(ring) > 1 else ring[0]
            around = next((s for s in shells if _holds(rings[s], middle)), None)
            parts.setdefault(len(rings) + k if around is None else around, [] if around is None else [rings[around]]).append(ring)
    return len(shells), len(rings) - len(shells), list(parts.values())


def polygon_records(shp: bytes) -> Iterator[list[np.ndarray]]:
    """The rings of each record in file order; none for a record without a shape."""
    pos = HEADER_BYTES
    while pos + 8 <= len(shp):
        _, words = struct.unpack_from(">II", shp, pos)
        (kind,) = struct.unpack_from("<I", shp, pos + 8)
        if kind in POLYGON_TYPES:
            n_rings, n_points = struct.unpack_from("<II", shp, pos + 44)
            starts = np.frombuffer(shp, "<i4", n_rings, pos + 52)
            points = np.frombuffer(shp, "<f8", 2 * n_points, pos + 52 + 4 * n_rings).reshape(-1, 2)
            yield np.split(points, starts[1:]) if n_rings else []
        elif kind == 0:
            yield []
        else:
            raise ValueError(f"shape type {kind} is not a polygon")
        pos += 8 + 2 * words


def records(shp: bytes, dbf: bytes) -> Iterator[dict]:
    """Each record of one shapefile, numbered from 1."""
    for number, (rings, attributes) in enumerate(zip(polygon_records(shp), attribute_rows(dbf), strict=True), 1):
        shells, holes, parts = nest_rings(rings)
        yield {"record_number": number, "attributes": attributes, "parts": shells, "holes": holes,
               "geometry": [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in parts] or None}


def read_shapefiles(files: DataFrame, shp: str = "shp", dbf: str = "dbf") -> DataFrame:
    """One row per record of the polygon shapefiles in ``files``.

    The other columns of ``files`` stay, followed by ``record_number``,
    ``attributes`` (name and text of every attribute column, in order), the numbers of ``parts`` and
    ``holes``, and ``geometry`` in the file's own coordinates, null for a record
    without a shape. A file whose two halves differ in length fails the job.
    """
    others = [f for f in files.schema.fields if f.name not in (shp, dbf)]
    schema = T.StructType(others + RECORD.fields)
    names, arrow = [f.name for f in others], to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file = {n: batch.column(n)[row].as_py() for n in [*names, shp, dbf]}
                kept, rows = {n: file[n] for n in names}, []
                for record in records(file[shp], file[dbf]):
                    rows.append(kept | record)
                    if len(rows) == RECORDS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return files.mapInArrow(decode, schema)
