"""Shapefiles written by the test, with invented wards, read back as one layer."""

import struct

import pytest

from riskatlas.plans.boundaries import boundary_records, ingest_boundary_shapefiles

GRID = 'PROJCS["British_National_Grid",GEOGCS["GCS_OSGB_1936"]]'
DEGREES = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]'


def box(x, y, side, clockwise=True):
    ring = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
    return ring if clockwise else ring[::-1]


def shp(shapes):
    out = bytes(100)
    for k, rings in enumerate(shapes, 1):
        if rings is None:
            body = struct.pack("<I", 0)
        else:
            points = [v for ring in rings for p in ring for v in p]
            starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
            body = (struct.pack("<I4d2I", 5, 0, 0, 0, 0, len(rings), len(points) // 2)
                    + struct.pack(f"<{len(starts)}i", *starts) + struct.pack(f"<{len(points)}d", *points))
        out += struct.pack(">II", k, len(body) // 2) + body
    return out


def dbf(names, rows, width=12):
    head = struct.pack("<4xIHH20x", len(rows), 33 + 32 * len(names), 1 + width * len(names))
    fields = b"".join(n.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([width]) + bytes(15) for n in names)
    return head + fields + b"\r" + b"".join(b" " + b"".join(v.encode().ljust(width) for v in row) for row in rows)


def files(spark, *rows):
    return spark.createDataFrame(rows, "file_id long, prj string, shp binary, dbf binary")


def test_parts_holes_and_missing_shapes(spark):
    shapes = [[box(0, 0, 10), box(100, 0, 50), box(110, 10, 5, clockwise=False)], None]
    got = boundary_records(files(spark, (1, GRID, shp(shapes), dbf(["id", "wd23nmw", "wd23cd", "wd23nm"], [["1", "Cym", " W1", "Tŷ"], ["2", "", "W2", ""]])))).collect()
    assert [(r.record_number, r.area_code, r.area_name, r.parts, r.holes) for r in got] == [(1, "W1", "Tŷ", 2, 1), (2, "W2", None, 0, 0)]
    assert [len(part) for part in got[0].geometry] == [1, 2], "the hole belongs to the shell around it"
    assert got[1].geometry is None


@pytest.mark.parametrize(("names", "code", "name"), [
    (["FID", "Area_Code", "Area_Nm"], "b", "c"), (["GSS", "TITLE"], "a", None), (["x", "WD21WNM", "LAD_1"], "c", None)])
def test_columns_are_found_by_name(spark, names, code, name):
    got = boundary_records(files(spark, (1, GRID, shp([None]), dbf(names, ["abc"[:len(names)]])))).first()
    assert (got.area_code, got.area_name) == (code, name)


def test_degrees_are_projected_and_other_systems_refused(spark):
    shape = shp([[box(1.716073973, 52.658007833, 0.01)]])
    table = dbf(["CD"], [["a"]])
    corner = boundary_records(files(spark, (1, DEGREES, shape, table))).first().geometry[0][0][0]
    assert (corner.x, corner.y) == pytest.approx((651409.8, 313177.3), abs=5)
    with pytest.raises(Exception, match="unknown coordinate system"):
        boundary_records(files(spark, (1, 'PROJCS["Irish_Grid"]', shape, table))).collect()


def test_layer_is_written_and_an_empty_delivery_fails(spark, tmp_path):
    wards = files(spark, (7, GRID, shp([[box(3, 4, 10)]]), dbf(["CD"], [["a"]])))
    wards.write.parquet(f"{tmp_path}/some/boundary_files.parquet")
    got = ingest_boundary_shapefiles(spark, f"{tmp_path}/some", f"{tmp_path}/out").first()
    assert tuple(got) == (7, 1, "a", None, 1, 0, 3, 4, 13, 14)
    wards.limit(0).write.parquet(f"{tmp_path}/none/boundary_files.parquet")
    with pytest.raises(FileNotFoundError):
        ingest_boundary_shapefiles(spark, f"{tmp_path}/none", f"{tmp_path}/out2")
