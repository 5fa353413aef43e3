import json
import os
import tempfile

from riskatlas.functions.geometry import from_geojson
from riskatlas.sources.sinks import write_audit_csv, write_geoparquet
from riskatlas.sources.tables import (read_flows_csv, read_geojson, read_geoparquet, read_postcode_directory_csv,
                                      read_price_paid_csv)

# Made-up price-paid lines: a whole one, a short one, an over-long one, and one
# with a quoted comma, an escaped quote and missing-value tokens.
WHOLE = ["{A1}", "250000", "2020-01-15 00:00", "AB1 2CD", "D", "N", "F", "1", "", "HIGH ST", "NA", "TOWN",
         "DIST", "COUNTY", "A", "A"]


def line(values):
    return ",".join(f'"{v}"' for v in values) + "\n"


def test_price_paid_csv_lines(spark):
    folder = tempfile.mkdtemp(prefix="riskatlas-csv-")
    with open(os.path.join(folder, "pp-2020-01.csv"), "w") as fh:
        fh.write(line(WHOLE))
        fh.write(line(["{A2}"] + WHOLE[1:10]))
        fh.write(line(["{A3}"] + WHOLE[1:] + ["EXTRA"]))
        fh.write('"{A4}","1","2020-01-01 00:00","X, Y","D","N","F","1","null","S ""Q"" ST","","T","D","C","A","A"\n')
    rows = {r.transaction_id: r for r in read_price_paid_csv(spark, folder).collect()}
    assert set(rows) == {"{A1}", "{A2}", "{A4}"}
    assert rows["{A1}"].locality is None and rows["{A1}"].saon is None and rows["{A1}"].town_city == "TOWN"
    assert rows["{A2}"].street == "HIGH ST" and rows["{A2}"].record_status is None
    assert rows["{A4}"].postcode == "X, Y" and rows["{A4}"].street == 'S "Q" ST' and rows["{A4}"].saon is None
    assert {r.source_file for r in rows.values()} == {"pp-2020-01.csv"}


def test_missing_values_are_looked_up_by_hash(spark, capsys):
    """Comparing each value with one token after the other took most of the time of large files."""
    folder = tempfile.mkdtemp(prefix="riskatlas-csv-")
    with open(os.path.join(folder, "pp-2020-01.csv"), "w") as fh:
        fh.write(line(WHOLE))
    read_price_paid_csv(spark, folder).select("street").explain()
    assert "INSET" in capsys.readouterr().out


def test_monthly_files_are_read_together(spark):
    folder = tempfile.mkdtemp(prefix="riskatlas-csv-")
    for month in ("01", "02", "03"):
        with open(os.path.join(folder, f"pp-2021-{month}.csv"), "w") as fh:
            fh.write("".join(line([f"{{{month}-{k}}}", *WHOLE[1:]]) for k in range(int(month))))
    got = sorted((r.source_file, r.transaction_id) for r in read_price_paid_csv(spark, folder).collect())
    assert got == [(f"pp-2021-{m}.csv", f"{{{m}-{k}}}") for m in ("01", "02", "03") for k in range(int(m))]


def test_audit_log_is_written_with_its_column_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="riskatlas-csv-"), "log")
    write_audit_csv(spark.createDataFrame([("pp-2021-01.csv", 3, None), (None, 0, 7)], "source_file string, rows_in long, null_price long"), path)
    back = spark.read.csv(path, header=True, schema="source_file string, rows_in long, null_price long")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("pp-2021-01.csv", 3, None), (None, 0, 7)], key=str)


def test_directory_and_flows_csv(spark):
    folder = tempfile.mkdtemp(prefix="riskatlas-csv-")
    # Made-up directory and flow rows, with a padded code and an unparseable coordinate.
    with open(os.path.join(folder, "directory.csv"), "w") as fh:
        fh.write("pcd,pcds,lat,long,ctry\nAB12CD,AB1 2CD,57.1,-2.1,S\nZZ1,ZZ1 1ZZ,n/a,0,E\n")
    with open(os.path.join(folder, "flows.csv"), "w") as fh:
        fh.write("outla,inla,age,sex,moves\n E01,E02,30,F,2.5\nE02,E01,31,M,\n")
    d = {r.pcds: r for r in read_postcode_directory_csv(spark, os.path.join(folder, "directory.csv")).collect()}
    assert d["AB1 2CD"].lat == 57.1 and d["ZZ1 1ZZ"].lat is None and d["ZZ1 1ZZ"].long == 0.0
    flows = read_flows_csv(spark, os.path.join(folder, "flows.csv")).collect()
    assert [(r.outla, r.inla, r.moves) for r in flows] == [(" E01", "E02", 2.5), ("E02", "E01", None)]


SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]


def test_geojson_collection_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="riskatlas-geojson-")
    feats = [{"type": "Feature", "id": 1, "properties": {"name": "a"}, "geometry": {"type": "Polygon", "coordinates": [SQUARE]}},
             {"type": "Feature", "id": "b", "properties": {"name": None},
              "geometry": {"type": "MultiPolygon", "coordinates": [[SQUARE], [SQUARE]]}},
             {"type": "Feature", "id": "c", "properties": {"name": "p"}, "geometry": {"type": "Point", "coordinates": [1, 2]}}]
    with open(os.path.join(folder, "collection.geojson"), "w") as fh:
        json.dump({"type": "FeatureCollection", "features": feats}, fh, indent=2)
    with open(os.path.join(folder, "lines.geojson"), "w") as fh:
        fh.write("\n".join(json.dumps(f) for f in feats) + "\n")
    for path, per_line in (("collection.geojson", False), ("lines.geojson", True)):
        rows = {r.id: r for r in read_geojson(spark, os.path.join(folder, path), per_line, "name string").collect()}
        assert set(rows) == {"1", "b", "c"}
        assert len(rows["1"].geometry) == 1 and len(rows["b"].geometry) == 2 and rows["c"].geometry is None
        assert rows["1"].geometry[0][0][2].x == 4.0 and rows["1"].properties.name == "a"


def test_geoparquet_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="riskatlas-gpq-"), "layer")
    src = spark.createDataFrame([("a", json.dumps({"type": "Polygon", "coordinates": [SQUARE]}))], "k string, gj string")
    df = src.select("k", from_geojson("gj").alias("geometry"))
    write_geoparquet(df, path)
    back = read_geoparquet(spark, path).collect()
    assert [r.k for r in back] == ["a"]
    assert [(v.x, v.y) for v in back[0].geometry[0][0]] == [tuple(p) for p in SQUARE]


def test_geoparquet_without_rows_keeps_its_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="riskatlas-gpq-"), "layer")
    src = spark.createDataFrame([("a", json.dumps({"type": "Polygon", "coordinates": [SQUARE]}))], "k string, gj string")
    write_geoparquet(src.select("k", from_geojson("gj").alias("geometry")).where("k = 'b'"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["k", "geometry", "bbox"] and back.count() == 0
