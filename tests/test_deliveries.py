"""Delivered files: made-up lines and features with expected rows."""

import json
import os
import tempfile

import pytest

from riskatlas.plans import deliveries
from riskatlas.sources.features import FetchError

SALE = ["{A1}", "250000", "2020-01-15 00:00", "AB1 2CD", "D", "N", "F", "1", "", "HIGH ST", "", "TOWN", "DIST", "COUNTY", "A", "A"]


def sale(**changed):
    at = {"transaction_id": 0, "price": 1, "postcode": 3, "property_type": 4}
    values = list(SALE)
    for name, value in changed.items():
        values[at[name]] = value
    return values


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)


@pytest.fixture(scope="module")
def folder():
    folder = tempfile.mkdtemp(prefix="riskatlas-delivery-")
    lines = lambda rows: "".join(",".join(f'"{v}"' for v in row) + "\n" for row in rows)
    write(f"{folder}/price_paid/pp-2020-01.csv", lines([
        SALE, sale(transaction_id="{A2}", postcode=" "), sale(transaction_id="{A3}", postcode="NA"),
        [*sale(transaction_id="{A4}"), "EXTRA"], sale(transaction_id="{A5}", price="0", property_type="X")]))
    write(f"{folder}/price_paid/pp-2020-02.csv", lines([sale(transaction_id="{B1}", postcode="ZZ9 9ZZ")]))
    write(f"{folder}/price_paid/pp-2020-03.csv", lines([[*SALE, "EXTRA"]]))
    write(f"{folder}/postcode_directory/part.csv", "pcds,lat,long\nAB1 2CD,52.0,-1.0\nZZ9 9ZZ,52.5,-1.5\nCD3 4EF,52.0,-1.0\nGH5 6IJ,,\n")
    write(f"{folder}/migration_flows/part.csv", "outla,inla,moves\nE01,E02,30\nE02,E01,10\nE02,E03,n/a\n")
    return folder


def features(folder, rows):
    shape = lambda x, y, half: {"type": "Polygon", "coordinates": [[[x - half, y - half], [x + half, y - half], [x + half, y + half], [x - half, y + half], [x - half, y - half]]]}
    write(f"{folder}/flood_features/part.json", "".join(json.dumps({
        "type": "Feature", "id": i, "properties": {"layer": layer, "region": None, "flood_zone": zone}, "geometry": shape(x, y, half)}) + "\n"
        for i, layer, zone, x, y, half in rows))


def test_blank_postcodes_are_kept_and_missing_ones_dropped(spark, folder):
    got = {(r.transaction_id, r.postcode, r.source_file) for r in deliveries.delivered_sales(spark, folder).collect()}
    assert got == {("{A1}", "AB1 2CD", "pp-2020-01.csv"), ("{A2}", "", "pp-2020-01.csv"), ("{B1}", "ZZ9 9ZZ", "pp-2020-02.csv")}


def test_log_counts_lines_that_cannot_be_read(spark, folder):
    got = {r.source_file: r for r in deliveries.delivered_sales_log(spark, folder).collect()}
    assert {name: (r.rows_in, r.overlong_lines) for name, r in got.items()} == {
        "pp-2020-01.csv": (4, 1), "pp-2020-02.csv": (1, 0), "pp-2020-03.csv": (0, 1)}
    first = got["pp-2020-01.csv"]
    assert (first.null_postcode, first.zero_price, first.bad_property_type) == (1, 1, 1)


def test_places_flows_and_flood_zones(spark, folder):
    spine = {r.postcode: (r.x, r.y) for r in deliveries.delivered_spine(spark, folder).collect()}
    assert set(spine) == {"AB1 2CD", "ZZ9 9ZZ"}
    flows = {r.la_code: (r.outflow, r.inflow, r.net) for r in deliveries.delivered_flow_totals(spark, folder).collect()}
    assert flows == {"E01": (30, 10, -20), "E02": (10, 30, 20), "E03": (0, 0, 0)}
    x, y = spine["AB1 2CD"]
    features(folder, [("a", "zone_2", "FZ2", x, y, 50), ("b", "zone_3", "FZ3", x + 10, y, 50)])
    assert {r.postcode: r.flood_zone for r in deliveries.delivered_flood_risk(spark, folder).collect()} == {"AB1 2CD": "FZ3", "ZZ9 9ZZ": "none"}


def test_missing_flood_layer_fails(spark, folder):
    features(folder, [("a", "zone_2", "FZ2", 0, 0, 50)])
    with pytest.raises(FetchError, match="zone_3"):
        deliveries.delivered_flood_risk(spark, folder)
