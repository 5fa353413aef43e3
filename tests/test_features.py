import json

import pytest

from riskatlas.plans.hazards import fetch_flood_feature_pages
from riskatlas.sources import features as remote

# A made-up feature service held in memory: a hot box with most of the
# features, a small one, an empty one, and odd features (no id, no
# properties, no geometry, null property values).
SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}


def feature(i, **over):
    base = {"type": "Feature", "id": f"f{i}", "properties": {"flood_zone": "FZ2", "type": "x", "source_ref": str(i)},
            "geometry": SQUARE}
    base.update(over)
    return base


CATALOG = {
    ("t2", "hot"): [feature(i) for i in range(23)]
    + [feature(100, id=None), feature(101, properties=None), feature(102, geometry=None),
       feature(103, properties={"flood_zone": None, "type": None, "source_ref": None})],
    ("t2", "cold"): [feature(200), feature(201)],
    ("t2", "empty"): [],
    ("t3", "hot"): [feature(300 + i, properties={"flood_zone": "FZ3", "type": "y", "source_ref": None})
                    for i in range(20)],
    ("t3", "cold"): [],
    ("t3", "empty"): [],
}
BOXES = {"hot": (0.0, 0.0, 1.0, 1.0), "cold": (1.0, 1.0, 2.0, 2.0), "empty": (2.0, 2.0, 3.0, 3.0)}
LAYERS = {"zone_2": "t2", "zone_3": "t3"}
TEMPLATE = "mem://{type_name}/{region}/{start_index}/{count}"


def serve(report_total: bool, flaky: bool = False, broken: str | None = None, limit: int = 10**6):
    seen: dict[str, int] = {}

    def opener(url: str, timeout: float) -> bytes:
        seen[url] = seen.get(url, 0) + 1
        if flaky and seen[url] == 1:
            raise TimeoutError("made-up first-attempt failure")
        if broken and broken in url:
            raise ConnectionError("made-up outage")
        type_name, region, start, count = url[len("mem://"):].split("/")
        feats = CATALOG[(type_name, region)]
        doc = {"type": "FeatureCollection", "features": feats[int(start):int(start) + min(int(count), limit)]}
        if report_total:
            doc["numberMatched"] = len(feats)
        return json.dumps(doc).encode()
    return opener


def expected():
    out = []
    for (type_name, region), feats in CATALOG.items():
        layer = {v: k for k, v in LAYERS.items()}[type_name]
        for f in feats:
            out.append((f["id"], layer, region, json.dumps(f["properties"], sort_keys=True),
                        json.dumps(f["geometry"], sort_keys=True)))
    return sorted(out, key=repr)


def fetched(spark, opener, page_size=5, **kw):
    requests = remote.request_frame(spark, LAYERS, BOXES)
    raw = remote.fetch_features(requests, TEMPLATE, page_size=page_size, opener=opener, waits=(0.0,), **kw)
    rows = [(r.feature_id, r.layer, r.region,
             json.dumps(None if r.properties_json is None else json.loads(r.properties_json), sort_keys=True),
             json.dumps(None if r.geometry is None else json.loads(r.geometry), sort_keys=True))
            for r in raw.collect()]
    return sorted(rows, key=repr), raw


@pytest.mark.parametrize("report_total", [True, False])
def test_every_feature_once(spark, report_total):
    rows, raw = fetched(spark, serve(report_total))
    assert rows == expected()
    starts = {r.start_index for r in raw.where("layer = 'zone_2' AND region = 'hot'").collect()}
    assert starts == {0, 5, 10, 15, 20, 25}


def test_page_size_larger_than_boxes(spark):
    rows, _ = fetched(spark, serve(True), page_size=5000)
    assert rows == expected()


def test_retries_recover_from_failures(spark):
    rows, _ = fetched(spark, serve(True, flaky=True), tasks=3)
    assert rows == expected()


def test_exhausted_retries_fail_the_job(spark):
    with pytest.raises(Exception, match="no answer after 3 attempts"):
        fetched(spark, serve(True, broken="/hot/10/"))


def test_properties_parse_and_empty_result_fails(spark):
    requests = remote.request_frame(spark, {"zone_2": "t2"}, {"cold": BOXES["cold"]})
    raw = remote.fetch_features(requests, TEMPLATE, page_size=5, opener=serve(True))
    props = remote.parse_properties(raw, "struct<flood_zone:string,type:string,source_ref:string>")
    assert sorted(r.properties.source_ref for r in props.collect()) == ["200", "201"]
    with pytest.raises(remote.FetchError, match="zone_3"):
        remote.require_layers(raw, ["zone_2", "zone_3"])


@pytest.mark.parametrize("report_total", [True, False])
def test_service_that_sends_less_than_a_page(spark, report_total):
    rows, _ = fetched(spark, serve(report_total, limit=3))
    assert rows == expected()


def test_boxes_cover_the_extent():
    boxes = remote.request_boxes((0.0, 0.0, 5.0, 2.0), 2.0)
    assert boxes == {"box_1": (0.0, 0.0, 2.0, 2.0), "box_2": (2.0, 0.0, 4.0, 2.0), "box_3": (4.0, 0.0, 5.0, 2.0)}


def test_each_page_is_requested_once(spark, tmp_path):
    opener = serve(True)

    def noted(url: str, timeout: float) -> bytes:
        with open(tmp_path / "requests", "a") as file:
            file.write(f"{url}\n")
        return opener(url, timeout)

    rows = fetch_flood_feature_pages(spark, TEMPLATE, LAYERS, BOXES, page_size=5, opener=noted)
    assert rows.count() == len(expected())
    asked = (tmp_path / "requests").read_text().split()
    assert len(asked) == len(set(asked))
