import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskatlas.functions.geometry import from_geojson
from riskatlas.plans import hazards, pipeline, scores
from riskatlas.plans.layers import Layers
from riskatlas.plans.sales import ingest_summary
from riskatlas.sources import sinks
from riskatlas.sources.features import FetchError
from riskatlas.sources.publishing import publish, read_published
from riskatlas.sources.runs import Run, input_state, latest_dataset
from riskatlas.sources.tables import read_geoparquet

SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="riskatlas-runs-")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_publishing_again_sends_only_what_changed(spark, folder):
    src = spark.createDataFrame([("a", json.dumps({"type": "Polygon", "coordinates": [SQUARE]}))], "k string, gj string")
    sinks.write_geoparquet(src.select("k", from_geojson("gj").alias("geometry")), f"{folder}/areas")
    sales = spark.range(30).withColumn("year", F.col("id") % 3)
    sales.write.partitionBy("year").parquet(f"{folder}/run=1/sales")
    sets = {"gold": {"areas": f"{folder}/areas", "lost": None, "never": f"{folder}/never"}, "silver": {"sales": f"{folder}/run=1/sales"}}
    first = {(r.layer, r.name): r for r in publish(spark, sets, f"{folder}/out").collect()}
    assert first.keys() == {("gold", "areas"), ("gold", "lost"), ("gold", "never"), ("silver", "sales")}
    assert all(r.files_sent == r.files and r.bytes_sent == r.bytes for r in first.values())
    assert [(first["gold", n].files, first["gold", n].bytes) for n in ("lost", "never")] == [(0, 0), (0, 0)]
    assert same(read_published(spark, f"{folder}/out", "silver", "sales").select("id", "year"), sales.select("id", F.col("year").cast("int")))
    assert len(read_geoparquet(spark, f"{folder}/out/gold/areas").first().geometry[0][0]) == 5

    assert all((r.files_sent, r.bytes_sent, r.files) == (0, 0, first[r.layer, r.name].files) for r in publish(spark, sets, f"{folder}/out").collect())

    spark.range(3).withColumn("year", F.lit(9)).coalesce(1).write.mode("append").partitionBy("year").parquet(f"{folder}/run=1/sales")
    sent = {r.name: r.files_sent for r in publish(spark, sets, f"{folder}/out").collect()}
    assert sent == {"areas": 0, "lost": 0, "never": 0, "sales": 1}
    assert read_published(spark, f"{folder}/out", "silver", "sales").count() == 33


def test_a_stopped_run_goes_on_and_changed_inputs_begin_anew(spark, folder):
    spark.range(2).write.parquet(f"{folder}/in")
    state, made = input_state(spark, [f"{folder}/in"]), []

    def dataset(run, name):
        return run.kept(name, lambda: made.append(name) or spark.range(3)).count()

    assert dataset(Run(spark, f"{folder}/out", state), "a") == 3
    again = Run(spark, f"{folder}/out", input_state(spark, [f"{folder}/in"]))
    assert (dataset(again, "a"), dataset(again, "b"), made) == (3, 3, ["a", "b"])
    again.complete()
    assert spark.read.parquet(latest_dataset(spark, f"{folder}/out", "b")).count() == 3
    assert latest_dataset(spark, f"{folder}/out", "c") is None
    dataset(Run(spark, f"{folder}/out", state), "a")
    spark.range(2).write.mode("append").parquet(f"{folder}/in")
    dataset(Run(spark, f"{folder}/out", input_state(spark, [f"{folder}/in"])), "a")
    assert made == ["a", "b", "a", "a"]


def test_a_stopped_score_run_keeps_its_datasets_and_ends_with_what_the_jobs_return(spark, small, folder, monkeypatch):
    stop = [True]
    scored = pipeline.scored_areas

    def stopped(own):
        if stop:
            stop.clear()
            raise KeyboardInterrupt("stopped for the test")
        return scored(own)

    monkeypatch.setattr(pipeline, "scored_areas", stopped)
    with pytest.raises(KeyboardInterrupt):
        pipeline.full_score_run(spark, small, folder)
    assert not os.path.exists(f"{folder}/LATEST.txt")
    [run] = [n for n in os.listdir(folder) if n.startswith("run=")]
    before = {n: os.listdir(f"{folder}/{run}/{n}") for n in os.listdir(f"{folder}/{run}")}

    rows = {r.dataset: r.rows for r in pipeline.full_score_run(spark, small, folder).collect()}
    assert set(rows) == set(pipeline.REPORTED)
    after = {n: os.listdir(f"{folder}/{run}/{n}") for n in before if n != "finished"}
    assert after == {n: files for n, files in before.items() if n != "finished"}
    monkeypatch.undo()

    read = lambda name: spark.read.parquet(latest_dataset(spark, folder, name))
    for name, job in {"land_registry_clean": None, "postcodes": hazards.locate_postcodes, "postcodes_flood_risk": hazards.flood_risk_by_postcode,
                      "ingest_summary": ingest_summary, "postcode_scores": scores.postcode_scores, "la_scores": scores.area_scores}.items():
        want = Layers(spark, small).sales if job is None else job(spark, small)
        assert same(read(name).select(*want.columns), want), name
    with open(f"{latest_dataset(spark, folder, 'la_scores_geojson')}.geojson") as file:
        areas = json.load(file)
    assert areas["type"] == "FeatureCollection" and len(areas["features"]) == rows["la_scores"]
    first = areas["features"][0]
    assert {"LAD23CD", "LAD23NM", "climate_score"} <= first["properties"].keys() and -9 < first["geometry"]["coordinates"][0][0][0][0] < 3


def test_a_flood_layer_without_features_fails(spark, small, folder):
    spark.read.parquet(f"{small}/flood_features.parquet").where("layer = 'zone_2'").write.parquet(f"{folder}/flood_features.parquet")
    with pytest.raises(FetchError, match="zone_3"):
        hazards.ingest_flood_zones(spark, folder)
