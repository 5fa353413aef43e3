"""Costly steps run once, and are shared out among tasks."""

from pyspark.sql import functions as F

from riskatlas.plans import layers, scores
from riskatlas.sources.sinks import write_geoparquet


def test_points_are_computed_once_to_be_written_in_order(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    points = spark.range(0, 500, 1, 4).select("id", (F.col("id") * 100.0).alias("x"), (F.col("id") * 50.0).alias("y"))
    path = write_geoparquet(points.mapInArrow(count, points.schema), str(tmp_path / "points"), point_xy=("x", "y"))
    assert spark.read.parquet(path).count() == 500
    assert seen.value == 500


def test_growth_of_postcodes_reads_kept_postcodes(spark, small, monkeypatch):
    read, build = [], layers.growth.postcode_price_growth
    monkeypatch.setattr(layers.growth, "postcode_price_growth", lambda sales, growth: read.extend(sales.inputFiles()) or build(sales, growth))
    made = layers.Layers(spark, small, materialize=True)
    assert made.postcode_growth.count() == made.sales.where("postcode is not null").select("postcode").distinct().count() > 0
    assert not read


def test_two_score_runs_search_polygons_once(spark, small, tmp_path, monkeypatch):
    searches = []
    for name in ("point_in_polygon_join", "polygons_around"):
        join = getattr(layers, name)
        monkeypatch.setattr(layers, name, lambda *a, join=join, **k: searches.append(1) or join(*a, **k))
    scores.postcode_score_changes(spark, small, str(tmp_path), last_file="pp-2020-12.csv")
    assert len(searches) == 3
    alone = layers.Layers(spark, small, last_file="pp-2020-12.csv").postcode_scores
    earlier = spark.read.parquet(f"{tmp_path}/earlier")
    assert sorted(map(tuple, earlier.collect())) == sorted(map(tuple, alone.collect()))
