"""Sinks: Parquet and GeoParquet datasets, and GeoJSON export.

Datasets of a run are written under ``<root>/run=<id>/<name>``; a small
``LATEST.txt`` file at the root names the last complete run. A rerun therefore
replaces earlier output for every reader without deleting anything, and a
run stopped part way is never named as latest.

GeoParquet is written by a Python data source: every task encodes its Arrow
batches' geometry as WKB on the executor and writes one Parquet file with
the ``geo`` footer key (encoding, geometry type and coordinate system); the
driver then moves the files of successful tasks into place. Rows are laid out along a
space-filling curve and carry their extents, so a reader that asks for a box skips
most row groups.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskatlas.functions.geometry import curve_position, to_geojson_coordinates
from riskatlas.functions.projection import bng_to_wgs84_struct
from riskatlas.operators.boxes import BOX, bounding_box
from riskatlas.sources.crs import BNG, COVERED, projjson
from riskatlas.sources.wkb import encode_wkb_array


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def run_path(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/run={run_id}/{name}"


def mark_latest(spark: SparkSession, root: str, run_id: str) -> None:
    write_text_file(spark, f"{root.rstrip('/')}/LATEST.txt", run_id)


def latest_path(spark: SparkSession, root: str, name: str) -> str:
    run_id = read_text_file(spark, f"{root.rstrip('/')}/LATEST.txt")
    if run_id is None:
        raise FileNotFoundError(f"no complete run under {root}")
    return run_path(root, run_id.strip(), name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_audit_csv(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


# ---------------------------------------------------------------------------
# GeoParquet


def _point_wkb(x: np.ndarray, y: np.ndarray) -> pa.Array:
    rec = np.zeros(len(x), dtype=[("o", "u1"), ("t", "<u4"), ("x", "<f8"), ("y", "<f8")])
    rec["o"], rec["t"], rec["x"], rec["y"] = 1, 1, x, y
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(21), len(x), [None, pa.py_buffer(rec.tobytes())])
    return fixed.cast(pa.binary())


class _Committed(WriterCommitMessage):
    def __init__(self, staged: list[str], rows: int):
        self.staged = staged
        self.rows = rows


class GeoParquetWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str], schema: StructType):
        # Arrow knows S3 by one scheme only.
        self.path = re.sub("^s3[an]:", "s3:", options["path"].rstrip("/"))
        self.schema = schema
        self.geometry = options.get("geometry", "geometry")
        self.point_x = options.get("point_x")
        self.point_y = options.get("point_y")
        self.crs = options.get("crs", BNG)
        self.job = options.get("job", uuid.uuid4().hex)

    def _geo_metadata(self, batch: pa.RecordBatch) -> bytes:
        if self.point_x:
            kinds = ["Point"]
        else:  # geometry that is WKB already may be of any type, which an empty list says
            kinds = [] if pa.types.is_binary(batch.schema.field(self.geometry).type) else ["MultiPolygon"]
        column = {"encoding": "WKB", "geometry_types": kinds, "crs": projjson(self.crs)}
        if "bbox" in batch.schema.names:
            column["covering"] = {"bbox": {c: ["bbox", c] for c in BOX}}
        meta = {"version": "1.1.0", "primary_column": "geometry", "columns": {"geometry": column}}
        return json.dumps(meta).encode("utf-8")

    def _encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        names = batch.schema.names
        if self.point_x:
            x = batch.column(names.index(self.point_x)).to_numpy(zero_copy_only=False)
            y = batch.column(names.index(self.point_y)).to_numpy(zero_copy_only=False)
            geom = _point_wkb(x.astype("f8"), y.astype("f8"))
            cols = [batch.column(i) for i in range(len(names))] + [geom]
            return pa.RecordBatch.from_arrays(cols, names=names + ["geometry"])
        i = names.index(self.geometry)
        if pa.types.is_binary(batch.schema.field(i).type):
            return batch.rename_columns([n if j != i else "geometry" for j, n in enumerate(names)])
        cols = [batch.column(j) if j != i else encode_wkb_array(batch.column(i)) for j in range(len(names))]
        out_names = [n if j != i else "geometry" for j, n in enumerate(names)]
        return pa.RecordBatch.from_arrays(cols, names=out_names)

    def write(self, iterator):
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        ctx = TaskContext.get()
        fs, base = pafs.FileSystem.from_uri(self.path)
        staged = f"{base}/_staging-{self.job}/part-{ctx.partitionId():05d}-{ctx.attemptNumber()}.parquet"
        fs.create_dir(f"{base}/_staging-{self.job}", recursive=True)
        writer, rows = None, 0
        for batch in iterator:
            enc = self._encode(batch)
            if writer is None:
                schema = enc.schema.with_metadata({b"geo": self._geo_metadata(batch)})
                writer = pq.ParquetWriter(staged, schema, filesystem=fs)
            writer.write_batch(enc)
            rows += enc.num_rows
        if writer is None:
            return _Committed([], 0)
        writer.close()
        return _Committed([staged], rows)

    def commit(self, messages) -> None:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        fs, base = pafs.FileSystem.from_uri(self.path)
        staged_files = [staged for m in messages if m for staged in m.staged]
        for staged in staged_files:
            fs.move(staged, f"{base}/{staged.rsplit('/', 1)[1]}")
        if not staged_files:  # a layer without rows still has its columns
            fs.create_dir(base, recursive=True)
            batch = pa.RecordBatch.from_pylist([], schema=to_arrow_schema(self.schema))
            table = pa.Table.from_batches([self._encode(batch)]).replace_schema_metadata({b"geo": self._geo_metadata(batch)})
            pq.write_table(table, f"{base}/part-00000-{self.job}.parquet", filesystem=fs)
        with fs.open_output_stream(f"{base}/_SUCCESS") as out:
            out.write(b"")

    def abort(self, messages) -> None:
        import pyarrow.fs as pafs

        fs, _base = pafs.FileSystem.from_uri(self.path)
        for m in messages or []:
            for staged in getattr(m, "staged", []):
                fs.delete_file(staged)


class GeoParquetSource(DataSource):
    """``df.write.format("geoparquet")``: Parquet with a GeoParquet ``geo`` key."""

    @classmethod
    def name(cls) -> str:
        return "geoparquet"

    def writer(self, schema, overwrite: bool) -> GeoParquetWriter:
        return GeoParquetWriter(self.options, schema)


def write_geoparquet(df: DataFrame, path: str, geometry: str = "geometry", crs: str = BNG,
                     point_xy: tuple[str, str] | None = None) -> str:
    """Write polygons (nested geometry column) or points (x, y columns) as GeoParquet.

    Each row gets its extent as ``bbox``, and rows are sorted by the place of its middle on a space-filling
    curve. Each Arrow batch becomes a row group, whose statistics then cover a small area. Geometry that is
    WKB already is written as it comes. Rows are held while they are sorted, since Spark reads them twice for that.
    """
    held = None
    if point_xy:
        x, y = (F.col(c).cast("double") for c in point_xy)
        df = df.withColumn("bbox", F.when(x.isNotNull() & y.isNotNull(), F.struct(*[v.alias(c) for v, c in zip((x, y, x, y), BOX, strict=True)])))
    elif df.schema[geometry].dataType.typeName() == "array":
        df = df.withColumn("bbox", bounding_box(geometry))
    if point_xy or df.schema[geometry].dataType.typeName() == "array":
        middle = ((F.col("bbox")[f"{c}min"] + F.col("bbox")[f"{c}max"]) / 2 for c in "xy")
        held = df.withColumn("__place", curve_position(*middle, *COVERED[crs])).persist(StorageLevel.MEMORY_AND_DISK)
        df = held.repartitionByRange("__place").sortWithinPartitions("__place").drop("__place")
    df.sparkSession.dataSource.register(GeoParquetSource)
    writer = df.write.format("geoparquet").mode("append").option("path", path).option("crs", crs).option(
        "job", uuid.uuid4().hex)
    if point_xy:
        writer = writer.option("point_x", point_xy[0]).option("point_y", point_xy[1])
    else:
        writer = writer.option("geometry", geometry)
    try:
        writer.save()
    finally:
        if held is not None:
            held.unpersist()
    return path


# ---------------------------------------------------------------------------
# GeoJSON


def geometry_to_wgs84(geom: str) -> F.Column:
    """National Grid geometry to WGS84 (lon, lat) vertices, same nesting."""
    return F.transform(F.col(geom), lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: bng_to_wgs84_struct(v.x, v.y))))


def geojson_features(df: DataFrame, geom: str, id_col: str, property_cols: list[str], to_wgs84: bool = True
                     ) -> DataFrame:
    """One GeoJSON Feature (text) per row, with explicit nulls in properties."""
    if to_wgs84:
        coords = F.transform(geometry_to_wgs84(geom), lambda p: F.transform(p, lambda r: F.transform(
            r, lambda v: F.array(v["lon"], v["lat"]))))
    else:
        coords = to_geojson_coordinates(geom)
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in property_cols]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
    )
    return df.select(F.col(id_col).alias("__id"), F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_feature_collection(features: DataFrame, path: str) -> str:
    """Write features as one FeatureCollection file.

    A FeatureCollection is a single document, so it is assembled in one task;
    use it for area-sized layers (hundreds of features). Larger layers belong
    in GeoParquet or line-delimited output. The file is written in a folder of its own first, then moved to ``path``.
    """
    ordered = features.select(F.lit(1).alias("__k"), "__id", "feature")
    doc = ordered.groupBy("__k").agg(F.sort_array(F.collect_list(F.struct("__id", "feature"))).alias("fs")).select(
        F.concat(F.lit('{"type":"FeatureCollection","features":['),
                 F.array_join(F.transform("fs", lambda s: s["feature"]), ","), F.lit("]}")).alias("value"))
    spark, made = features.sparkSession, f"{path}.{uuid.uuid4().hex[:8]}"
    doc.coalesce(1).write.mode("errorifexists").text(made)
    fs, folder, jvm = _fs(spark, made)
    [part] = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
    if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(f"can't move the features to {path}")
    fs.delete(folder, True)
    return path
