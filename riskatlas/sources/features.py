"""Paged download of features from a remote feature service, spread over tasks.

A feature service (for example an OGC WFS 2.0 endpoint answering GetFeature
with GeoJSON) serves each layer in pages of at most ``page_size`` features
per request box. The download runs as Spark jobs, never in the driver:

1. one row per (layer, box) request;
2. a probe task per request asks for one feature and reads the service's
   ``numberMatched``, the total for that request;
3. Spark turns every request into one row per page and spreads the pages
   over tasks, so a box that holds most of the features is fetched by many
   tasks in parallel instead of one;
4. each page task fetches its page, with retries and waits, and yields one
   row per feature: id, properties as JSON text and geometry as GeoJSON text.

A service may send fewer features than a page asks for; the task then asks for
the rest until all have arrived. When the service does not report a total, that
request falls back to one task reading on until an empty answer. A page whose
retries run out, or a service that sends fewer features than it announced,
fails the job rather than silently ending its box.

The address is a URL template with the placeholders ``{type_name}``,
``{region}``, ``{min_x}``, ``{min_y}``, ``{max_x}``, ``{max_y}``,
``{start_index}`` and ``{count}``; any scheme ``urllib`` opens works,
``file://`` included.
"""

from __future__ import annotations

import json
import math
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Service limits: features per request, attempts per page, seconds to wait
# before the second and third attempt, seconds before a request times out.
PAGE_SIZE = 5000
ATTEMPTS = 3
RETRY_WAITS = (5.0, 10.0)
TIMEOUT_S = 60.0

# An OGC WFS 2.0 GetFeature request for one page of one box, as GeoJSON in National Grid metres.
WFS_GEOJSON_TEMPLATE = (
    "{base}?SERVICE=WFS&VERSION=2.0.0&REQUEST=GetFeature&TYPENAMES={type_name}"
    "&BBOX={min_y},{min_x},{max_y},{max_x},urn:ogc:def:crs:EPSG::4326"
    "&SRSNAME=EPSG:27700&COUNT={count}&STARTINDEX={start_index}&OUTPUTFORMAT=application/json"
)

REQUEST_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False), T.StructField("type_name", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("min_x", T.DoubleType(), False), T.StructField("min_y", T.DoubleType(), False),
    T.StructField("max_x", T.DoubleType(), False), T.StructField("max_y", T.DoubleType(), False),
])
PROBED_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [T.StructField("matched", T.LongType())])
RAW_FEATURE_SCHEMA = T.StructType([
    T.StructField("feature_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("start_index", T.IntegerType()),
    T.StructField("properties_json", T.StringType()), T.StructField("geometry", T.StringType()),
])

Opener = Callable[[str, float], bytes]


class FetchError(RuntimeError):
    """A page could not be fetched within its attempts, or nothing came back."""


def wfs_template(base_url: str) -> str:
    return WFS_GEOJSON_TEMPLATE.replace("{base}", base_url)


def open_url(url: str, timeout: float) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read()


def fetch_json(url: str, opener: Opener, attempts: int, waits: tuple[float, ...], timeout: float) -> dict:
    """One GeoJSON document, retried ``attempts`` times with the given waits."""
    last: Exception | None = None
    for attempt in range(attempts):
        try:
            return json.loads(opener(url, timeout))
        except Exception as exc:
            last = exc
            if attempt + 1 < attempts and waits:
                time.sleep(waits[min(attempt, len(waits) - 1)])
    raise FetchError(f"{url}: no answer after {attempts} attempts") from last


def request_frame(spark: SparkSession, layers: dict[str, str], boxes: dict[str, tuple[float, float, float, float]]
                  ) -> DataFrame:
    """One row per (layer, box): ``layers`` maps a layer label to the
    service's type name, ``boxes`` maps a region name to its box."""
    rows = [(label, type_name, region, *map(float, box))
            for label, type_name in layers.items() for region, box in boxes.items()]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _url(template: str, row, start_index: int, count: int) -> str:
    return template.format(type_name=row.type_name, region=row.region, min_x=row.min_x, min_y=row.min_y,
                           max_x=row.max_x, max_y=row.max_y, start_index=start_index, count=count)


def _json_or_null(value) -> str | None:
    return None if value is None else json.dumps(value)


def _matched(doc: dict) -> int | None:
    for key in ("numberMatched", "totalFeatures"):
        value = doc.get(key)
        if isinstance(value, int) and value >= 0:
            return value
    return None


def fetch_features(requests: DataFrame, template: str, page_size: int = PAGE_SIZE, attempts: int = ATTEMPTS,
                   waits: tuple[float, ...] = RETRY_WAITS, timeout: float = TIMEOUT_S,
                   opener: Opener = open_url, pause: float = 0.0, tasks: int | None = None) -> DataFrame:
    """Every feature of every request, one row each (lazy).

    Pages are hashed over ``tasks`` tasks (default: the cluster's default
    parallelism). The count is fixed so adaptive execution cannot merge the
    small page rows back into a single task.

    ``pause`` seconds are waited after each request a task makes, to keep the
    load on the service polite; tasks run in parallel, so the service sees at
    most one request per ``pause`` per task.
    """
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            matched = []
            for row in pdf.itertuples(index=False):
                matched.append(_matched(fetch_json(_url(template, row, 0, 1), opener, attempts, waits, timeout)))
                time.sleep(pause)
            yield pdf.assign(matched=pd.array(matched, dtype="Int64"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                start = int(row.start_index)
                end = None if row.follow else min(start + page_size, int(row.matched))
                while end is None or start < end:
                    count = page_size if end is None else end - start
                    doc = fetch_json(_url(template, row, start, count), opener, attempts, waits, timeout)
                    time.sleep(pause)
                    features = doc.get("features") or []
                    if not features:
                        if end is None:
                            break
                        raise FetchError(f"{row.layer}, {row.region}: no features from {start} on, though {row.matched} were announced")
                    yield pd.DataFrame([(None if f.get("id") is None else str(f["id"]), row.layer, row.region, start,
                                         _json_or_null(f.get("properties")), _json_or_null(f.get("geometry"))) for f in features],
                                       columns=RAW_FEATURE_SCHEMA.fieldNames())
                    start += len(features)

    requests = requests.select(*REQUEST_SCHEMA.fieldNames())
    n_requests = requests.count()
    probed = requests.repartition(max(n_requests, 1)).mapInPandas(probe, PROBED_SCHEMA)
    known = F.col("matched").isNotNull()
    pages = probed.select(
        *REQUEST_SCHEMA.fieldNames(),
        F.explode(F.when(known & (F.col("matched") > 0),
                         F.sequence(F.lit(0).cast("long"), F.col("matched") - 1, F.lit(page_size).cast("long")))
                  .when(known, F.array().cast("array<long>"))
                  .otherwise(F.array(F.lit(0).cast("long")))).alias("start_index"),
        (~known).alias("follow"), F.coalesce("matched", F.lit(0)).alias("matched"),
    )
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    spread = pages.repartition(max(tasks, 1), "layer", "region", "start_index")
    return spread.mapInPandas(fetch, RAW_FEATURE_SCHEMA)


def parse_properties(raw: DataFrame, properties_schema: T.StructType) -> DataFrame:
    """Properties JSON parsed to a struct on the JVM side; geometry stays GeoJSON text."""
    return raw.select("feature_id", "layer", "region", "start_index",
                      F.from_json("properties_json", properties_schema).alias("properties"), "geometry")


def require_layers(df: DataFrame, layers: Iterable[str]) -> DataFrame:
    """``df`` unchanged, or a FetchError when one of ``layers`` has no rows in it."""
    missing = set(layers) - {r.layer for r in df.select("layer").distinct().collect()}
    if missing:
        raise FetchError(f"the service returned no features for {', '.join(sorted(missing))}")
    return df


def request_boxes(extent: tuple[float, float, float, float], step: float) -> dict[str, tuple[float, float, float, float]]:
    """Boxes of at most ``step`` degrees a side that cover ``extent`` (min lon, min lat, max lon, max lat)."""
    min_x, min_y, max_x, max_y = extent
    corners = [(min_x + i * step, min_y + j * step)
               for j in range(math.ceil((max_y - min_y) / step)) for i in range(math.ceil((max_x - min_x) / step))]
    return {f"box_{k}": (x, y, min(x + step, max_x), min(y + step, max_y)) for k, (x, y) in enumerate(corners, 1)}
