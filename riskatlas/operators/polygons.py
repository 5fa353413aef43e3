"""Polygon layer preparation: parsing, cleaning, de-duplication, extents.

Cleaning is a light, deterministic repair in array functions rather than a
topology rebuild: close open rings, collapse consecutive repeated vertices,
drop rings with fewer than four vertices or zero area, and drop a part whose
shell was dropped. Self-crossing rings are kept and flagged invalid; the
even-odd rule of the point-in-polygon join then decides what they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions import geometry as G


def clean_polygons(df: DataFrame, geom_col: str = "geometry", out_col: str = "geometry") -> DataFrame:
    """Clean a geometry column and count what the cleaning changed.

    Adds ``closed_rings`` (rings whose last vertex differed from the first),
    ``removed_vertices`` (consecutive repeats removed), ``dropped_rings``
    (rings dropped as degenerate, with those of dropped parts), and the cleaned
    ``parts``, ``rings`` and ``vertices`` counts (closing vertices counted).
    """
    t = "__clean_"
    df = df.withColumns({
        t + "raw_rings": G.ring_count(geom_col),
        t + "open": F.coalesce(G.count_open_rings(F.col(geom_col)), F.lit(0)),
        t + "closed": F.transform(F.col(geom_col), lambda p: F.transform(p, G.close_ring)),
    })
    df = df.withColumn(t + "collapsed", G.collapse_geometry(F.col(t + "closed")))
    df = df.withColumn(t + "flagged", G.flag_rings(F.col(t + "collapsed")))
    df = df.withColumn(out_col, G.keep_usable(F.col(t + "flagged")))
    df = df.withColumns({
        "closed_rings": F.col(t + "open").cast("int"),
        "removed_vertices": (G.vertex_count(F.col(t + "closed")) - G.vertex_count(F.col(t + "collapsed"))).cast("int"),
        "dropped_rings": (F.col(t + "raw_rings") - G.ring_count(F.col(out_col))).cast("int"),
        "parts": G.part_count(F.col(out_col)),
        "rings": G.ring_count(F.col(out_col)),
        "vertices": G.vertex_count(F.col(out_col)),
    })
    return df.drop(t + "raw_rings", t + "open", t + "closed", t + "collapsed", t + "flagged")


def box_number(region: Column) -> Column:
    """Numeric part of a request-box label such as ``box_7``."""
    return F.regexp_extract(region, r"([0-9]+)\z", 1).try_cast("int")


def dedupe_copies(df: DataFrame, group_cols: list[str], geom_col: str = "geometry",
                  id_col: str = "feature_id", region_col: str = "region") -> DataFrame:
    """Keep one row per group of identical geometries.

    Features near a request-box border come back once per box. Within a
    group (``group_cols`` plus identical coordinates) the kept row has the
    smallest id and, among that id's rows, the region with the lowest box
    number. The reduction is a ``min`` over a struct, so it is a partial
    (map-side) aggregate and never gathers a group in one place.

    Two hashes of the coordinates lead the grouping key, so the sort behind
    the aggregate is decided by them and compares whole coordinate arrays only
    for true copies. The geometry stays in the key, so the result is exact.
    """
    others = [c for c in df.columns if c not in group_cols and c not in (geom_col, id_col, region_col)]
    # Adding 0.0 turns -0.0 into 0.0, so coordinates that group together also hash together.
    canonical = F.transform(F.col(geom_col), lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct((v["x"] + F.lit(0.0)).alias("x"), (v["y"] + F.lit(0.0)).alias("y")))))
    hashes = {"__geom_h1": F.xxhash64(canonical), "__geom_h2": F.hash(canonical)}
    best = F.min(F.struct(
        F.col(id_col).alias("k_id"),
        F.coalesce(box_number(F.col(region_col)), F.lit(2**31 - 1)).alias("k_box"),
        F.col(region_col).alias("k_region"),
        *[F.col(c).alias("v_" + c) for c in others],
    )).alias("__best")
    out = df.withColumns(hashes).groupBy(*group_cols, *hashes, geom_col).agg(best)
    return out.select(
        *group_cols, geom_col,
        F.col("__best.k_id").alias(id_col), F.col("__best.k_region").alias(region_col),
        *[F.col("__best.v_" + c).alias(c) for c in others],
    )


def geometry_extent(df: DataFrame, geom_col: str = "geometry") -> DataFrame:
    """Add ``min_x``, ``max_x``, ``min_y`` and ``max_y`` over all vertices."""
    return df.withColumns(G.extent(geom_col))


def meets_box(xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Extent meets the closed box (touching counts); needs ``geometry_extent`` columns."""
    return ((F.col("max_x") >= F.lit(xmin)) & (F.col("min_x") <= F.lit(xmax))
            & (F.col("max_y") >= F.lit(ymin)) & (F.col("min_y") <= F.lit(ymax)))
