"""Which features lie in which of many boxes: a range join on stored extents.

Every extent gets a grid level whose cells are at least as wide as it is, so it touches few of them. A feature and
a box meet on the coarser one of their two levels, where both are filed under all cells that they touch, and only in
the cell of the lower left corner of what they share. So the join is on equal cells, finds each pair once, and reads no geometry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.geometry import extent

#: Cells of the finest level in metres, how much wider each next level's are, and the coarsest level.
FINEST_M, WIDER, COARSEST = 250.0, 4, 7
BOX = ("xmin", "ymin", "xmax", "ymax")


def bounding_box(geom: str) -> Column:
    """The extent of a geometry column as a struct; null without vertices."""
    e = extent(geom)
    box = F.struct(*[e[c].cast("double").alias(name) for c, name in zip(("min_x", "min_y", "max_x", "max_y"), BOX, strict=True)])
    return F.when(e["min_x"].isNotNull(), box)


def meets(box: Column, xmin: Column | float, ymin: Column | float, xmax: Column | float, ymax: Column | float) -> Column:
    """Whether a box column meets the closed box given; touching counts."""
    return (box["xmax"] >= xmin) & (box["xmin"] <= xmax) & (box["ymax"] >= ymin) & (box["ymin"] <= ymax)


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / (FINEST_M * F.pow(F.lit(WIDER), level)))


def _filed(df: DataFrame, box: str) -> DataFrame:
    """``df`` once for each level from its own on and each cell touched there."""
    b = F.col(box)
    side = F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"], F.lit(FINEST_M))
    own = F.least(F.ceil(F.round(F.log(float(WIDER), side / FINEST_M), 9)), F.lit(COARSEST)).cast("int")
    df = df.where(b.isNotNull()).withColumn(f"{box}_level", own).withColumn("level", F.explode(F.sequence(F.col(f"{box}_level"), F.lit(COARSEST))))
    df = df.withColumn("column", F.explode(F.sequence(_cell(b["xmin"], F.col("level")), _cell(b["xmax"], F.col("level")))))
    return df.withColumn("row", F.explode(F.sequence(_cell(b["ymin"], F.col("level")), _cell(b["ymax"], F.col("level")))))


def in_boxes(features: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each row of ``features`` once for every row of ``boxes`` whose closed box its own ``bbox`` meets.

    Both have a struct column ``bbox`` (``xmin, ymin, xmax, ymax``); that of the box comes back as ``box``, beside the
    other columns of both, which must have different names. Rows without a box meet nothing. Rows that
    are repeated in either table are repeated in the result.
    """
    one = _filed(features, "bbox")
    other = _filed(boxes.withColumnRenamed("bbox", "box"), "box")
    a, b = F.col("bbox"), F.col("box")
    here = ((F.col("level") == F.greatest("bbox_level", "box_level"))
            & (F.col("column") == _cell(F.greatest(a["xmin"], b["xmin"]), F.col("level")))
            & (F.col("row") == _cell(F.greatest(a["ymin"], b["ymin"]), F.col("level"))))
    return (one.join(other, ["level", "column", "row"]).where(here & meets(a, *[b[c] for c in BOX]))
            .drop("level", "column", "row", "bbox_level", "box_level"))
