"""Classification of measurements into labelled bands and of labels into
ranks and penalties.

Bins are right-closed, as ``pandas.cut`` defines them: a value equal to an
edge falls in the lower band. ``Bucketizer`` and ``width_bucket`` are
left-closed, so the bands are written as ``when`` chains instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coastal erosion by 2055 in metres: (upper edge, label), lowest first.
EROSION_BANDS = ((0.0, "none"), (0.5, "low"), (2.0, "medium"), (10.0, "high"))
EROSION_TOP_LABEL = "critical"

# Hot days per year: the lowest band starts just above -0.001.
HEAT_LOWER_EDGE = -0.001
HEAT_BANDS = ((1.0, "negligible"), (5.0, "low"), (15.0, "moderate"), (30.0, "high"))
HEAT_TOP_LABEL = "extreme"

# Net migration rate, % of gross flow.
MIGRATION_BANDS = ((-5.0, "strong_decline"), (-1.0, "mild_decline"), (1.0, "stable"), (5.0, "mild_growth"))
MIGRATION_TOP_LABEL = "strong_growth"

# Area score bands; left-closed, highest first (the dash is an em dash).
SCORE_BANDS = ((75.0, "A — Very Attractive"), (60.0, "B — Attractive"), (45.0, "C — Average"), (30.0, "D — At Risk"))
SCORE_BOTTOM_LABEL = "E — High Risk"

# Flood zone ranks: FZ3 above FZ2 above any other label.
FLOOD_ZONE_RANKS = {"FZ3": 2, "FZ2": 1}
# Penalties used by the score: label -> penalty, anything else 0.
FLOOD_PENALTIES = {"FZ3": 1.0, "FZ2": 0.5}
EROSION_PENALTIES = {"critical": 1.0, "high": 0.75, "medium": 0.5, "low": 0.25}
# Erosion ranking used to pick the worst band of a postcode.
EROSION_RANKS = {"critical": 5, "high": 4, "medium": 3, "low": 2, "unknown": 1, "none": 0}


def right_closed_bins(
    value: Column,
    bands: Sequence[tuple[float, str]],
    top_label: str,
    fallback: str = "unknown",
    lower_edge: float | None = None,
) -> Column:
    """Label ``value`` by right-closed bins.

    ``bands`` is a list of (upper edge, label), lowest first; values above the
    last edge get ``top_label``. With ``lower_edge`` set, values at or below it
    are out of range and get ``fallback``, like nulls.
    """
    expr = F.when(value.isNull(), F.lit(fallback))
    if lower_edge is not None:
        expr = expr.when(value <= F.lit(lower_edge), F.lit(fallback))
    for edge, label in bands:
        expr = expr.when(value <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(top_label))


def erosion_band(metres: Column) -> Column:
    return right_closed_bins(metres, EROSION_BANDS, EROSION_TOP_LABEL)


def heat_band(days_per_year: Column) -> Column:
    return right_closed_bins(days_per_year, HEAT_BANDS, HEAT_TOP_LABEL, lower_edge=HEAT_LOWER_EDGE)


def migration_band(rate: Column) -> Column:
    return right_closed_bins(rate, MIGRATION_BANDS, MIGRATION_TOP_LABEL)


def score_band(score: Column) -> Column:
    """Left-closed score band; a null score gives a null band."""
    expr = F.when(score.isNull(), F.lit(None).cast("string"))
    for edge, label in SCORE_BANDS:
        expr = expr.when(score >= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(SCORE_BOTTOM_LABEL))


def map_label(label: Column, mapping: Mapping[str, float | int], default: float | int) -> Column:
    """Look a label up in a constant map, with ``default`` for anything else.

    Labels are compared exactly; a null label gets the default.
    """
    expr = None
    for key, val in mapping.items():
        expr = (F.when if expr is None else expr.when)(label == F.lit(key), F.lit(val))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
