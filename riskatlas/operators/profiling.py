"""Profiling and reporting operators: shares, ranked top-k lists and
descriptive statistics.

Top-k lists use ``orderBy().limit()``, which Spark plans as a distributed
take-ordered (each partition keeps its own k best); only the k winners are
numbered, so no window ever spans a large table. Shares divide by a total
computed as a scalar subquery, so the group table is never re-scanned by the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins in which a pass of the search for exact quantiles counts.
BINS = 4096


def shares(df: DataFrame, label_col: str, count_name: str, pct_name: str = "pct",
           keep_null_label: bool = False) -> DataFrame:
    """Rows per label and their percentage of all rows of ``df`` (nulls included).

    The total is a window sum over the grouped rows (one per label, so few),
    taken before null labels are removed; ``df`` is read once.
    """
    grouped = df.groupBy(label_col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    out = grouped.withColumn(pct_name, F.col(count_name).cast("double") / total.cast("double") * 100.0)
    return out if keep_null_label else out.where(F.col(label_col).isNotNull())


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in that order."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def two_sided(df: DataFrame, value: str, key: str, k: int, high: str, low: str,
              columns: Sequence[str], side_name: str = "side", rank_name: str = "rank") -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``value``, ties by ``key`` ascending.

    The low side starts with the lowest. Rows with a null value are left out.
    """
    valued = df.where(F.col(value).isNotNull())
    top = ranked_top(valued, [F.col(value).desc(), F.col(key).asc()], k, rank_name)
    bottom = ranked_top(valued, [F.col(value).asc(), F.col(key).asc()], k, rank_name)
    cols = [side_name, *columns, rank_name]
    return (top.withColumn(side_name, F.lit(high)).select(*cols)
            .unionByName(bottom.withColumn(side_name, F.lit(low)).select(*cols)))


def exact_quantiles(values: DataFrame, fractions: Sequence[float]) -> list[float | None]:
    """Exact quantiles of the one double column of ``values``, interpolated between neighbours; null and NaN don't count.

    Each pass counts the values around every wanted rank in ``BINS`` equal bins, and the next one looks only
    into the bin that holds the rank, until that has a single value. So no task and no process holds more than the
    bins, however many distinct values there are. A handful of passes suffices for most columns.
    """
    v = F.col(values.columns[0])
    values = values.where(v.isNotNull() & ~F.isnan(v))
    n, least, most = values.agg(F.count("*"), F.min(v), F.max(v)).first()
    if not n:
        return [None] * len(fractions)
    places = [q * (n - 1) for q in fractions]
    # For each rank the values it lies between, and how many rows are below them.
    around = {rank: (least, most, 0) for place in places for rank in (math.floor(place), math.ceil(place))}
    while spans := sorted({(lo, hi) for lo, hi, _ in around.values() if lo < hi}):
        # Halves first, since the difference of two large numbers may not be a number.
        inside = [F.when(v.between(lo, hi), F.struct(F.lit(k).alias("span"), F.least(F.floor(
            (v / 2 - lo / 2) / (hi / 2 - lo / 2) * BINS), F.lit(BINS - 1)).alias("bin"))) for k, (lo, hi) in enumerate(spans)]
        bins = (values.select(v.alias("v"), F.coalesce(*inside).alias("at")).where("at is not null").groupBy("at")
                .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("at").collect())
        for rank, (lo, hi, below) in around.items():
            for b in bins if lo < hi else []:
                if spans[b["at"]["span"]] == (lo, hi):
                    if rank < below + b["n"]:
                        around[rank] = (b["lo"], b["hi"], below)
                        break
                    below += b["n"]
    between = lambda place, lower, upper: lower if lower == upper else (math.ceil(place) - place) * lower + (place - math.floor(place)) * upper
    return [between(place, around[math.floor(place)][0], around[math.ceil(place)][0]) for place in places]


def describe(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max.

    The column is held while the quartiles are searched, so ``df`` is computed once."""
    values = df.select(F.col(col).cast("double").alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quartiles = exact_quantiles(values, [0.25, 0.5, 0.75])
        count, mean, std, least, most = values.agg(F.count("v"), F.avg("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    finally:
        values.unpersist()
    return df.sparkSession.createDataFrame(
        [(count, mean, std, least, *quartiles, most)],
        "count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double")


def yearly_median(df: DataFrame, keys: Sequence[str], value: str, count_name: str, median_name: str,
                  times: str | None = None) -> DataFrame:
    """Row count and exact median (mean of the middle two for even counts) per key.
    A row counts as often as its column ``times`` says."""
    n = F.col(times) if times else F.lit(1).cast("long")
    return df.groupBy(*keys).agg(
        F.sum(n).alias(count_name),
        F.percentile(F.col(value).cast("double"), 0.5, n).alias(median_name),
    )
