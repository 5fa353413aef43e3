"""Quality rules for documents: fixed limits on text statistics, then boosted trees.

The trees are trained on a bounded sample of labelled documents and scored on
all. Every tree is complete, so the whole model is three arrays (feature, limit,
leaf value), and a batch of documents walks down all trees by array indexing.
On features such as the share of symbols, quality may only fall as the value
rises, whatever the sample says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskatlas.llm.statistics import COUNTS, SHARES, column_counts, shares

#: At most so many labelled documents are used for training.
TRAINING_ROWS = 20_000
DEPTH, TREES, RATE, BINS = 3, 60, 0.2, 32


@dataclass
class Trees:
    """``feature`` and ``limit`` of the inner nodes and ``value`` of the leaves,
    one row per tree; a document goes right where its value is above the limit."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - (2**DEPTH - 1)]
        return total


def train(x: np.ndarray, good: np.ndarray, directions: list[int]) -> Trees:
    """Gradient boosting on the logistic loss. ``directions``: for each feature 1 or
    -1 if the score may only rise or fall with it, else 0.

    Both sides of a constrained split get the middle of their values as a bound for all
    leaves below, so the constraint holds for whole trees and hence for their sum.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    model = Trees(np.zeros((TREES, inner), dtype=np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), base)
    score = np.full(len(good), base)
    step = lambda g, h, low, high: np.clip(g / (h + 1.0), low, high)

    for t in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = good - p, p * (1 - p)
        members = {0: (np.arange(len(good)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = members.pop(node)
            g, h = gradient[rows].sum(), weight[rows].sum()
            best = (1e-3, None)
            for f, direction in enumerate(directions):
                gl = np.bincount(binned[rows, f], weights=gradient[rows], minlength=len(edges[f]) + 1).cumsum()[:-1]
                hl = np.bincount(binned[rows, f], weights=weight[rows], minlength=len(edges[f]) + 1).cumsum()[:-1]
                left, right = step(gl, hl, low, high), step(g - gl, h - hl, low, high)
                gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                gain[(hl < 1) | (h - hl < 1) | (direction * (right - left) < 0)] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (left[k] + right[k]) / 2 if direction else None, direction))
            if best[1] is None:  # everything goes left
                members[2 * node + 1], members[2 * node + 2] = (rows, low, high), (rows[:0], low, high)
                continue
            f, k, middle, direction = best[1]
            model.feature[t, node], model.limit[t, node] = f, edges[f][k]
            right = binned[rows, f] > k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[direction]
            members[2 * node + 1], members[2 * node + 2] = (rows[~right], *bounds[0]), (rows[right], *bounds[1])
        for node, (rows, low, high) in members.items():
            value = RATE * step(gradient[rows].sum(), weight[rows].sum(), low, high)
            model.value[t, node - inner] = value
            score[rows] += value
    return model


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(v, type=pa.int64()) for v in column_counts(text).values()], names=COUNTS)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Train on at most ``rows`` labelled documents, those with the smallest
    hashes of their ids. None if they don't show both qualities."""
    sample = (labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("id"), "quality")
              .orderBy(F.xxhash64("id"), "quality").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
             .select("quality", text_counts("text").alias("c")).select("quality", "c.*").toPandas())
    if found["quality"].nunique() < 2:
        return None
    x = shares({c: found[c].to_numpy() for c in COUNTS})
    return train(x, (found["quality"] > 0).to_numpy(dtype=float), list(SHARES.values()))


def quality_rules(docs: DataFrame, labels: DataFrame, least_score: float = 0.0) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored): its
    ``COUNTS``, ``base_failed``, the trees' log-odds ``score`` and ``kept``.

    A document fails outright with under 50 words or with over half of its words in
    repeated three-word phrases. Of the others, those with a score below
    ``least_score`` are dropped. Null texts count as empty, so they fail. Without
    labels of both kinds the score is null and only the fixed limits apply.
    """
    model = fit(docs, labels)

    @F.arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        columns = {name: np.asarray(counts.field(k)) for k, name in enumerate(COUNTS)}
        return pa.array(model.score(shares(columns)))

    failed = (F.col("c.n_words") < 50) | (100 * F.col("c.n_repeat_words") > 50 * F.col("c.n_words"))
    return (docs.select("doc_id", text_counts("text").alias("c"))
            .select("doc_id", "c", failed.alias("base_failed"), (score("c") if model else F.lit(None).cast("double")).alias("score"))
            .select("doc_id", "c.*", "base_failed", "score",
                    (~F.col("base_failed") & (F.coalesce("score", F.lit(least_score)) >= least_score)).alias("kept")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
