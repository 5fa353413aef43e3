"""A quality classifier for documents, co-trained on two views of each document.

One classifier sees only the text (words, and binned statistics), the other only the
metadata (source, language, length). In each round both score every document that has
no label; where one of them is confident, its verdict can join the training set of the
other. After some rounds, both scores are calibrated and combined on labelled
documents that took no part in training, and every document is scored.

Scoring runs in tasks, over all documents. Training runs on the driver, on a bounded
sample of the labelled documents and of each view's confident verdicts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from riskatlas.llm.statistics import counts, shares
from riskatlas.llm.storage import stored
from riskatlas.llm.words import constants, hash_spans, mix, text_slices

#: At most so many documents with a label are used for training, and in each round about so many verdicts of each view.
LABELLED_ROWS, TAUGHT_ROWS = 12_000, 4_000
ROUNDS, CONFIDENT, STEPS = 3, 0.97, 150
#: A text feature counts if its shares in good and bad documents differ by so many standard errors.
LEAST_Z = 4.0

LETTER = np.zeros(256, dtype=bool)
LETTER[48:58] = LETTER[97:123] = LETTER[128:] = True
#: Width of the bins of each statistic; word counts are binned by their logarithm.
BIN_WIDTH = np.array([0.5, 1.0, 0.05, 0.1, 0.1, 0.05, 0.05, 0.1])


def text_features(texts_lower, texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text as (row, 64-bit id): its words, lower-cased
    and without marks, and the bins its statistics fall in."""
    starts, ends, rows = texts_lower.spans(~LETTER[texts_lower.data])
    x = shares(counts(texts))
    x[:, 0] = np.log2(1 + x[:, 0])
    bins = mix((np.minimum(x / BIN_WIDTH, 1000)).astype(np.uint64) + constants(len(BIN_WIDTH), 31))
    rows = np.concatenate((rows, np.repeat(np.arange(len(texts)), bins.shape[1])))
    return rows, np.concatenate((hash_spans(texts_lower.data, starts, ends), bins.ravel()))


def distinct(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, rows))
    rows, ids = rows[order], ids[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (ids[1:] != ids[:-1])
    return rows[new], ids[new]


def sliced_features(column: pa.Array):
    """``text_features`` a few megabytes at a time: first row, number of rows, rows, ids."""
    for lower, plain in zip(text_slices(column, lower=True), text_slices(column), strict=True):
        yield plain.first, len(plain), *text_features(lower, plain)


@F.arrow_udf(ArrayType(LongType()))
def feature_ids(text: pa.Array) -> pa.Array:
    parts = [pa.array([], type=pa.list_(pa.int64()))]
    for _, n, rows, ids in sliced_features(text):
        rows, ids = distinct(rows, ids)
        parts.append(pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), ids.view(np.int64)))
    return pa.concat_arrays(parts)


@dataclass
class Linear:
    """Logistic regression over sparse binary features: ``ids`` sorted, with weights."""

    ids: np.ndarray
    weights: np.ndarray
    bias: float

    def known(self, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct features that the model has, as (row, index)."""
        if not len(self.ids):
            return rows[:0], rows[:0]
        # Most features are unknown; the first 16 bits of their ids show that without a search.
        begins = np.zeros(1 << 16, dtype=bool)
        begins[self.ids >> np.uint64(48)] = True
        likely = begins[ids >> np.uint64(48)]
        rows, ids = rows[likely], ids[likely]
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        hit = self.ids[at] == ids
        pairs = np.unique(rows[hit] * len(self.ids) + at[hit])
        return pairs // len(self.ids), pairs % len(self.ids)

    def score(self, rows: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
        """Log-odds for each of ``n`` rows."""
        rows, at = self.known(rows, ids)
        return self.bias + np.bincount(rows, weights=self.weights[at], minlength=n)


def select(rows: np.ndarray, ids: np.ndarray, good: np.ndarray, least_z: float) -> np.ndarray:
    """Ids that tell good documents from bad ones better than chance would."""
    names, at = np.unique(ids, return_inverse=True)
    n1, n0 = max(good.sum(), 1), max((1 - good).sum(), 1)
    in_good = np.bincount(at, weights=good[rows], minlength=len(names))
    in_bad = np.bincount(at, weights=1 - good[rows], minlength=len(names))
    p = (in_good + in_bad + 1) / (n1 + n0 + 2)
    z = np.abs(in_good / n1 - in_bad / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    return names[z >= least_z]


def fit_linear(rows: np.ndarray, ids: np.ndarray, good: np.ndarray, least_z: float) -> Linear:
    """Fit to ``good`` (0 to 1 for each row) by gradient steps with momentum.
    Both classes weigh the same, so a rare one isn't ignored."""
    model = Linear(select(rows, ids, good, least_z), np.empty(0), 0.0)
    model.weights = np.zeros(len(model.ids))
    rows, at = model.known(rows, ids)
    weight = np.where(good > 0.5, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) / len(good)
    first, second = np.zeros((2, len(model.ids) + 1))
    for t in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-model.bias - np.bincount(rows, weights=model.weights[at], minlength=len(good))))
        error = weight * (p - good)
        gradient = np.append(np.bincount(at, weights=error[rows], minlength=len(model.ids)) + 1e-4 * model.weights, error.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        step = 0.1 * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        model.weights -= step[:-1]
        model.bias -= step[-1]
    return model


def combine(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the views' log-odds and a constant, which make the sum the log-odds
    of a good document (Newton steps of logistic regression)."""
    x = np.column_stack([np.clip(scores, -15, 15), np.ones(len(good))])
    w, ridge = np.zeros(x.shape[1]), np.diag([*[0.5] * scores.shape[1], 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - good) + ridge @ w)
    w[:-1] = np.maximum(w[:-1], 0)
    return w


@dataclass
class CoTrained:
    """Both views' models, and how their scores are combined."""

    text: Linear
    metadata: Linear
    weights: np.ndarray


Features = tuple[np.ndarray, np.ndarray]


@dataclass
class Sample:
    """Documents to learn from: each view's features, and a verdict (1 or 0, NaN for none) for each view to learn."""

    text: Features
    metadata: Features
    text_good: np.ndarray
    metadata_good: np.ndarray


def part(features: Features, rows: np.ndarray) -> Features:
    """The features of some rows, which are numbered anew."""
    number = np.full(int(max(features[0].max(initial=0), rows.max(initial=0))) + 1, -1)
    number[rows] = np.arange(len(rows))
    inside = number[features[0]] >= 0
    return number[features[0][inside]], features[1][inside]


def joined(one: Features, n: int, other: Features) -> Features:
    """The features of two samples, the first of ``n`` rows."""
    return np.concatenate((one[0], other[0] + n)), np.concatenate((one[1], other[1]))


def co_train(labelled: Sample, taught: Callable[[Linear, Linear], Sample], rounds: int = ROUNDS) -> CoTrained:
    """``taught`` gives unlabelled documents of which the text or the metadata model is sure,
    with its verdict for the other view to learn. Every fifth labelled document is held back for
    calibration."""
    n = len(labelled.text_good)
    held, own = np.arange(n)[::5], np.delete(np.arange(n), np.s_[::5])
    sample = Sample(part(labelled.text, own), part(labelled.metadata, own), labelled.text_good[own], labelled.metadata_good[own])

    def fitted(extra: Sample | None) -> tuple[Linear, Linear]:
        models = []
        for features, good, least_z in (("text", "text_good", LEAST_Z), ("metadata", "metadata_good", 2.0)):
            x, y = getattr(sample, features), getattr(sample, good)
            if extra is not None:
                learn = np.flatnonzero(~np.isnan(getattr(extra, good)))
                x, y = joined(x, len(y), part(getattr(extra, features), learn)), np.concatenate((y, getattr(extra, good)[learn]))
            models.append(fit_linear(*x, y, least_z))
        return models[0], models[1]

    text, metadata = fitted(None)
    for _ in range(rounds):
        text, metadata = fitted(taught(text, metadata))
    scores = np.column_stack([text.score(*part(labelled.text, held), len(held)), metadata.score(*part(labelled.metadata, held), len(held))])
    return CoTrained(text, metadata, combine(scores, labelled.text_good[held]))


def metadata_ids():
    """Source, language, their pair, and the length's order of magnitude. Nulls are values too."""
    source, lang = F.coalesce(F.col("source").cast("string"), F.lit("\0")), F.coalesce(F.col("lang").cast("string"), F.lit("\0"))
    length = F.coalesce(F.floor(2 * F.log2(F.greatest(F.col("n_chars"), F.lit(0)) + 1.0)), F.lit(-1))
    return F.array(F.xxhash64(F.lit("source"), source), F.xxhash64(F.lit("lang"), lang), F.xxhash64(source, lang),
                   F.xxhash64(F.lit("length"), length))


def log_odds(text: Linear, metadata: Linear) -> Column:
    """Both views' scores of each document, as ``text`` and ``metadata``."""
    @F.arrow_udf("text double, metadata double")
    def scores(texts: pa.Array, values: pa.Array) -> pa.Array:
        sizes = np.asarray(values.value_lengths())
        rows, ids = np.repeat(np.arange(len(sizes)), sizes), np.asarray(values.flatten()).view(np.uint64)
        second = metadata.score(rows, ids, len(sizes))
        first = np.zeros(len(sizes))
        for at, n, rows, ids in sliced_features(texts):
            first[at:at + n] = text.score(rows, ids, n)
        return pa.StructArray.from_arrays([pa.array(first), pa.array(second)], names=["text", "metadata"])

    return scores("text", metadata_ids())


def sampled(docs: DataFrame, chosen: DataFrame) -> Sample:
    """The documents that ``chosen`` (``id, text_good, metadata_good``, few rows) names, in a
    fixed order. Only their texts are looked at; of rows that repeat an id, one counts."""
    rows = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
            .groupBy("id", "text_good", "metadata_good").agg(F.min(F.struct("text", "source", "lang", "n_chars")).alias("row"))
            .select("id", "text_good", "metadata_good", "row.*")
            .select("text_good", "metadata_good", feature_ids("text").alias("text_ids"), metadata_ids().alias("metadata_ids"),
                    F.xxhash64("id").alias("spot"), "id").toArrow().sort_by([("spot", "ascending"), ("id", "ascending")]))

    def features(name: str) -> Features:
        column = rows[name].combine_chunks()
        sizes = np.asarray(column.value_lengths())
        return np.repeat(np.arange(len(sizes)), sizes), np.asarray(column.flatten()).view(np.uint64)

    verdicts = [rows[name].to_numpy().astype(np.float64) for name in ("text_good", "metadata_good")]
    return Sample(features("text_ids"), features("metadata_ids"), *verdicts)


def confident(docs: DataFrame, verdicts: DataFrame, text: Linear, metadata: Linear, rows: int) -> Sample:
    """Score all documents without a label, and draw about ``rows`` of those each view is sure of.

    The draw takes the documents whose hashed ids lie below a bound, which follows from the number of sure
    ones. So any document can be drawn, and nothing is sorted.
    """
    sure = -float(np.log(1 / CONFIDENT - 1))
    # Repeated ids count once. The scores are small, so joining and counting them is cheap.
    scored = stored(docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), log_odds(text, metadata).alias("s"))
                    .groupBy("id").agg(F.min("s.text").alias("text"), F.min("s.metadata").alias("metadata"))
                    .where((F.abs("text") >= sure) | (F.abs("metadata") >= sure)).join(verdicts, "id", "left_anti"))
    found = scored.agg(F.count_if(F.abs("text") >= sure), F.count_if(F.abs("metadata") >= sure)).first()
    spot = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 40))
    verdict = lambda view, n: F.when((F.abs(view) >= sure) & (spot < int((1 << 40) * min(1.0, rows / max(n, 1)))), (F.col(view) > 0).cast("double"))
    # What one view is sure of, the other one learns.
    return sampled(docs, scored.select("id", verdict("metadata", found[1]).alias("text_good"), verdict("text", found[0]).alias("metadata_good"))
                   .where("text_good is not null or metadata_good is not null"))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_ROWS, taught: int = TAUGHT_ROWS,
        rounds: int = ROUNDS) -> CoTrained | None:
    """Train on the ``labelled`` documents with the smallest hashes of their ids, and in each
    round on about ``taught`` confident verdicts of each view. None if the labels don't show both classes.

    A document is good if its quality is 1 and it isn't toxic.
    """
    verdicts = (labels.where("doc_id is not null and quality is not null")
                .groupBy(F.col("doc_id").alias("id")).agg(F.min(((F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")).alias("good")))
    sample = sampled(docs, verdicts.orderBy(F.xxhash64("id")).limit(labelled).select("id", F.col("good").alias("text_good"), F.col("good").alias("metadata_good")))
    if len(np.unique(sample.text_good)) < 2:
        return None
    return co_train(sample, lambda text, metadata: confident(docs, verdicts, text, metadata, taught), rounds)


def with_quality(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``probability`` that it is a good
    document; null without a model."""
    row = F.struct("*").alias("row")
    if model is None:
        return docs.select(row, F.lit(None).cast("double").alias("probability"))
    first, second, constant = (float(w) for w in model.weights)
    within = lambda c: F.least(F.greatest(c, F.lit(-15.0)), F.lit(15.0))
    return (docs.select(row, log_odds(model.text, model.metadata).alias("s"))
            .select("row", (1 / (1 + F.exp(-(first * within(F.col("s.text")) + second * within(F.col("s.metadata")) + constant)))).alias("probability")))


def classified(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text, source, lang, n_chars``; other columns
    are ignored): ``doc_id, probability, kept``.

    Nulls are allowed everywhere; a null text counts as empty. Rows that repeat an
    id are scored one by one. Without labels of both classes the probability is null and
    all documents are kept.
    """
    return (with_quality(docs.select("doc_id", "text", "source", "lang", "n_chars"), fit(docs, labels))
            .select("row.doc_id", "probability", (F.coalesce("probability", F.lit(1.0)) >= least).alias("kept")))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts."""
    return with_quality(docs, fit(docs, labels)).where(F.coalesce("probability", F.lit(1.0)) >= least).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality and verdict for every document."""
    return classified(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
