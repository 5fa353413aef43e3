import numpy as np
from pyspark.sql import functions as F

from riskatlas.llm.cotraining import CONFIDENT, Linear, Sample, classified, co_train, confident, good_documents, part

LABELS = "doc_id long, quality int, toxic int"


def accuracy(rows):
    good = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.kept for r in rows if r.quality == 0 or r.toxic == 1]
    return sum(good) / len(good), 1 - sum(bad) / len(bad)


def test_held_out_documents(spark, data_root):
    """Train without the labels of every third document, judge on those."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    got = classified(docs, labels.where("doc_id % 3 > 0"))
    kept, caught = accuracy(got.join(labels.where("doc_id % 3 = 0"), "doc_id").collect())
    assert kept >= 0.98 and caught >= 0.9


def test_small_corpus_keeps_clean_documents(spark, medium):
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    kept, caught = accuracy(classified(docs, labels).join(labels, "doc_id").collect())
    assert kept >= 0.98 and caught >= 0.8


def test_each_view_learns_from_the_other():
    """Made-up documents of which few have a label: the views agree on the class only."""
    rng = np.random.default_rng(4)
    n = 4000
    truth = rng.random(n) < 0.5
    view = lambda size, noise: (np.arange(n), (rng.integers(0, size, n) * 2 + (truth ^ (rng.random(n) < noise))).astype(np.uint64) + 7)
    text, metadata = view(3, 0.0), view(40, 0.02)
    own, pool = np.arange(150), np.arange(150, n)
    sample = Sample(part(text, own), part(metadata, own), *[truth[own].astype(float)] * 2)

    def taught(*models):
        """Each view learns what the other one is sure of."""
        features = part(text, pool), part(metadata, pool)
        chances = [1 / (1 + np.exp(-m.score(*f, len(pool)))) for m, f in zip(models, features, strict=True)]
        by_text, by_metadata = (np.where(np.maximum(p, 1 - p) >= CONFIDENT, p > 0.5, np.nan) for p in chances)
        return Sample(*features, by_metadata, by_text)

    rest = np.arange(n) >= 150
    right = lambda m: ((m.metadata.score(*metadata, n) > 0) == truth)[rest].mean()
    assert right(co_train(sample, taught, rounds=3)) > max(0.95, right(co_train(sample, taught, rounds=0)))


def test_every_unlabelled_document_can_be_drawn(spark):
    """Of made-up documents, both views are sure; the draw is bounded, unless the bound allows for all."""
    always = Linear(np.empty(0, np.uint64), np.empty(0), 9.0)
    docs = spark.range(3000).selectExpr("id doc_id", "'a text' text", "'s' source", "'en' lang", "6L n_chars")
    docs = docs.unionByName(docs.where("doc_id = 7")).unionByName(docs.selectExpr("null doc_id", "text", "source", "lang", "n_chars"))
    labelled = spark.range(1000).selectExpr("id", "1D good")
    drawn = lambda rows: len(confident(docs, labelled, always, always, rows).text_good)
    assert drawn(5000) == 2000 and 120 < drawn(200) < 280


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars long, probability string"
    rows = [(1, None, None, None, None, "x"), (1, None, None, None, None, "x"), (None, "", "s", "en", -5, None), (3, "é " * 200_000, "s", "en", 3, "x")]
    docs = spark.createDataFrame(rows, schema)
    none = spark.createDataFrame([], LABELS)
    both = spark.createDataFrame([(1, 0, 0), (1, 1, None), (3, 1, 0), (None, 1, 1), (9, None, 1)], LABELS)
    assert [r.kept for r in classified(docs, none).collect()] == [True] * 4
    assert len(classified(docs, both).where(F.col("probability").between(0, 1)).collect()) == 4
    assert good_documents(docs, none).schema == docs.schema
    assert classified(docs.limit(0), both).count() == 0
