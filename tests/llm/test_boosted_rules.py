import random
import re
from collections import Counter

import numpy as np

from riskatlas.llm.boosted_rules import document_quality_rules, quality_rules, train

TEXTS = [None, "", " \n\t", "a b c a b c d", "line one\nline one\n \n \nline  one\nlast", "é#ü *$ %&|<> x\x0by", "a a a a",
         "x\n" * 60, " ".join(f"w{k}" for k in range(80)), "\n\nq\nq", "one\r\ntwo\r\none\r\n", "\x85\xa0 nbsp wide", "z" * 300_000 + " z"]


def plain(text):
    """The same statistics, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {k + j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab \n#é") for _ in range(rng.randrange(400))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, score int")
    got = quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r[0]: tuple(r)[1:6] for r in got} == {k: plain(t) for k, t in enumerate(texts)}
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept == (not r.base_failed)


def test_score_only_falls_with_a_constrained_feature():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    good = (np.sin(9 * x[:, 0]) + x[:, 1] > 0.6).astype(float)
    free, bound = train(x, good, [0, 0, 0]), train(x, good, [-1, 0, 0])
    assert ((free.score(x) > 0) == good).mean() > 0.95
    steps = np.linspace(-0.1, 1.1, 200)
    for other in rng.random((50, 2)):
        line = np.column_stack([steps, np.tile(other, (200, 1))])
        assert (np.diff(bound.score(line)) <= 1e-12).all()


def test_verdicts_follow_the_labels(spark, medium):
    got = document_quality_rules(spark, medium).where("not base_failed")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = got.join(labels, "doc_id").select("quality", "kept").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)
