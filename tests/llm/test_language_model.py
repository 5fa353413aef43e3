import math
import random
from collections import Counter

import pytest

from riskatlas.llm import language_model
from riskatlas.llm.language_model import language_scores


def brute_force(texts, order):
    """The same scores, one word after the other."""
    split = {i: "".join(c.lower() if c < "\x7f" else c for c in t or "").split() for i, t in texts}
    runs = lambda words: Counter(tuple(words[k:k + n]) for n in range(1, order + 1) for k in range(len(words) - n + 1))
    own = {i: runs(words) for i, words in split.items()}
    counts = sum(own.values(), Counter())
    total = sum(len(words) for words in split.values())

    def score(i, run):
        if len(run) == 1:
            return counts[run] / total
        elsewhere = counts[run] - own[i][run]
        return elsewhere / counts[run[:-1]] if elsewhere else 0.4 * score(i, run[1:])

    return {i: (len(words), sum(math.log(score(i, tuple(words[max(0, k + 1 - order):k + 1]))) for k in range(len(words))) if words else None)
            for i, words in split.items()}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "SLICE", 2000)
    monkeypatch.setattr(language_model, "BUCKET_RUNS", 1000)
    rng = random.Random(9)
    words = [f"w{k}" for k in range(60)] + ["É", "The"]
    texts = [" ".join(words[min(int(rng.expovariate(0.1)), 61)] for _ in range(rng.randrange(50))) for _ in range(150)]
    texts += [None, "", " \n", "once", "W1", "w1 w2", "w1 w2", "w1 " * 4000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, pair int").repartition(4)
    got = language_scores(docs, order).collect()
    want = brute_force(list(enumerate(texts)), order)
    assert len(got) == len(texts)
    for r in got:
        n, score = want[r.doc_id]
        assert r.n_words == n and r.log_score == (None if score is None else pytest.approx(score))


def test_rare_words_are_unusual(spark):
    # The junk words are made up for the test; each occurs once.
    texts = ["the house has a garden"] * 20 + [" ".join(f"x{i}q{k}" for k in range(5)) for i in range(20)]
    got = {r.doc_id: r.perplexity for r in language_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert min(got[i] for i in range(20, 40)) > 10 * max(got[i] for i in range(20))


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a")], "doc_id long, text string")
    assert language_scores(docs.limit(0)).count() == 0
    assert [r.doc_id for r in language_scores(docs).collect()] == [1]
