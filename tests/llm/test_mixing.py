import random
import re
from collections import Counter, defaultdict

import pytest

from riskatlas.llm.mixing import mix_sources, mixed_words

SCHEMA = "doc_id long, text string, source string, cut string"


def made_up():
    rng = random.Random(3)
    rows = []
    for name, n in (("b", 900), ("a", 30), ("é", 60), ("Z", 200), (None, 45), ("", 5), ("empty", 3)):
        for _ in range(n):
            words = 0 if name == "empty" else rng.choice([0, 1, 20, 45, 300])
            rows.append((len(rows), None if words == 0 and rng.random() < 0.5 else "w\t" * words, name, "x"))
    return rows


def brute_force_targets(rows):
    """Deal out by weight; cap; deal out the excess, until no source is above its most."""
    size = defaultdict(int)
    for _, text, source, _ in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), 1.5 * sum(size.values())
    while left > 1e-6:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] > 2 * size[s]:
                left += target[s] - 2 * size[s]
                target[s] = 2.0 * size[s]
                open_.discard(s)
    return size, target


def test_targets_are_met_within_half_a_document(spark):
    rows = made_up()
    size, target = brute_force_targets(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixed_words(docs).collect()
    assert len(got) == len(rows)
    source, taken = {r[0]: r[2] for r in rows}, Counter()
    for r in got:
        own = source[r.doc_id]
        assert r.source_size == size[own] and r.target == pytest.approx(target[own])
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size
        taken[own] += r.taken
    assert all(abs(taken[s] - target[s]) <= 150.5 for s in size)
    assert sorted(mixed_words(docs.repartition(7)).collect()) == sorted(got)


def test_mix_repeats_whole_rows(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = {r.doc_id: r.taken // r.size for r in mixed_words(docs).collect() if r.size}
    mix = mix_sources(docs).collect()
    seen = Counter(r.doc_id for r in mix)
    assert all(seen[i] == n for i, n in taken.items())
    assert {tuple(r) for r in mix} <= set(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixed_words(docs).count() == mix_sources(docs).count() == 0
