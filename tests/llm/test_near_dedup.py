import random

import pytest

from riskatlas.llm.near_dedup import drop_near_copies, near_copies

SCHEMA = "doc_id long, text string, dropped_id string"


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def expected(rows, size, percent):
    """Brute force over all pairs."""
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def variants():
    """Made-up texts: groups of edited copies, a chain of small edits, and short and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(8):
            own = list(base)
            for _ in range(rng.randrange(1 + len(own) // 12)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
        chain = list(base)
        for _ in range(6):
            chain[rng.randrange(len(chain))] = word()
            texts.append("\t".join(chain).upper())
    texts += [None, "", " \n", "one", "One", "one two", "one  two", "a b c d e f", "a b c d e f g", "x " * 5000]
    rng.shuffle(texts)
    return [(i * 3, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_brute_force(spark, words):
    rows = variants()
    got = near_copies(spark.createDataFrame(rows, SCHEMA), words, 80).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows, words, 80)


def test_first_document_stays_and_null_ids_are_kept(spark):
    text = "a few words that several documents have in common"
    docs = spark.createDataFrame([(2, text, "p"), (1, text, "q"), (None, text, None), (3, None, "r")], SCHEMA)
    assert sorted(drop_near_copies(docs).collect(), key=str) == sorted([(1, text, "q"), (None, text, None), (3, None, "r")], key=str)
    assert near_copies(docs.limit(0)).count() == 0
