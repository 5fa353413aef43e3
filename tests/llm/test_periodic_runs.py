import hashlib
import random
import re

from riskatlas.llm.periodic_runs import collapsed_runs, run_summary

SCHEMA = "doc_id long, text string, runs string"


def runs(words):
    """All maximal stretches of every period, then those whose period is the smallest."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i) + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, found):
    dropped = {k for a, size, q in found for k in range(a + q, a + size)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def texts():
    """Made-up texts that repeat themselves in many ways, and odd ones."""
    rng = random.Random(4)
    word = lambda k: "é" * (k % 3) + "abcdefghij"[k % 10] * (1 + k // 10)
    out = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b " * 3 + "a", "x " * 3000, ("a " * 7 + "b ") * 9, " ".join("abaababaabaab" * 30),
           "y z " * 200 + "q " + "y z " * 300]
    for n in (8, 30, 100, 400):
        for kinds in (1, 2, 3, 8, 40):
            for _ in range(6):
                line = []
                while len(line) < n:
                    if rng.random() < 0.5 or not line:
                        line.append(word(rng.randrange(kinds)))
                    else:
                        block = line[-rng.randrange(1, 1 + min(len(line), 20)):]
                        line += (block * rng.randrange(1, 8))[:rng.randrange(1, 150)]
                out.append(rng.choice(["", " "]) + rng.choice([" ", "  ", "\n"]).join(line))
    bits = ["a"]
    for _ in range(11):
        bits += ["b" if x == "a" else "a" for x in bits]
    return [*out, " ".join(bits), " ".join(bits[:64]) + " c" * 9]


def test_runs_equal_brute_force(spark):
    rows = [(k, t, "x") for k, t in enumerate(texts())]
    got = {r.doc_id: r for r in collapsed_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        found = runs(words)
        assert [tuple(r) for r in got[k].runs] == found, (k, (text or '')[:80])
        assert (got[k].n_words, got[k].collapsed) == (len(words), collapsed(words, found))


def test_summary_names_the_longest_run(spark):
    text = "a b " * 4 + "and " + "c " * 8 + "end"
    first, none = run_summary(spark.createDataFrame([(1, text, "x"), (2, None, "x")], SCHEMA)).orderBy("doc_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 8, 2, 4000, digest("0,8,2\n9,8,1\n"), digest("a b and c end"))
    assert tuple(none) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert run_summary(spark.createDataFrame([], SCHEMA)).count() == 0
