import hashlib
import math
import os

import duckdb
import pytest

from riskatlas.llm.vector_codes import compressed, embedding_codes

SCHEMA = "vec_id long, vector array<float>, label int, codes string"


def expected(rows, parts, entries, rounds):
    """Plain Python, one vector after the other."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    first = sorted(rows, key=lambda r: r[0])[:entries]
    books = [[cut(v, p) for _, v, _ in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda v, p: min((distance(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            groups = {}
            for _, v, _ in rows:
                groups.setdefault(best(v, p)[1], []).append(cut(v, p))
            new.append([[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(books[p])])
        books = new
    return {i: ([best(v, p)[1] for p in range(parts)], sum(best(v, p)[0] for p in range(parts))) for i, v, _ in rows}, books


def table(folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    return path if os.path.isfile(path) else os.path.join(path, "*.parquet")


def test_codes_of_embeddings_equal_plain_python(spark, small):
    rows = duckdb.sql(f"select vec_id, embedding, label from '{table(small, 'embeddings')}'").fetchall()
    codes, books = expected(rows, 16, 64, 2)
    labels = {i: label for i, _, label in rows}
    totals = {}
    for i, (_, error) in codes.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    got = {tuple(r) for r in embedding_codes(spark, small).collect()}
    assert got == {(i, "".join(f"{c:02x}" for c in code), error, totals[labels[i]], digest) for i, (code, error) in codes.items()}


def test_broken_short_and_equal_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, -1.0, 0.5, 0.001], 1, "x"), (3, [1.0, -1.0, 0.5, 0.0], None, "x"), (9, [1.0, -1.0, 0.5, 0.0], None, None),
            (1, [nan, 0.0, 0.0, 0.0], 1, "x"), (2, [0.0, None, 0.0, 0.0], 1, "x"), (4, None, 1, "x"), (6, [0.0, inf, 0.0, 0.0], 1, "x"), (7, [-0.001, 0.0, 0.0, 0.0], 2, "x")]
    codes, books = expected(rows, 2, 3, 2)
    got, own = compressed(spark.createDataFrame(rows, SCHEMA), parts=2, entries=3, rounds=2)
    assert {r.vec_id: (r.codes, r.error) for r in got.collect()} == codes
    assert own.tolist() == books
    short, _ = compressed(spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0, 0.0, 0.0], 1, "x"), (3, [], 1, "x"), (3, [], 1, "x")], SCHEMA), parts=2, entries=2, rounds=0)
    assert sorted((r.vec_id, r.error) for r in short.collect()) == [(1, 0), (2, 0), (3, 65536), (3, 65536)]
    assert compressed(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_large_components_do_not_overflow(spark):
    rows = [(k, [3e38 * (-1) ** k, float(k)], 1, "x") for k in range(4)]
    got, _ = compressed(spark.createDataFrame(rows, SCHEMA), parts=1, entries=2, rounds=1)
    assert all(r.error >= 0 for r in got.collect())
