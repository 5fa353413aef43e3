from itertools import combinations

import numpy as np
import pyarrow as pa
from riskatlas.operators import validity
from riskatlas.operators.validity import ring_self_intersects


def side(a, b, p):
    return np.sign((b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]))


def share_a_point(a, b, c, d):
    def on(p, q, r):
        return side(p, q, r) == 0 and min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    return (side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
            or on(a, b, c) or on(a, b, d) or on(c, d, a) or on(c, d, b))


def test_small_rings_equal_all_pairs():
    random = np.random.default_rng(1)
    seen = set()
    for k in range(1500):
        n = random.integers(4, 12)
        if k % 2:
            ring = random.integers(0, 9, (n, 2)).astype(float)
        else:
            angle, reach = np.sort(random.random(n)) * 2 * np.pi, 500 + 500 * random.random(n)
            ring = np.round(np.column_stack([reach * np.cos(angle), reach * np.sin(angle)]))
        ring = np.vstack([ring, ring[:1]])
        edges = list(zip(ring[:-1], ring[1:], strict=True))
        crossed = any(share_a_point(*edges[i], *edges[j]) for i, j in combinations(range(n), 2) if 1 < j - i < n - 1)
        assert ring_self_intersects(*ring.T) == crossed, ring
        seen.add(crossed)
    assert seen == {True, False}


def test_long_winding_river():
    along = np.linspace(0, 400 * np.pi, 150_000)
    bank = np.column_stack([3000 * np.sin(along), 10 * along])
    ring = np.vstack([bank, bank[::-1] - (40, 0), bank[:1]])
    assert not ring_self_intersects(*ring.T)
    assert not ring_self_intersects(*ring.T[::-1])
    ring[75_000] += (60, 0)
    ring[225_000] += (60, 0)
    assert ring_self_intersects(*ring.T)


def test_small_rings_are_tested_together(monkeypatch):
    random = np.random.default_rng(2)
    rings = [random.integers(0, 9, (n, 2)).astype(float) for n in random.integers(1, 12, 600)]
    rings = [np.vstack([ring, ring[:1]]) for ring in rings]
    rings[7][0, 0] = np.nan
    alone = [ring_self_intersects(*ring.T) for ring in rings]
    calls, orient = [], validity._orient
    monkeypatch.setattr(validity, "_orient", lambda *a: calls.append(1) or orient(*a))
    column = pa.array([[[[{"x": x, "y": y} for x, y in ring]]] for ring in rings])
    assert validity.geometry_validity(column).to_pylist() == [not crossed for crossed in alone]
    assert len(calls) < 50 and len(set(alone)) == 2
