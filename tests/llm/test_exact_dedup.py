import hashlib
import re
from collections import defaultdict

import pytest

from riskatlas.llm.exact_dedup import drop_copies, exact_copies

SCHEMA = "doc_id long, text string, kept_id string"
ROWS = ([(i, "a  b\tc" if i % 2 else "a b c", "x") for i in range(50, 90)]
        + [(7, None, "x"), (5, "", None), (6, " ", "x"), (4, "\n\n", "x"), (9, "é" * 3000, "x"), (8, "é" * 3000, "y"),
           (10, "once", "x"), (11, "a b", "x"), (12, "a b", "x")])


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("share", [3, 1000])
def test_equals_brute_force_with_and_without_frequent_texts(spark, share):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[plain(text)].append(i)
    want = {(i, min(groups[plain(t)]), len(groups[plain(t)]), i == min(groups[plain(t)]),
             hashlib.sha256(plain(t).encode()).hexdigest()) for i, t, _ in ROWS}
    got = exact_copies(spark.createDataFrame(ROWS, SCHEMA).repartition(5), share).collect()
    assert len(got) == len(ROWS) and {tuple(r) for r in got} == want


def test_one_row_stays_for_each_text(spark):
    rows = [*ROWS, ROWS[-1], (None, "no id", "x"), (None, "no id", "x"), (None, "once", "x")]
    got = drop_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text or "" for r in got) == sorted({plain(t): t or "" for _, t, _ in sorted(rows, key=lambda r: -(r[0] or 10**9))}.values())
    assert len(got) == len({plain(t) for _, t, _ in rows})


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
