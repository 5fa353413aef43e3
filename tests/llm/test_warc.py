import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riskatlas.llm.warc import MAGIC, read_archives, write_archives

#: Made up, with pages that quote whole records.
QUOTED = (f"before\r\n\r\n{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
          f"{MAGIC}WARC-Type: resource\r\nContent-Length: 1000000\r\n\r\nafter")
PAGES = [None, "", "", "<p>é漢😀</p>", "same", "same", "same", QUOTED, QUOTED, f"{MAGIC}{MAGIC}", "\r\n\r\n", "x\r\n\r\n", " \n", MAGIC[:-1], "y" * 100_000]


def expected(rows):
    first = {}
    for i, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    data = {i: (html or "").encode() for i, html in rows}
    return {(i, len(data[i]), base64.b32encode(hashlib.sha1(data[i]).digest()).decode(), "response" if first[html or ""] == i else "revisit",
             None if first[html or ""] == i else first[html or ""]) for i, html in rows}


@pytest.mark.parametrize("plain", [False, True])
def test_round_trip(spark, tmp_path, plain):
    """Compressed archives, and plain ones that many tasks read in small parts."""
    rng = random.Random(2)
    rows = [(k * 7, h) for k, h in enumerate(PAGES + [rng.choice([QUOTED, "a"]) * rng.randrange(60) + str(k) for k in range(200)])]
    pages = spark.createDataFrame([(i, f"http://x/{i} y", h, 1) for i, h in rows], "page_id long, url string, html string, size int")
    folder = str(tmp_path / "archives")
    write_archives(pages.repartition(3), folder)
    if plain:
        (tmp_path / "plain").mkdir()
        for k, path in enumerate((tmp_path / "archives").glob("*.gz")):
            (tmp_path / "plain" / f"{k}.warc").write_bytes(gzip.decompress(path.read_bytes()))
        folder = str(tmp_path / "plain")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_archives(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(rows) and all(r.intact for r in got)
    assert {tuple(r)[:5] for r in got} == expected(rows)
    html = dict(rows)
    assert all(r.payload == (html[r.page_id] or "") for r in got if r.record_type == "response")


def test_small_payloads_are_never_revisits_and_odd_rows(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, "", "ab"), (3, "u\r\nX: y", "abcd"), (4, "u", "abcd"), (None, "u", "abcd")],
                                  "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), least_bytes=3)
    got = read_archives(spark, str(tmp_path / "a")).orderBy(F.asc_nulls_last("page_id")).collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (1, "response", None), (2, "response", None), (3, "response", None), (4, "revisit", 3), (None, "revisit", 3)]
    write_archives(pages.limit(0), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0
