"""Write pages as WARC archives and read archives back, whole records only.

An archive is cut wherever the text of a record's first line stands, so tasks can
read parts of it side by side. But a page may quote that line. Each candidate
names where its successor should begin; starting from the top of the file, pointers
are followed, their length doubling each time, and only candidates that are
reached are records. What stands at the others is put back into the page it
belongs to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.storage import shared_folder, stored

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
#: So many records go into one archive, which bounds what is read in one piece.
RECORDS_PER_FILE = 5000


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32. Forty bits are eight of its digits and fit a number."""
    digest = F.sha1(data)
    part = lambda k: F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, range(4))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_texts(pages: DataFrame, least_bytes: int, date: str) -> DataFrame:
    """One column ``value``: the WARC record of each page, without the empty lines after it.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is a response, and the others are revisits that name it.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    # Written out, so that its size is known and pages needn't move to meet a small table.
    first = stored(pages.where(F.octet_length(payload) >= least_bytes).groupBy(sha1_base32(payload).alias("digest"))
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    rows = pages.select(F.col("page_id"), F.col("url"), payload.alias("payload"), sha1_base32(payload).alias("own"))
    rows = rows.join(first, (F.col("own") == F.col("digest")) & (F.octet_length("payload") >= least_bytes), "left")
    again = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("page_id").isNull() & F.col("first_id").isNotNull())
    block = F.when(again, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "payload"))
    header = F.concat_ws(  # leaves out nulls
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.lit(f"WARC-Date: {date}"), F.lit("Content-Type: application/http; msgtype=response"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "own"), F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return rows.select(F.concat(F.lit(MAGIC), header, F.lit(END), block).alias("value"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored) to
    compressed archives in ``folder``, which must not exist yet."""
    (record_texts(pages, least_bytes, date).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``place``: where each piece begins, counted from the first piece of its
    file's part. Tasks get the pieces of a part in order."""
    key, upto = None, 0
    for batch in batches:
        sizes = np.asarray(batch.column("size")) + len(MAGIC)
        part = batch.column("part").to_pylist()
        places = np.empty(len(part), dtype=np.int64)
        edges = [0, *(k for k in range(1, len(part)) if part[k] != part[k - 1]), len(part)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a < b:
                key, upto = part[a], upto if part[a] == key else 0
                ends = upto + np.cumsum(sizes[a:b])
                places[a:b], upto = ends - sizes[a:b], int(ends[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=[*batch.schema.names, "place"])


def reached(starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which candidates the chain from the top of the file reaches, by pointer jumping:
    each round marks what the marked ones point to and doubles all pointers."""
    jump = np.searchsorted(starts, following)
    jump[(jump == len(starts)) | (starts[np.minimum(jump, len(starts) - 1)] != following)] = len(starts)
    jump = np.append(jump, len(starts))
    marked = np.zeros(len(starts) + 1, dtype=bool)
    marked[0] = starts[0] == len(MAGIC)
    for _ in range(int(len(starts)).bit_length()):
        marked[jump[marked]] = True
        jump = jump[jump]
    return marked[:-1]


CHAINED = ["file", "part", "place", "at", "record", "pieces"]


def chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """The record that each piece of one file belongs to. Only positions come
    here: a few numbers for each record of an archive."""
    parts = pieces.groupby("start")["size"].agg(["sum", "size"]).sort_index()
    before = (parts["sum"] + parts["size"] * len(MAGIC)).cumsum().shift(fill_value=0)
    pieces = pieces.assign(at=pieces["place"] + pieces["start"].map(before)).sort_values("at")
    pieces = pieces[pieces["at"] > 0]
    at = pieces["at"].to_numpy()
    if not len(at):
        return pieces.assign(record=at, pieces=at)[CHAINED]
    own = reached(at, at + pieces["declared"].fillna(-1).to_numpy(dtype=np.int64) + len(MAGIC))
    record = np.maximum.accumulate(np.where(own, at, -1))
    pieces = pieces.assign(record=record)
    return pieces.assign(pieces=pieces.groupby("record")["at"].transform("size"))[CHAINED]


def parsed(records: DataFrame) -> DataFrame:
    """Take apart the record texts in ``value``, which begin after the first line."""
    field = lambda name, pattern: F.regexp_extract("header", rf"(?i)(?:\A|\n){name}: *{pattern}", 1)
    number = lambda column: F.expr(f"try_cast({column} as long)")
    block_start = F.length("header") + len(END) + 1
    return (records.withColumn("header", F.substring_index("value", END, 1))
            .withColumn("block", F.substring("value", block_start, F.length("value") - len(END) - block_start + 1))
            .withColumns({"page_id": field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>"), "record_type": field("WARC-Type", "([a-z]+)"),
                          "refers_to": field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>"), "written_digest": field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)"),
                          "written_bytes": field("X-Payload-Length", "([0-9]+)"), "block_bytes": field("Content-Length", "([0-9]+)"),
                          "url": F.nullif(field("WARC-Target-URI", "([^\r\n]*)"), F.lit(""))})
            .withColumn("payload", F.when(F.col("record_type") == "response", F.substring(
                "block", F.instr("block", END) + len(END), F.length("block"))))
            .withColumn("payload_digest", F.coalesce(sha1_base32(F.col("payload")), "written_digest"))
            .select(number("page_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), number("written_bytes")).alias("payload_bytes"),
                    "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url", "payload",
                    ((F.octet_length("block") == number("block_bytes")) & (F.col("payload_digest") == F.col("written_digest"))).alias("intact")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload, intact``
    for each record of the archives in ``folder``, compressed or not.

    ``payload`` is null for revisits, whose size and digest are those they were written with.
    For responses both are taken from the payload as read, and ``intact`` says whether the
    digest and the record's length are as declared.
    """
    pieces = (spark.read.schema("value string").option("lineSep", MAGIC).text(folder)
              .select("value", F.octet_length("value").alias("size"), F.substring_index("value", END, 1).alias("header"),
                      F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
              .withColumn("part", F.concat_ws(":", "file", "start")))
    length = F.expr(r"try_cast(regexp_extract(header, '(?i)(?:^|\n)Content-Length: *([0-9]{1,15})', 1) as long)")
    places = (pieces.select("file", "start", "part", "size", (F.octet_length("header") + length + 2 * len(END)).alias("declared"))
              .mapInArrow(with_places, "file string, start long, part string, size int, declared long, place long"))
    records = (places.groupBy("file").applyInPandas(chain, "file string, part string, place long, at long, record long, pieces long")
               .where("record >= 0"))
    found = pieces.select("part", "size", "value").mapInArrow(with_places, "part string, size int, value string, place long").join(records, ["part", "place"])
    mended = (found.where("pieces > 1").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("all"))
              .select(F.array_join("all.value", MAGIC).alias("value")))
    return parsed(found.where("pieces = 1").select("value").unionByName(mended))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, then list the records as read back."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).drop("payload")
