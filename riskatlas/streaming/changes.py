"""Current state of every transaction from addition, change and delete lines.

Lines apply in publication order: by source file name, and within a file A,
then C, then D. An A or C line inserts or replaces the transaction; a D line
removes it. The state after any sequence of files is therefore decided per
transaction by its greatest line in that order, so the state keeps that line
for every transaction seen, deletes included (as tombstones), and merging a
batch of files is one reduction by key over the previous state and the new
lines. The reduction is associative and commutative: merging file by file,
in several runs, or all at once gives the same table.

Each merge runs as a micro-batch of a Structured Streaming query over the
landing folder. Batch ``n`` writes version ``n`` of the state; the checkpoint
fixes the files of each batch, so after a stop the query resumes with the first
file not yet merged and a re-run batch rewrites its own version.

A version holds only some of the latest batches: of the first ``k`` batches, the
last one's version covers as many as the lowest set bit of ``k`` says (1, 2, 1, 4, 1, 2, 1, 8
and so on). So most batches write little more than their own lines, a line is rewritten
about log2(batches) times in all, and readers merge about as many versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskatlas.functions.text import normalise_code
from riskatlas.sources.tables import SALES_COLUMNS, SALES_TEXT_SCHEMA
from riskatlas.streaming.ingest import read_landing

LINE_COLUMNS = SALES_COLUMNS + ("source_file",)
STATUS_ORDER = {"A": 0, "C": 1, "D": 2}
STATE_SCHEMA = T.StructType(SALES_TEXT_SCHEMA.fields + [T.StructField("__rank", T.IntegerType())])


def _status_rank(status: Column) -> Column:
    s = normalise_code(status)
    expr = None
    for label, rank in STATUS_ORDER.items():
        expr = (F.when if expr is None else expr.when)(s == F.lit(label), F.lit(rank))
    return expr


def change_lines(raw: DataFrame) -> DataFrame:
    """Lines that take part: non-null id and a status of A, C or D (after strip and upper-case)."""
    return raw.withColumn("__rank", _status_rank(F.col("record_status"))).where(
        F.col("transaction_id").isNotNull() & F.col("__rank").isNotNull())


def comparable(columns: list[str]) -> Column:
    """A line as a struct that orders by file, status and text, and from which the line can be told again."""
    return F.struct("source_file", "__rank", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
                    *[F.col(c).isNull().alias(f"n_{c}") for c in columns])


def reduce_changes(lines: DataFrame) -> DataFrame:
    """Greatest line per transaction by (file, status order, line text).

    ``lines`` carries ``__rank``; the result keeps it so that it can be merged
    again. The comparison ends on the whole line, so even two different lines
    of one status in one file resolve the same way every time.
    """
    rest = [c for c in SALES_COLUMNS if c != "transaction_id"]
    best = lines.groupBy("transaction_id").agg(F.max(comparable(rest)).alias("__b"))
    values = {c: F.when(~F.col(f"__b.n_{c}"), F.col(f"__b.{c}")) for c in rest}
    return best.select("transaction_id", *[v.alias(c) for c, v in values.items()], "__b.source_file", "__b.__rank")


def current_state(state: DataFrame) -> DataFrame:
    """Transactions present now: the greatest line is an addition or change."""
    return state.where(F.col("__rank") != STATUS_ORDER["D"]).select(*LINE_COLUMNS)


def apply_all(raw: DataFrame) -> DataFrame:
    """Apply every file at once."""
    return current_state(reduce_changes(change_lines(raw)))


def _version_path(root: str, n: int) -> str:
    return f"{root}/v={n:012d}"


def _latest_version(spark: SparkSession, root: str) -> int | None:
    """Greatest committed version under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return max(found) if found else None


def versions_of(batches: int, after: int = 0) -> list[int]:
    """Versions that together hold the batches from number ``after`` up to the first ``batches``."""
    found = []
    while batches > after:
        found.append(batches - 1)
        batches &= batches - 1
    return found


def _read_versions(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(*[_version_path(root, n) for n in versions])


def start_change_merge(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, glob: str | None = None) -> StreamingQuery:
    """Merge the files not yet applied into the persistent state, as upserts."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = change_lines(batch).select(*LINE_COLUMNS, "__rank")
        absorbed = versions_of(batch_id, after=batch_id & (batch_id + 1))
        if absorbed:
            lines = lines.unionByName(_read_versions(spark, state_root, absorbed))
        reduce_changes(lines).write.mode("overwrite").parquet(_version_path(state_root, batch_id))

    stream = read_landing(spark, landing, max_files_per_trigger, glob)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(
        availableNow=True).start()


def read_current_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The state after the latest committed batch, deletes removed."""
    last = _latest_version(spark, state_root)
    if last is None:
        return spark.createDataFrame([], SALES_TEXT_SCHEMA)
    return current_state(reduce_changes(_read_versions(spark, state_root, versions_of(last + 1))))
