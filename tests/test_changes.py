import random

from pyspark.sql import functions as F

from riskatlas.sources.tables import SALES_TEXT_SCHEMA
from riskatlas.streaming.changes import change_lines, comparable, read_current_state, reduce_changes, start_change_merge, versions_of


def test_versions_hold_every_batch_once():
    held = {}  # version -> batches that it covers
    for n in range(70):
        held[n] = sorted([n, *(b for v in versions_of(n, after=n & (n + 1)) for b in held[v])])
        assert sorted(b for v in versions_of(n + 1) for b in held[v]) == list(range(n + 1))
        assert len(versions_of(n + 1)) <= 7


def test_merging_file_by_file_equals_a_replay(spark, tmp_path):
    """Made-up lines of 12 transactions in 7 files, with a stop after the third file."""
    pick = random.Random(5)
    blank = dict.fromkeys(SALES_TEXT_SCHEMA.names)
    expected = {}
    for part, months in enumerate([range(1, 4), range(4, 8)]):
        for month in months:
            name = f"pp-2024-{month:02d}.csv"
            keys = pick.sample(range(12), 6)
            lines = [blank | {"transaction_id": f"t{k}", "price": str(pick.randrange(1000)), "record_status": status, "source_file": name}
                     for k in keys for status in pick.sample(["A", " c", "D", "x"], 2)]
            lines.append(blank | {"record_status": "A", "source_file": name})
            for line in sorted(lines, key=lambda r: r["record_status"].strip().upper()):
                status, key = line["record_status"].strip().upper(), line["transaction_id"]
                if key and status in ("A", "C"):
                    expected[key] = (line["price"], name)
                elif status == "D":
                    expected.pop(key, None)
            spark.createDataFrame([tuple(r[c] for c in SALES_TEXT_SCHEMA.names) for r in lines], SALES_TEXT_SCHEMA).coalesce(1).write.parquet(
                f"{tmp_path}/landing/{month}")
        query = start_change_merge(spark, f"{tmp_path}/landing/*", f"{tmp_path}/state", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
        query.awaitTermination()
        got = {r.transaction_id: (r.price, r.source_file) for r in read_current_state(spark, f"{tmp_path}/state").collect()}
        assert got == expected, part
    assert len(list((tmp_path / "state").glob("v=*"))) == 7


def test_a_line_is_shuffled_once_and_comes_back_whole(spark):
    """Made-up lines: empty and missing texts stay apart."""
    blank = dict.fromkeys(SALES_TEXT_SCHEMA.names)
    rows = [tuple((blank | {"transaction_id": key, "street": street, "record_status": "A", "source_file": name}).values())
            for key, street, name in (("t1", "High Street", "a"), ("t1", "", "b"), ("t2", "", "a"), ("t2", None, "b"), ("t3", None, None))]
    lines = change_lines(spark.createDataFrame(rows, SALES_TEXT_SCHEMA))
    assert lines.select(F.to_json(comparable(["street"]))).first()[0].count("High Street") == 1
    got = reduce_changes(lines)
    assert set(got.columns) == {*SALES_TEXT_SCHEMA.names, "__rank"}
    assert {(r.transaction_id, r.street, r.town_city, r.source_file, r["__rank"]) for r in got.collect()} == {
        ("t1", "", None, "b", 0), ("t2", None, None, "b", 0), ("t3", None, None, None, 0)}
