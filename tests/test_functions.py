import pytest
from pyspark.sql import functions as F

from riskatlas.functions import bands, numbers, text
from riskatlas.functions.dates import parse_transfer_date


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    got = one_col(spark, ["STOKE-ON-TRENT", "KING'S LYNN", "1ST AVENUE", "  lower town\t", None], text.title_case)
    assert got == ["Stoke-On-Trent", "King'S Lynn", "1St Avenue", "Lower Town", None]


def test_normalise_code_strips_tabs(spark):
    assert one_col(spark, [" ab1 2cd\t", "   ", None], text.normalise_code) == ["AB1 2CD", "", None]


def test_postcode_district(spark):
    assert one_col(spark, ["SW1A 1AA", "EH1 2NG", "123", ""], text.postcode_district) == ["SW1", "EH1", None, None]


def test_round_half_even(spark):
    # NumPy's rule: 2.675 * 100 is exactly 267.5 in binary, which rounds to 268.
    got = one_col(spark, [0.125, 0.375, -0.125, 2.675], lambda c: numbers.round_half_even(c, 2), "double")
    assert got == [0.12, 0.38, -0.12, 2.68]


def test_round_half_up_on_decimal_value(spark):
    got = one_col(spark, [52.45, 52.44, None], lambda c: numbers.round_decimal_half_up(c, 1), "double")
    assert got == [52.5, 52.4, None]


def test_parse_decimal(spark):
    got = one_col(spark, ["12.9", " 0", "-5", "POA", "", None, "1e5", "123500.5"],
                  lambda c: numbers.parse_decimal(c).cast("double"))
    assert got == [12.9, 0.0, -5.0, None, None, None, None, 123500.5]


def test_transfer_dates(spark):
    got = one_col(spark, ["2020-02-29 00:00", "2021-02-29 00:00", "2020-01-05", "05/01/2020", "2020-01-05 23:59:59",
                          "2020-1-5", "2020-01-05 24:00"], lambda c: parse_transfer_date(c).cast("string"))
    assert got == ["2020-02-29 00:00:00", None, "2020-01-05 00:00:00", None, "2020-01-05 23:59:59", None, None]


def test_transfer_dates_reject_line_breaks_and_padding(spark):
    got = one_col(spark, ["2020-01-15\n", "2020-01-15 10:30\n", "2020-01-15\r\n", " 2020-01-15", "2020-01-15 "],
                  parse_transfer_date)
    assert got == [None, None, None, None, None]


def test_parse_decimal_rejects_inner_line_break(spark):
    assert one_col(spark, ["12\n3", " 12 ", "5\n"], lambda c: numbers.parse_decimal(c).cast("string")) == [
        None, "12.0000000000", "5.0000000000"]


@pytest.mark.parametrize("fn,values,expected", [
    (bands.erosion_band, [-1.0, 0.0, 0.5, 2.0, 10.0, 10.01, None],
     ["none", "none", "low", "medium", "high", "critical", "unknown"]),
    (bands.heat_band, [0.0, 1.0, 5.0, 15.0, 30.0, 30.05, -0.001, None],
     ["negligible", "negligible", "low", "moderate", "high", "extreme", "unknown", "unknown"]),
    (bands.migration_band, [-5.0, -1.0, 1.0, 5.0, 5.01, None],
     ["strong_decline", "mild_decline", "stable", "mild_growth", "strong_growth", "unknown"]),
])
def test_right_closed_bands(spark, fn, values, expected):
    assert one_col(spark, values, fn, "double") == expected


def test_score_band_left_closed(spark):
    got = one_col(spark, [75.0, 74.99, 60.0, 45.0, 30.0, 29.99, None], bands.score_band, "double")
    assert [g[0] if g else None for g in got] == ["A", "B", "B", "C", "D", "E", None]
    assert got[0] == "A — Very Attractive"


def test_title_case_matches_python_title_on_real_names(spark, medium):
    raw = spark.read.parquet(f"{medium}/price_paid.parquet")
    names = raw.select(F.explode(F.array("town_city", "county", "district", "street", "locality")).alias("v")).distinct()
    odd = spark.createDataFrame([(v,) for v in ["a - b", "--x", "x\ty", "a  b", "o'neill", "ynys môn", "ÉCOLE", ""]],
                                "v string")
    rows = names.unionByName(odd).select("v", text.title_case("v").alias("t")).collect()
    assert len(rows) > 100
    assert [r for r in rows if (None if r.v is None else r.v.strip().title()) != r.t] == []


def test_strip_outer_set_is_python_white_space():
    assert sorted(text.OUTER_WHITE_SPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())
