"""Parsing rules of feed strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlake.functions import (
    abs_number,
    keep_sign_number,
    local_stamp14,
    parse_yyyymmdd,
    signed_int,
    split_list,
    unsigned_number,
)


def col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {kind}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_split_list_drops_last_token(spark):
    got = col(spark, ["A;B;", "A;B", ""], split_list)
    assert got == [["A", "B"], ["A"], []]


def test_unsigned_number_strips_signs(spark):
    assert col(spark, ["", "+12", "-12", "+-5", " 7\t", "1.5"], lambda c: unsigned_number(c)) == [0, 12, 12, 5, 7, None]
    assert col(spark, ["-30", "+-5", "", "x"], lambda c: keep_sign_number(c)) == [-30, -5, 0, None]
    assert col(spark, ["-1.25", "+-0.5"], lambda c: unsigned_number(c, "double")) == [1.25, 0.5]


def test_signed_and_abs_numbers(spark):
    assert col(spark, ["-100", "+50", "", "00", "1e3", "--1"], signed_int) == [-100, 50, None, 0, None, None]
    assert col(spark, ["-100", "+50", "", "-0", "x"], abs_number) == [100, 50, 0, 0, None]


def test_dates_and_local_stamps(spark):
    got = col(spark, ["20240229", "20230229", "2024011", " 20240102 "], parse_yyyymmdd)
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, "2024-01-02"]
    stamps = spark.createDataFrame([("20241230153000",), ("20241230250000",)], "s string").select(
        F.unix_micros(local_stamp14("s")).alias("us")
    ).collect()
    # 15:30 at UTC+9 is 06:30 UTC
    assert stamps[0][0] == 1735540200 * 1_000_000 and stamps[1][0] is None


def test_list_and_date_helpers(spark):
    from barlake.functions import expiry_month, first_item, format_yyyymmdd, join_list

    df = spark.createDataFrame([("A;B;",)], "s string")
    r = df.select(first_item("s").alias("f"), join_list(split_list("s")).alias("j"),
                  expiry_month(F.lit(" 20250109")).alias("m"),
                  format_yyyymmdd(F.lit("2024-03-05").cast("date")).alias("d")).first()
    assert (r.f, r.j, r.m, r.d) == ("A", "A;B;", "202501", "20240305")
