"""Nested chart pages and pushed records: odd input, repeated loads, declared tables and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barlake.operators import pages as P
from barlake.plans import bar_jobs, stream_jobs
from barlake.sources import declared
from barlake.sources.schemas import SCHEMAS
from barlake.sources.tables import read_table
from frames import same, spark_rows

NOW = dt.datetime(2024, 12, 16, tzinfo=dt.timezone.utc)


def page(msg_id, kind, code, rows, market="0"):
    """A chart page made up for the test."""
    head = None if code is None else (code, "2")
    return (msg_id, NOW, "chart", kind, "", market, None, head, rows, None, None)


def bar(time, close="5", volume="7", value="9"):
    return (time, "1", "9", "1", close, volume, value)


def land(spark, folder, pages, mode="overwrite"):
    spark.createDataFrame(pages, SCHEMAS["raw_messages"]).write.mode(mode).parquet(f"{folder}/raw_messages.parquet")


def stored(frame):
    return {(r.kind, r.stock_code, r.bar_time): (r.market_type, r.close_price, r.volume, r.trading_value) for r in frame.collect()}


def test_newer_pages_win_and_broken_ones_are_set_aside(spark, tmp_out):
    out = f"{tmp_out}/out"
    broken = [
        page(1, "hour", "A", [bar("20240102")]), page(2, "day", None, [bar("20240102")]), page(3, "day", " ", [bar("20240102")]),
        page(4, "day", "A" * 21, [bar("20240102")]), page(5, "day", "A", [bar("20240102")], "100"), page(6, "day", "A", []), page(7, "day", "A", None),
    ]
    rows = [bar("20240102"), bar("20240102", "6"), None, bar(None), bar("20240230"), bar("20240103", "0"), bar("20240104", None, None), bar("20240105", "")]
    good = [page(10, "day", " A", rows), page(11, "5min", "A", [bar("20240102090500", "-8", "", None), bar("20240102091000", None), bar("2024")])]
    land(spark, tmp_out, broken + good)
    want = {
        ("day", "A", "20240102"): ("0", 6, 7, 9), ("day", "A", "20240103"): ("0", 0, 0, 9), ("day", "A", "20240104"): ("0", 0, 0, 9),
        ("5min", "A", "20240102090500"): ("0", 8, 0, None), ("5min", "A", "20240102091000"): ("0", 0, 7, None),
    }
    for _ in range(2):
        assert stored(bar_jobs.chart_page_load(spark, tmp_out, out_dir=out)) == want
        reasons = [r.reject_reason for r in spark.read.parquet(f"{out}/rejected_pages").orderBy("msg_id").collect()]
        assert reasons == ["unknown_kind", "blank_code", "blank_code", "code_too_long", "market_too_long", "no_rows", "no_rows"]
        assert spark.read.parquet(f"{out}/rejected_rows").count() == 5
    # The instrument has moved to another market, so its bars leave the old market's table.
    land(spark, tmp_out, [page(12, "5min", "A", [bar("20240102090500"), bar("20240102091000")], "10")])
    want |= {("5min", "A", "20240102090500"): ("10", 5, 7, None), ("5min", "A", "20240102091000"): ("10", 5, 7, None)}
    assert stored(bar_jobs.chart_page_load(spark, tmp_out, out_dir=out)) == want


def test_the_table_holds_defaults_and_limits(spark, tmp_out):
    name = declared.declare_bars(spark, f"{tmp_out}/bars", f"declared_{uuid.uuid4().hex}")
    key = "'day' AS kind, {code} AS stock_code, '20240102' AS bar_time, 'stock_day_kospi' AS target_table, 2024 AS year"
    insert = f"INSERT INTO {name} (kind, stock_code, bar_time, target_table, year) SELECT {key}"
    spark.sql(insert.format(code="'A'"))
    row = spark.table(name).first()
    assert (row.open_price, row.close_price, row.volume, row.trading_value) == (0, 0, 0, None)
    with pytest.raises(PySparkException, match="LIMIT_LENGTH|exceeds"):
        spark.sql(insert.format(code=f"'{'A' * 21}'"))
    assert declared.declare_bars(spark, f"{tmp_out}/bars", f"again_{uuid.uuid4().hex}") != name


def test_nested_pages_give_the_bars_of_flat_rows(spark, sf001):
    """Flat feed rows, packed into a page per row, load like the feed itself."""
    feed = read_table(spark, sf001, "bar_feed").where("period = 'day' and length(trim(stock_code)) between 1 and 20")
    row = F.struct(F.col("dt").alias("time"), "open_price", "high_price", "low_price", "close_price", "volume", "trading_value")
    pages = feed.select(
        F.col("seq").alias("msg_id"), F.col("fetched_at").alias("recv_ts"), F.lit("chart").alias("source"), F.col("period").alias("kind"),
        "market_type", F.struct("stock_code").alias("head"), F.array(row).alias("rows"),
    )
    nested = P.page_bars(P.chart_pages(pages, 20, 2)).where("reject_reason is null")
    newest = nested.groupBy("stock_code", F.to_date("bar_time", "yyyyMMdd").alias("dt")).agg(F.max_by("close_price", "arrival").alias("close_price"))
    flat = bar_jobs.daily(spark, sf001).select("stock_code", "dt", "close_price")
    assert same(spark_rows(newest), spark_rows(flat)) is None


def test_pushed_records_after_a_restart(spark, tmp_out):
    fields = [[(10, "-5"), (10, "+6"), (99, "x"), None], [(10, "7"), (10, "")], [], None, [(20, " 090000\t"), (12, "-1.5"), (11, "a"), (None, "3")]]
    message = lambda i: (i, NOW, "push", "주식체결", "A", "", fields[i], None, None, None, None)
    out = f"{tmp_out}/out"
    want = [(0, 6, None, None), (1, None, None, None), (2, None, None, None), (3, None, None, None), (4, None, -1.5, "090000")]
    for i in range(5):
        land(spark, tmp_out, [message(i), page(100 + i, "day", "A", [])], "append")
        got = stream_jobs.push_record_decode(spark, tmp_out, out_dir=out).orderBy("msg_id").collect()
        assert [(r.msg_id, r.price, r.change_rate, r.trade_time) for r in got] == want[: i + 1]
