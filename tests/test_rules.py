"""Price rules: changed rules in a running stream, restarts, and the backtest against a plain replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barlake.operators import rules as R
from barlake.plans import market_jobs, stream_jobs
from barlake.sources.schemas import SCHEMAS
from barlake.sources.tables import read_table
from frames import same, spark_rows

START = dt.datetime(2024, 12, 16, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def land(spark, folder, name, number, rows, columns):
    """Land rows as one more file of a table; columns that are not given are null."""
    given = spark.createDataFrame(rows, columns)
    empty = spark.createDataFrame([], SCHEMAS[name])
    whole = empty.unionByName(given, allowMissingColumns=True).select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])
    whole.coalesce(1).write.parquet(f"{folder}/{name}{number}.parquet")


def trades(spark, folder, number, rows):
    land(spark, folder, "ticks", number, [(*r, "주식체결") for r in rows], "seq long, recv_ts timestamp, stock_code string, price string, real_type string")


def rules(spark, folder, rows):
    columns = "msg_id long, recv_ts timestamp, stock_code string, kind string, limit_price long, quantity int, source string"
    spark.createDataFrame([], SCHEMAS["raw_messages"]).unionByName(
        spark.createDataFrame([(*r, "rule") for r in rows], columns), allowMissingColumns=True
    ).write.mode("overwrite").parquet(f"{folder}/raw_messages.parquet")


def test_changed_rules_reach_a_restarted_stream(spark, tmp_out):
    out = f"{tmp_out}/out"
    first = [(1, at(0), "A", "buy", 100, 5), (2, at(0), "A", "sell", 200, 7), (3, at(0), "B", "hold", 1, 1)]
    rules(spark, tmp_out, first)
    trades(spark, tmp_out, 0, [(1, at(1), " A", "-99"), (2, at(2), "A", "+100"), (3, at(3), "A", "201"), (4, at(3), "A", ""), (5, at(3), "B", "1")])
    got = {(r.seq, r.side, r.rule_id, r.quantity) for r in stream_jobs.rule_signal_stream(spark, tmp_out, out_dir=out).collect()}
    assert got == {(1, "buy", 1, 5), (3, "sell", 2, 7)}
    # A higher limit from minute 10 on, and no selling any more; both arrive twice at the same moment.
    later = [(5, at(10), "A", "buy", 50, 1), (6, at(10), "A", "buy", 150, 9), (8, at(10), "A", "sell", None, 7), (7, at(10), "A", "sell", 1, 7)]
    rules(spark, tmp_out, first + later)
    trades(spark, tmp_out, 1, [(11, at(9.9), "A", "120"), (12, at(10), "A", "120"), (13, at(11), "A", "500")])
    got |= {(12, "buy", 6, 9)}
    for _ in range(2):
        assert {(r.seq, r.side, r.rule_id, r.quantity) for r in stream_jobs.rule_signal_stream(spark, tmp_out, out_dir=out).collect()} == got


def test_one_rule_for_all_equals_the_threshold(spark, sf001, tmp_out):
    ticks = read_table(spark, sf001, "ticks")
    codes = ticks.select("stock_code").distinct().select(
        F.monotonically_increasing_id().alias("rule_id"), F.trim("stock_code").alias("stock_code"), F.lit("buy").alias("side"),
        F.lit(at(-1e6)).alias("since"), F.lit(None).cast("timestamp").alias("until"),
        F.lit(112_800).alias("limit_price"), F.lit(20).alias("quantity"),
    )
    columns = ["seq", "side", "stock_code", "recv_ts", "price", "quantity"]
    by_rules = R.rule_signals(R.priced_trades(ticks), codes).select(*columns)
    assert same(spark_rows(by_rules), spark_rows(stream_jobs.tick_signal_stream(spark, sf001).select(*columns))) is None


def replay(signals, trades):
    """The same account, one signal after another."""
    last = {}
    for t in sorted(trades, key=lambda t: (t.recv_ts, t.seq)):
        last[t.stock_code] = t.price
    found = {}
    for s in sorted(signals, key=lambda s: (s.recv_ts, s.seq, s.side)):
        a = found.setdefault(s.stock_code, [0] * 7)
        held = a[2] - a[4]
        shares = s.quantity if s.side == "buy" else min(s.quantity, held)
        first = 2 if s.side == "buy" else 4
        a[0 if s.side == "buy" else 1] += shares > 0
        a[first] += shares
        a[first + 1] += shares * s.price
        a[6] = max(a[6], a[3] - a[5])
    return {c: (*a[:6], a[2] - a[4], a[6], last[c], a[5] - a[3] + (a[2] - a[4]) * last[c]) for c, a in found.items()}


@pytest.mark.parametrize("block_seconds", [1, 97, 10**9])
def test_backtest_equals_a_replay(spark, block_seconds):
    random_ = random.Random(block_seconds)
    columns = "seq long, side string, rule_id long, stock_code string, recv_ts timestamp, price long, quantity int"
    rows = [
        (i // 2, ("buy", "sell")[i % 2], 1, random_.choice("ABC"), at(random_.randint(0, 30)), random_.randint(0, 50), random_.randint(1, 30))
        for i in range(600)
        if random_.random() < 0.7
    ]
    signals = spark.createDataFrame([*rows, (999, "sell", 1, "only sold", at(1), 5, 5)], columns)
    prices = signals.dropDuplicates(["seq"]).select("seq", "stock_code", "recv_ts", "price")
    got = {r[0]: tuple(r)[1:] for r in R.backtest(signals, prices, block_seconds).collect()}
    assert got == replay(signals.collect(), prices.collect()) and got["only sold"][:8] == (0,) * 8


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_backtest_of_all_rules(spark, request, tables):
    data = request.getfixturevalue(tables)
    trades_ = R.priced_trades(read_table(spark, data, "ticks"))
    signals = R.rule_signals(trades_, R.rule_versions(read_table(spark, data, "raw_messages")))
    got = {r[0]: tuple(r)[1:] for r in market_jobs.rule_backtest(spark, data).collect()}
    assert got == replay(signals.collect(), trades_.collect()) and got
