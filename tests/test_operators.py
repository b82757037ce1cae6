"""Edge cases of the operators on small, hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import bars as B
from barlake.operators import joins as JN
from barlake.operators import series as S
from barlake.operators.ranking import global_rank
from barlake.operators.universe import instrument_universe
from barlake.plans import bar_jobs
from barlake.sources.tables import read_table
from barlake.sources.schemas import SCHEMAS
from barlake.streaming.notices import step


def feed(spark, rows):
    cols = "seq, fetched_at, period, market_type, page_no, stock_code, dt, open_price, high_price, low_price, close_price, volume, trading_value"
    ts = dt.datetime(2024, 1, 1)
    data = [(i + 1, ts, "day", "0", 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["bar_feed"]).select(*[c.strip() for c in cols.split(",")])


def instruments(spark):
    return spark.createDataFrame(
        [("000010", " 가나 ", "0", None, 1), ("000020", "  ", "0", None, 1)], SCHEMAS["instruments"]
    )


def test_daily_bars_zero_close_signs_rejects_and_latest_seq(spark):
    rows = [
        ("000010", "20240102", "10", "12", "9", "0", "50", "500"),  # halted: volume becomes 0
        ("000010", "20240103", "10", "12", "9", "-100", "5", "500"),  # sign kept
        ("000010", "20240104", "10", "12", "9", "", "5", "500"),  # blank close: rejected
        ("000010 ", "20240103", "10", "12", "9", "101", "6", "600"),  # later seq wins
        ("000020", "20240230", "1", "1", "1", "1", "1", "1"),  # not a date: rejected
        ("000030", "20240105", "1", "1", "1", "00", "9", "1"),  # '00' does not zero volume
    ]
    out = {(r.stock_code, str(r.dt)): r for r in B.daily_bars(feed(spark, rows), instruments(spark)).collect()}
    assert out[("000010", "2024-01-02")].volume == 0
    assert out[("000010", "2024-01-03")].close_price == 101
    assert out[("000010", "2024-01-03")].day_num == 1
    assert out[("000010", "2024-01-03")].stock_name == "가나"
    assert out[("000030", "2024-01-05")].volume == 9 and out[("000030", "2024-01-05")].stock_name is None
    assert len(out) == 3


def test_latest_bars_zero_means_all(spark):
    rows = [("000010", f"2024010{d}", "1", "1", "1", "1", "1", "1") for d in range(2, 7)]
    bars = B.daily_bars(feed(spark, rows), instruments(spark))
    assert B.latest_bars(bars, 0).count() == 5
    assert B.latest_bars(bars, 2).count() == 2


def test_merge_replaces_matching_keys_only(spark):
    rows = [("000010", "20240102", "1", "1", "1", "1", "1", "1"), ("000010", "20240103", "2", "2", "2", "2", "2", "2")]
    inst = instruments(spark)
    target = B.daily_bars(feed(spark, rows), inst)
    batch_rows = [("000010", "20240103", "3", "3", "3", "3", "3", "3"), ("000010", "20240103", "4", "4", "4", "4", "4", "4")]
    batch = bar_jobs.cleaned_rows(feed(spark, batch_rows).withColumn("seq", F.col("seq") + 100), inst)
    merged = bar_jobs.merge_bars(target, batch)
    got = {str(r.dt): r.close_price for r in merged.collect()}
    assert got == {"2024-01-02": 1, "2024-01-03": 4}
    again = bar_jobs.merge_bars(merged, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_price_as_of_sunday_and_before_first_bar(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 3, 8), 100), ("A", dt.date(2024, 3, 11), 110)], "stock_code string, dt date, close_price bigint"
    )
    req = spark.createDataFrame(
        [("A", dt.date(2024, 3, 10)), ("A", dt.date(2024, 3, 1)), ("A", dt.date(2024, 3, 11)), ("B", dt.date(2024, 3, 10))],
        "stock_code string, base_date date",
    )
    got = {(r.stock_code, str(r.base_date)): (r.bar_dt, r.value) for r in S.price_as_of(req, bars).collect()}
    assert got[("A", "2024-03-10")] == (dt.date(2024, 3, 8), 100)
    assert got[("A", "2024-03-01")] == (None, None)
    assert got[("A", "2024-03-11")] == (dt.date(2024, 3, 11), 110)
    assert got[("B", "2024-03-10")] == (None, None)


def test_adjustment_uses_later_distinct_actions(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), 1000, 1000, 1000, 1000, 10) for d in (1, 2, 3)],
        "stock_code string, dt date, open_price bigint, high_price bigint, low_price bigint, close_price bigint, volume bigint",
    )
    acts = spark.createDataFrame(
        [(1, "A", dt.date(2024, 1, 2), 0.5, None), (2, "A", dt.date(2024, 1, 2), 0.5, "x"), (3, "A", dt.date(2024, 1, 3), 0.1, None)],
        "action_id bigint, stock_code string, ex_date date, factor double, kind string",
    ).withColumn("factor", F.col("factor").cast("decimal(18,8)"))
    got = {r.dt.day: (float(r.factor), r.close_price, r.volume) for r in S.adjust_prices(bars, acts).collect()}
    assert got == {1: (0.05, 50, 200), 2: (0.1, 100, 100), 3: (1.0, 1000, 10)}


def test_decode_errors_by_absolute_code(spark):
    log = spark.createDataFrame([(-101,), (999,), (0,)], "result_code int")
    got = {r.result_code: r.symbol for r in JN.decode_errors(log, JN.error_dictionary(spark)).collect()}
    assert got == {-101: "OP_ERR_101", 999: None, 0: "OP_ERR_000"}


def test_watchlist_empty_keeps_all(spark):
    df = spark.createDataFrame([("A",), ("B",)], "stock_code string")
    assert JN.apply_watchlist(df, []).count() == 2
    assert JN.apply_watchlist(df, spark.createDataFrame([], "c string")).count() == 2
    assert [r[0] for r in JN.apply_watchlist(df, spark.createDataFrame([(" B",)], "c string")).collect()] == ["B"]


def test_universe_warrant_filter_after_ordinals(spark):
    lists = spark.createDataFrame(
        [(1, "3", dt.date(2024, 1, 1), "W1;W2;"), (2, "3", dt.date(2024, 1, 1), "; W3;x;"), (3, "0", dt.date(2024, 1, 1), "S1;"),
         (4, "0", dt.date(2023, 1, 1), "OLD;")],
        SCHEMAS["market_lists"],
    )
    inst = spark.createDataFrame(
        [("W1", "누리1KOSPI200콜", "3", None, 1), ("W2", "누리2하온풋", "3", None, 1), ("W3", "하늘3KOSPI200풋", "3", None, 1),
         ("S1", "아무", "0", None, 1)],
        SCHEMAS["instruments"],
    )
    got = sorted(tuple(r) for r in instrument_universe(lists, inst, ["누리", "하늘"], "KOSPI200").collect())
    assert got == [("0", 1, "S1", "아무"), ("3", 1, "W1", "누리1KOSPI200콜"), ("3", 3, "W3", "하늘3KOSPI200풋")]


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc()], "rank", partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r["rank"] == 1000 - r["v"] for r in ranked)


def test_position_state_machine():
    held, pending = False, False
    actions = []
    for side, u in [("+매수", "5"), ("+매수", "0"), ("-매도", "3"), ("-매도", "0")]:
        a, held, pending = step(held, pending, "000010", side, u)
        actions.append(a)
    assert actions == ["open_partial", "buy_complete", "partial_sell", "close"]
    assert step(False, False, "", "+매수", "0")[0] == "reject"
    assert step(True, False, "1", "+매수", "")[0] == "ignore"
    assert step(True, False, "1", "정정", "1") == ("ignore", True, False)


def test_grouped_rank_matches_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 5).cast("string")).alias("g"),
        (F.col("id") * 7919 % 3001).alias("v"),
    )
    order = [F.col("v").desc()]
    got = {(r.g, r.v): r.rank for r in global_rank(df, order, "rank", partitions=6, partition_by=["g"]).collect()}
    want = {(r.g, r.v): r.rank for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_normalize_quotes_blank_and_magnitude(spark):
    raw = spark.createDataFrame(
        [(1, " 000010", "20240102", "-100", "", "+90", "-95", "", "+1", "-1.50"), (2, "000010", "", "1", "1", "1", "1", "1", "1", "1")],
        "seq bigint, stock_code string, dt string, open_price string, high_price string, low_price string, close_price string, volume string, "
        "trading_value string, change_rate string",
    )
    [r] = B.normalize_quotes(raw).collect()
    assert (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.trading_value, r.change_rate) == (
        100, 0, 90, 95, 0, "+1", "-1.50")


def test_rollup_bounds(spark):
    rows = [("000010", d, "1", "2", "1", "1", "5", "5") for d in ("20240101", "20240102", "20240108", "20240109")]
    bars = B.daily_bars(feed(spark, rows), instruments(spark))
    weeks = B.rollup_daily(bars, "week", start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 8)).collect()
    assert sorted((str(r.dt), r.n_days, r.volume) for r in weeks) == [("2024-01-02", 1, 5), ("2024-01-08", 1, 5)]


def test_minute_conform_order_of_rules(spark):
    cols = SCHEMAS["minute_feed"]
    ts = dt.datetime(2024, 12, 30)
    rows = [
        (1, ts, 5, "0", 1, "000010", "20241230100500", "1", "1", "1", "-100", "+50", "", "", "", "", "", ""),
        (2, ts, 5, "0", 1, "000010", "20241230101000", "1", "1", "1", "", "50", "", "", "", "", "", ""),
        (3, ts, 5, "0", 1, "000010", "20241230101500", "1", "1", "1", "-0", "50", "", "", "", "", "", ""),
        (4, ts, 5, "0", 1, "000010", "20241230102000", "1", "1", "1", "0", "50", "", "", "", "", "", ""),
        (5, ts, 5, "0", 1, "000010", "20241230256000", "1", "1", "1", "1", "1", "", "", "", "", "", ""),
        (6, ts, 5, "0", 1, "000010", "20241230102500", "x", "1", "1", "1", "1", "", "", "", "", "", ""),
    ]
    c = B.conform_minute_feed(spark.createDataFrame(rows, cols))
    got = {r.seq: (r.close_price, r.volume, r.reject_reason) for r in c.collect()}
    assert got[1] == (100, 50, None)
    assert got[2] == (0, 50, None) and got[3] == (0, 50, None)
    assert got[4] == (0, 0, None)
    assert got[5][2] == "bad_time" and got[6][2] == "bad_number"


def test_signal_threshold_uses_magnitude(spark):
    from barlake.streaming.ticks import threshold_signals

    # made-up trade ticks around the threshold
    ticks = spark.createDataFrame(
        [(1, "주식체결", "112800"), (2, "주식체결", "112799"), (3, "주식체결", "-120000"), (4, "주식체결", " "),
         (5, "주식우선호가", "1")],
        "seq long, real_type string, price string",
    ).withColumn("stock_code", F.lit("000010")).withColumn("recv_ts", F.current_timestamp())
    assert [r.seq for r in threshold_signals(ticks, 112800, 20).collect()] == [2]
    assert sorted(r.seq for r in threshold_signals(ticks, 112800, 20, signed=True).collect()) == [2, 3]


def test_reject_reasons_first_match(spark):
    from barlake.operators.audits import bar_feed_rejects

    rows = [
        (" ", "2024x", "1", "1", "1", "1", "1", "1"),  # blank code wins over bad date
        ("000010", "20240231", "", "1", "1", "1", "1", "1"),  # bad date wins over bad number
        ("000010", "20240102", "1", "1", "1", "+-1", "1", "1"),  # bad number
        ("X" * 21, "20240102", "1", "1", "1", "1", "1", "1"),  # too long
        ("000010", "20240103", "1", "1", "1", "0", "", "1"),  # zero close fills the volume: clean
    ]
    got = {r.seq: r.reason for r in bar_feed_rejects(feed(spark, rows)).collect()}
    assert got == {1: "blank_code", 2: "bad_date", 3: "bad_number", 4: "code_too_long"}


def test_price_as_of_rejects_unknown_field(spark):
    bars = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1)], "stock_code string, dt date, close_price bigint")
    req = spark.createDataFrame([("A", dt.date(2024, 1, 2))], "stock_code string, base_date date")
    with pytest.raises(ValueError):
        S.price_as_of(req, bars, "closing")


def test_fundamentals_sign_rules(spark):
    from barlake.operators.fundamentals import DOUBLE_FIELDS, INT_FIELDS, conform_fundamentals, history, snapshot

    def row(seq, net_profit, standard_price):
        r = {f: "1" for f in INT_FIELDS + DOUBLE_FIELDS}
        r.update(seq=seq, run_date=dt.date(2024, 10, 4), fetched_at=None, market_type="0", stock_code=f"C{seq}",
                 stock_name="n", net_profit=net_profit, standard_price=standard_price,
                 high_price_date_250="20240101", low_price_date_250="20240102", face_value_unit="KRW")
        return r

    feed = spark.createDataFrame([row(1, "-30", "-900"), row(2, "+-5", ""), row(3, "x", "1")],
                                 SCHEMAS["fundamentals_feed"])
    reasons = {r.seq: r.reject_reason for r in conform_fundamentals(feed).collect()}
    assert reasons == {1: None, 2: "bad_standard_price", 3: "bad_number"}
    snap = snapshot(conform_fundamentals(feed)).collect()
    assert [(r.stock_code, r.net_profit, r.standard_price) for r in snap] == [("C1", 30, -900)]
    hist = history(feed).collect()
    assert [(r.stock_code, r.net_profit) for r in hist] == [("C1", -30)]


def test_adjustment_with_extreme_factors(spark):
    """Factors of zero, of a million and more, and products beyond the exact range."""
    from barlake.operators.series import adjust_prices

    day = lambda n: dt.date(2024, 1, n)
    bars = spark.createDataFrame(
        [(c, day(n), 10, 10, 10, 10, 100) for c in "abcd" for n in (1, 3)],
        "stock_code string, dt date, open_price long, high_price long, low_price long, close_price long, volume long",
    )
    actions = [("a", day(2), "0"), ("b", day(2), "2000000"), ("c", day(2), "5000"), ("c", day(3), "5000"), ("c", day(3), "0.5"), ("b", day(2), "2000000")]
    acted = spark.createDataFrame(actions, "stock_code string, ex_date date, factor string")
    acted = acted.select(F.monotonically_increasing_id().alias("action_id"), "stock_code", "ex_date", F.col("factor").cast("decimal(18,8)").alias("factor"))
    got = {(r.stock_code, r.dt.day): (float(r.factor), r.close_price, r.volume) for r in adjust_prices(bars, acted).collect()}
    assert got == {
        ("a", 1): (0, 0, None), ("b", 1): (2e6, 20_000_000, 0), ("c", 1): (1.25e7, 125_000_000, 0), ("d", 1): (1, 10, 100),
        ("a", 3): (1, 10, 100), ("b", 3): (1, 10, 100), ("c", 3): (1, 10, 100), ("d", 3): (1, 10, 100),
    }


def test_extremes_over_several_blocks(spark):
    """A short window, so that it spans blocks, against a plain search."""
    from barlake.operators.series import price_extremes

    prices = [5, 9, 9, 3, 3, 8, 1, 7, 7, 2, 6, 6, 4, 9, 1]
    rows = [("a", dt.date(2023, 12, 25) + dt.timedelta(days=i), p, p, p) for i, p in enumerate(prices)]
    bars = spark.createDataFrame(rows, "stock_code string, dt date, high_price long, low_price long, close_price long")
    for n in (1, 2, 4, 20):
        for i, r in enumerate(price_extremes(bars, n).orderBy("dt").collect()):
            window = [(p, d) for _, d, p, _, _ in rows[max(0, i - n + 1) : i + 1]]
            low = min(p for p, _ in window)
            assert (r.high_250, r.high_250_date) == max(window)
            assert (r.low_250, r.low_250_date) == (low, max(d for p, d in window if p == low))


def test_copies_differ_by_the_place_of_a_null(spark):
    from barlake.operators.ticks import duplicate_tick_audit
    from barlake.sources.schemas import SCHEMAS

    now = dt.datetime(2024, 12, 16, tzinfo=dt.timezone.utc)
    tick = lambda seq, ask, bid: {"seq": seq, "recv_ts": now, "real_type": "주식체결", "stock_code": "a", "trade_time": "090000",
                                  "price": "1", "volume": "1", "best_ask": ask, "best_bid": bid}
    ticks = spark.createDataFrame([tick(1, "5", None), tick(2, None, "5"), tick(3, None, "5")], spark.createDataFrame([], SCHEMAS["ticks"]).schema)
    assert tuple(duplicate_tick_audit(ticks).first())[2:] == (3, 2, 1)
