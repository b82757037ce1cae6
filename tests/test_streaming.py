"""Streams equal their batch twins, also when stopped and restarted between files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barlake.operators import ticks as T
from barlake.plans import stream_jobs
from barlake.sources.tables import read_table
from frames import same, spark_rows


def split_landing(spark, src_dir, name, folder, parts=2):
    """Land a table as ``parts`` files by ``seq`` order, returning one writer per part."""
    df = read_table(spark, src_dir, name)
    n = df.agg(F.max("seq")).first()[0]
    cuts = [int(n * i / parts) for i in range(parts + 1)]
    cuts[-1] = n + 1

    def land(i):
        part = df.where((F.col("seq") > cuts[i]) & (F.col("seq") <= cuts[i + 1])) if i else df.where(F.col("seq") <= cuts[1])
        tmp = os.path.join(folder, f"_w{i}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, f), os.path.join(folder, f"{name}_{i}.parquet"))

    return land


def test_signals_restart_no_repeat_no_loss(spark, sf001, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "ticks", landing)
    out = os.path.join(tmp_out, "signals")
    land(0)
    first = stream_jobs.tick_signal_stream(spark, landing, out_dir=out).count()
    land(1)
    both = stream_jobs.tick_signal_stream(spark, landing, out_dir=out)
    assert both.count() == both.select("seq").distinct().count() > first
    direct = stream_jobs.tick_signal_stream(spark, sf001, out_dir=os.path.join(tmp_out, "direct"))
    assert same(spark_rows(both), spark_rows(direct)) is None


def test_live_minute_bars_restart_equals_batch(spark, sf001, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "ticks", landing)
    out = os.path.join(tmp_out, "bars")
    land(0)
    stream_jobs.stream_minute_bars(spark, landing, out_dir=out).count()
    land(1)
    live = stream_jobs.stream_minute_bars(spark, landing, out_dir=out)
    tr = T.trades(read_table(spark, sf001, "ticks"))
    tr = tr.where(F.unix_micros("recv_ts") - F.unix_micros("event_ts") <= 600 * 1_000_000)
    batch = T.tick_minute_bars(tr, (5,)).drop("interval_min")
    assert same(spark_rows(live), spark_rows(batch)) is None


def test_positions_resume_from_checkpoint(spark, sf001, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "order_notices", landing)
    out = os.path.join(tmp_out, "positions")
    land(0)
    stream_jobs.order_position_stream(spark, landing, out_dir=out).count()
    land(1)
    resumed = stream_jobs.order_position_stream(spark, landing, out_dir=out)
    once = stream_jobs.order_position_stream(spark, sf001, out_dir=os.path.join(tmp_out, "once"))
    assert resumed.count() == resumed.select("seq").distinct().count() == once.count()
    assert same(spark_rows(resumed), spark_rows(once)) is None


def test_positions_equal_sequential_replay(spark, sf001, tmp_out):
    """The stream's actions equal a plain per-code replay in (recv_ts, seq) order."""
    from barlake.streaming.notices import step

    got = {r.seq: (r.code, r.action, r.held, r.pending)
           for r in stream_jobs.order_position_stream(spark, sf001, out_dir=os.path.join(tmp_out, "p")).collect()}
    notices = read_table(spark, sf001, "order_notices").toPandas()
    notices = notices[notices["gubun"].str.strip(" \t") == "0"].copy()
    notices["code"] = notices["stock_code"].str.strip(" \t").str.replace("^A", "", regex=True)
    want = {}
    for code, g in notices.sort_values(["recv_ts", "seq"]).groupby("code", sort=False):
        held = pending = False
        for seq, side, unfilled in zip(g["seq"], g["side"], g["unfilled"]):
            u = None if unfilled is None else unfilled.strip(" \t")
            action, held, pending = step(held, pending, code, (side or "").strip(" \t"), u)
            want[int(seq)] = (code, action, held, pending)
    assert got == want


def test_live_daily_bars_over_several_batches(spark, sf001, tmp_out):
    """One file per micro-batch: partial bars merged across batches equal one pass."""
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "ticks", landing, parts=3)
    for i in range(3):
        land(i)
    live = stream_jobs.stream_daily_bars(spark, landing, out_dir=os.path.join(tmp_out, "d"), max_files=1)
    once = stream_jobs.stream_daily_bars(spark, sf001, out_dir=os.path.join(tmp_out, "once"))
    assert same(spark_rows(live), spark_rows(once)) is None


def test_batch_positions_split_hot_codes_equal_replay(spark, sf001):
    """Tiny blocks force several levels of block maps; the result must not change."""
    from barlake.operators.positions import track_positions_batch
    from barlake.streaming.notices import order_fills, step

    fills = order_fills(read_table(spark, sf001, "order_notices"))
    got = {r.seq: (r.code, r.action, r.held, r.pending) for r in track_positions_batch(fills, block_rows=4).collect()}
    notices = fills.toPandas().sort_values(["recv_ts", "seq"])
    want = {}
    for code, g in notices.groupby("code", sort=False):
        held = pending = False
        for seq, side, u in zip(g["seq"], g["side"], g["unfilled"]):
            action, held, pending = step(held, pending, code, side, u)
            want[int(seq)] = (code, action, held, pending)
    assert got == want


def test_column_transition_matches_state_machine(spark):
    from barlake.operators.positions import STATES, transition
    from barlake.streaming.notices import step

    # made-up notice fields covering every branch
    cases = [(c, s, u) for c in ("", "0", "000010", None) for s in ("+매수", "-매도", "정정", None)
             for u in ("0", "5", "", None)]
    df = spark.createDataFrame(cases, "code string, side string, unfilled string")
    cols = []
    for i, (h, p) in enumerate(STATES):
        a, s = transition(h, p)
        cols += [a.alias(f"a{i}"), s.alias(f"s{i}")]
    for row, case in zip(df.select(*cols).collect(), cases):
        for i, (h, p) in enumerate(STATES):
            action, nh, np_ = step(h, p, *case)
            assert (row[f"a{i}"], row[f"s{i}"]) == (action, 2 * nh + np_), (case, h, p)


def test_batch_positions_equal_stream(spark, sf001, tmp_out):
    from barlake.plans import market_jobs

    batch = market_jobs.order_positions(spark, sf001)
    stream = stream_jobs.order_position_stream(spark, sf001, out_dir=os.path.join(tmp_out, "s"))
    assert same(spark_rows(batch), spark_rows(stream)) is None


def test_positions_flag_notices_older_than_state(spark, sf001, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "order_notices", landing)
    out = os.path.join(tmp_out, "positions")
    land(1)  # the later half lands first
    stream_jobs.order_position_stream(spark, landing, out_dir=out).count()
    land(0)
    stream_jobs.order_position_stream(spark, landing, out_dir=out).count()
    sink = spark.read.parquet(os.path.join(out, "positions"))
    assert sink.where("stale").count() > 0
    # only notices of the earlier half, landed second, can be older than the state
    half = read_table(spark, sf001, "order_notices").agg(F.max("seq")).first()[0] // 2
    assert sink.where(F.col("stale") & (F.col("seq") > half)).count() == 0


def test_notice_routing_restart_and_partitions(spark, sf001, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "order_notices", landing)
    out = os.path.join(tmp_out, "routes")
    land(0)
    stream_jobs.notice_routing(spark, landing, out_dir=out).count()
    land(1)
    routed = stream_jobs.notice_routing(spark, landing, out_dir=out)
    total = read_table(spark, sf001, "order_notices").count()
    assert routed.count() == routed.select("seq").distinct().count() == total
    folders = {f for f in os.listdir(os.path.join(out, "notices")) if f.startswith("route=")}
    assert {"route=order_fill", "route=stock_balance"} <= folders


def test_closed_bars_are_final_and_written_once(spark, sf001, tmp_out):
    landing, out = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "bars")
    os.makedirs(landing)
    land = split_landing(spark, sf001, "ticks", landing, parts=3)
    earlier = []
    for i in range(3):
        land(i)
        rows = spark_rows(stream_jobs.closed_minute_bars(spark, landing, out_dir=out))
        assert set(earlier) < set(rows)
        earlier = rows
    tr = T.trades(read_table(spark, sf001, "ticks")).withColumn("late", F.unix_micros("recv_ts") - F.unix_micros("event_ts") > 600 * 1_000_000)
    newest = tr.where("not late").agg(F.max("event_ts") - F.expr("interval 600 seconds")).first()[0]
    bars = T.tick_minute_bars(tr.where("not late"), (5,)).drop("interval_min")
    closed = bars.where(F.col("bar_start") + F.expr("interval 5 minutes") <= F.lit(newest))
    assert same(earlier, spark_rows(closed)) is None
    assert spark.read.parquet(f"{out}/late").count() == tr.where("late").count() > 0
