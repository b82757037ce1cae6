"""Results stay right with many rows, tables in several files, repeated input and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barlake.operators import series as S
from barlake.operators.ranking import global_rank
from barlake.plans import bar_jobs, stream_jobs
from barlake.sources.schemas import SCHEMAS
from barlake.sources.tables import read_table
from barlake.streaming.ticks import bar_upserter
from frames import same, spark_rows


def test_ranks_of_many_rows_are_dense(spark, tmp_out):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("v"), (F.col("id") % 3).alias("g"), F.repeat(F.lit("x"), 50).alias("payload")
    )
    for groups in ([], ["g"]):
        path = os.path.join(tmp_out, f"ranked{len(groups)}")
        global_rank(df, [F.col("v")], "rank", partitions=16, partition_by=groups).write.parquet(path)
        ranked = spark.read.parquet(path)
        sizes = ranked.groupBy(*groups).agg(F.count("rank"), F.countDistinct("rank"), F.min("rank"), F.max("rank"))
        for row in sizes.collect():
            n, distinct, least, most = row[-4:]
            assert (distinct, least, most) == (n, 1, n)


def test_streams_read_folders_and_files(spark, sf001, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    for name in ("ticks", "order_notices"):
        read_table(spark, sf001, name).repartition(4).write.parquet(os.path.join(landing, f"{name}.parquet"))
    for job in (stream_jobs.market_status_stream, stream_jobs.notice_routing, stream_jobs.stream_daily_bars):
        assert same(spark_rows(job(spark, sf001)), spark_rows(job(spark, landing))) is None


def test_stream_without_matching_rows_is_empty(spark, sf001, tmp_out):
    read_table(spark, sf001, "ticks").limit(0).write.parquet(os.path.join(tmp_out, "ticks.parquet"))
    assert stream_jobs.tick_signal_stream(spark, tmp_out).count() == 0
    assert stream_jobs.stream_minute_bars(spark, tmp_out).count() == 0


def feed(spark, market: str, seq: int):
    row = (seq, dt.datetime(2024, 1, 1), "day", market, 1, "000010", "20240103", "1", "2", "1", "2", "10", "20")
    return spark.createDataFrame([row], SCHEMAS["bar_feed"])


def test_bar_follows_its_instrument_to_another_market(spark, tmp_out):
    listed = spark.createDataFrame([("000010", "A", "0", None, 1)], SCHEMAS["instruments"])
    bar_jobs.load_period_bars(spark, feed(spark, "50", 1), listed, "day", tmp_out)
    for _ in range(2):
        back = bar_jobs.load_period_bars(spark, feed(spark, "10", 2), listed, "day", tmp_out)
        assert [(r.stock_code, r.market_type) for r in back.collect()] == [("000010", "10")]


def test_backfill_shares_the_table_of_the_loads(spark, sf001, tmp_out):
    loaded = spark_rows(bar_jobs.daily_bar_load(spark, sf001, out_dir=tmp_out))
    copied = bar_jobs.market_backfill(spark, sf001, out_dir=tmp_out)
    assert copied.where("market_type != '0' or dt > '2024-06-28'").count() == 0 < copied.count()
    assert same(loaded, spark_rows(bar_jobs.daily_bar_load(spark, sf001, out_dir=tmp_out))) is None


def test_adjusted_prices_round_once(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1, 1, 1, 1, 10)],
        "stock_code string, dt date, open_price long, high_price long, low_price long, close_price long, volume long",
    )
    schema = "stock_code string, ex_date date, factor decimal(18,8)"
    half = spark.sql("select 'A' stock_code, date'2024-01-03' ex_date, cast(0.49999995 as decimal(18,8)) factor")
    assert S.adjust_prices(bars, half).first().close_price == 0
    actions = spark.sql(
        "select 'A' stock_code, date_add(date'2024-01-03', n) ex_date, cast(f as decimal(18,8)) factor "
        "from values (0, 0.33333333), (1, 0.33333334), (2, 9.00000001) t(n, f)"
    ).to(spark.createDataFrame([], schema).schema)
    assert str(S.adjust_prices(bars, actions).first().factor) == "1.00000001"


def test_live_bars_after_a_half_applied_batch(spark, sf001, tmp_out):
    ticks = read_table(spark, sf001, "ticks")
    first, second = ticks.where("seq % 2 = 0"), ticks.where("seq % 2 = 1")
    table = os.path.join(tmp_out, "bars")
    apply = bar_upserter(table, None, 4 * 3600)
    apply(first, 0)
    day = next(d for d in sorted(os.listdir(table)) if d.startswith("dt="))
    before = spark.read.parquet(os.path.join(table, day))
    before.write.parquet(os.path.join(tmp_out, "before"))
    apply(second, 1)
    want = spark_rows(spark.read.parquet(table).drop("_first", "_last"))
    # Put one date back, as if the job had stopped before it was swapped in.
    spark.read.parquet(os.path.join(tmp_out, "before")).write.mode("overwrite").parquet(os.path.join(table, day))
    apply(second, 1)
    assert same(want, spark_rows(spark.read.parquet(table).drop("_first", "_last"))) is None
