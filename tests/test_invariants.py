"""Properties every result must have, checked on the whole sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barlake.operators import ticks as T
from barlake.plans import bar_jobs, market_jobs
from barlake.sources.tables import read_table
from frames import data_root

TABLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_numbers_count_up_without_gaps(spark, tables):
    d = os.path.join(data_root(), tables)
    for bars, num, part in (
        (bar_jobs.daily(spark, d), "day_num", ["market_type", "stock_code"]),
        (bar_jobs.minute_bars(spark, d), "min_num", ["market_type", "stock_code", "interval_min"]),
    ):
        stats = bars.groupBy(*part).agg(F.count("*").alias("n"), F.min(num).alias("lo"), F.max(num).alias("hi"),
                                        F.count_distinct(num).alias("k"))
        assert stats.where("lo <> 1 OR hi <> n OR k <> n").count() == 0


@pytest.mark.parametrize("tables", TABLES)
def test_tick_bars_bracket_open_close_and_keep_volume(spark, tables):
    d = os.path.join(data_root(), tables)
    bars = market_jobs.tick_minute_bars(spark, d)
    bad = bars.where(
        (F.col("low_price") > F.col("open_price")) | (F.col("low_price") > F.col("close_price"))
        | (F.col("high_price") < F.col("open_price")) | (F.col("high_price") < F.col("close_price"))
    )
    assert bad.count() == 0
    total = T.trades(read_table(spark, d, "ticks")).agg(F.sum("qty")).first()[0]
    per_interval = {r.interval_min: r.v for r in bars.groupBy("interval_min").agg(F.sum("volume").alias("v")).collect()}
    assert per_interval == {5: total, 30: total}
    daily = market_jobs.tick_daily_bars(spark, d).agg(F.sum("volume")).first()[0]
    assert daily == total


@pytest.mark.parametrize("tables", TABLES)
def test_rollups_conserve_volume_and_days(spark, tables):
    d = os.path.join(data_root(), tables)
    daily = bar_jobs.daily(spark, d).agg(F.sum("volume").alias("v"), F.count("*").alias("n")).first()
    for rolled in (bar_jobs.weekly_bars_from_daily(spark, d), bar_jobs.monthly_bars_from_daily(spark, d)):
        r = rolled.agg(F.sum("volume").alias("v"), F.sum("n_days").alias("n")).first()
        assert (r.v, r.n) == (daily.v, daily.n)
    five = bar_jobs.minute_bars(spark, d, 5).agg(F.sum("volume")).first()[0]
    assert bar_jobs.minute_to_daily_rollup(spark, d).agg(F.sum("volume")).first()[0] == five
    assert bar_jobs.thirty_from_five_minute(spark, d).agg(F.sum("volume")).first()[0] == five


@pytest.mark.parametrize("tables", TABLES)
def test_one_row_per_key(spark, tables):
    d = os.path.join(data_root(), tables)
    for df, key in (
        (bar_jobs.daily(spark, d), ["stock_code", "dt"]),
        (market_jobs.tick_daily_bars(spark, d), ["stock_code", "dt"]),
        (market_jobs.fundamentals_snapshot(spark, d), ["stock_code"]),
        (market_jobs.warrant_mover_ranking(spark, d), ["snapshot_date", "stock_code"]),
        (bar_jobs.latest_quote(spark, d), ["stock_code"]),
    ):
        assert df.count() == df.select(*key).distinct().count()
    # ranks are distinct within a snapshot date (gaps allowed, no ties)
    ranks = market_jobs.warrant_mover_ranking(spark, d)
    assert ranks.count() == ranks.select("snapshot_date", "rank").distinct().count()
