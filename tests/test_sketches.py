"""Approximate tick statistics against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from barlake.operators import ticks as T
from barlake.plans import market_jobs
from barlake.sources.tables import read_table


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.stock_code, r.dt): r for r in market_jobs.approx_tick_price_quantiles(spark, sf001).collect()}
    prices = (
        T.trades(read_table(spark, sf001, "ticks"))
        .groupBy("stock_code", "dt")
        .agg(F.sort_array(F.collect_list("price")).alias("p"))
        .collect()
    )
    assert len(prices) == len(got)
    for r in prices:
        g = got[(r.stock_code, r.dt)]
        n = len(r.p)
        assert g.n_ticks == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.05, g.p05), (0.5, g.p50), (0.95, g.p95)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(r.p) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


def test_distinct_codes_small_minutes_exact(spark):
    # made-up trades: three codes in one minute, one repeated
    rows = [(1, "A"), (2, "B"), (3, "A"), (4, "C")]
    df = spark.createDataFrame(rows, "seq long, stock_code string").withColumn(
        "event_ts", F.timestamp_seconds(F.lit(1_700_000_000))
    )
    r = T.distinct_codes_per_minute(df).collect()
    assert [(x.n_trades, x.est_codes) for x in r] == [(4, 3)]
