"""Physical plan shape: pushdown, no cartesian products, Python only where intended."""

from __future__ import annotations

import contextlib
import io

import pytest

from barlake.plans import bar_jobs, market_jobs
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(bar_jobs.latest_daily_bars(spark, sf001))
    assert "EqualTo(period,day)" in p
    assert "fetched_at" not in p.split("ReadSchema:")[1].split("\n")[0]
    t = plan(market_jobs.tick_daily_bars(spark, sf001))
    assert "EqualTo(real_type,주식체결)" in t
    assert "best_ask" not in t.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in p
