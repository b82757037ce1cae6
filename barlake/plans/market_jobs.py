"""Tick, warrant, fundamentals, universe and series jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; parameters
default to the values the collection scripts use.  Jobs that write a
report or table take ``out_dir`` (default: a fresh folder under
``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import fundamentals as FU
from barlake.operators import joins as JN
from barlake.operators import orders as O
from barlake.operators import rules as R
from barlake.operators import ticks as T
from barlake.operators import warrants as W
from barlake.operators.series import stack_series
from barlake.operators.universe import instrument_universe as build_universe
from barlake.sources.export import write_csv
from barlake.sources.store import new_run_dir, quarantine, upsert
from barlake.sources.tables import read_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trades(read_table(spark, data_dir, "ticks"))


# ------------------------------------------------------------------ ticks


def tick_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV with traded value per code and local trading date."""
    return T.tick_daily_bars(_trades(spark, data_dir))


def tick_minute_bars(spark: SparkSession, data_dir: str, intervals: tuple[int, ...] = (5, 30)) -> DataFrame:
    """5- and 30-minute OHLCV bars per code from trade ticks."""
    return T.tick_minute_bars(_trades(spark, data_dir), intervals)


def duplicate_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ticks delivered more than once, by content, per code and day."""
    return T.duplicate_tick_audit(read_table(spark, data_dir, "ticks"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late trade ticks (over ten minutes) and the worst delay per code and day."""
    return T.late_tick_audit(_trades(spark, data_dir))


def approx_tick_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentile trade price per code and day."""
    return T.price_quantiles(_trades(spark, data_dir))


def approx_distinct_codes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and distinct trading instruments per minute of the session."""
    return T.distinct_codes_per_minute(_trades(spark, data_dir))


def heavy_hitter_codes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Per day, the codes holding more than ``share`` of all trade records."""
    return T.heavy_hitters(_trades(spark, data_dir), share)


# --------------------------------------------------------------- warrants


def _warrant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.trimmed_snapshot_rows(read_table(spark, data_dir, "warrant_quotes"))


def _latest_warrant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot's rows, deduplicated: the date is picked first, so
    only that day's rows are shuffled."""
    return W.trimmed_snapshot_rows(W.latest_snapshot(read_table(spark, data_dir, "warrant_quotes")))


def warrant_quotes_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 39 warrant search fields typed, one row per landed row."""
    return W.typed_warrants(read_table(spark, data_dir, "warrant_quotes"))


def warrant_search(
    spark: SparkSession,
    data_dir: str,
    issuer: str = "누리증권",
    underlying: str = "KOSPI200",
    right: str = "1",
    lp: str = W.ANY,
) -> DataFrame:
    """Search every snapshot by issuer, underlying, right type and LP."""
    return W.search_warrants(_warrant_rows(spark, data_dir), issuer, underlying, right, lp)


def warrant_screen_report(
    spark: SparkSession,
    data_dir: str,
    underlying: str = "KOSPI200",
    issuers: tuple[str, ...] = ("누리증권", "하늘투자"),
    months: tuple[str, ...] = ("202501", "202502", "202503"),
    out_dir: str | None = None,
) -> DataFrame:
    """Screen the latest snapshot and export the 14-column report CSV."""
    out = out_dir or new_run_dir(spark, "warrant_screen_report")
    report = W.screen_warrants(_latest_warrant_rows(spark, data_dir), underlying, list(issuers), list(months))
    return write_csv(report.orderBy("sort_rank"), f"{out}/report", report.schema)


def expiry_screen(spark: SparkSession, data_dir: str, expiry: str = "20250109", min_volume: int = 10_000) -> DataFrame:
    """Latest-snapshot warrants expiring on ``expiry`` with volume above ``min_volume``."""
    return W.screen_expiry(_latest_warrant_rows(spark, data_dir), expiry, min_volume)


def warrant_sort_top(spark: SparkSession, data_dir: str, key: int = 6, n: int = 100) -> DataFrame:
    """Top ``n`` of the latest snapshot by a search sort key."""
    return W.sort_warrants(_latest_warrant_rows(spark, data_dir), key, n)


def warrant_mover_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rise-rate ranking per snapshot day, written as one CSV per day."""
    out = out_dir or new_run_dir(spark, "warrant_mover_ranking")
    ranking = W.attach_sizes(W.rank_movers(_warrant_rows(spark, data_dir)), read_table(spark, data_dir, "warrant_depth"))
    ordered = ranking.repartition("snapshot_date").sortWithinPartitions("snapshot_date", "rank")
    return write_csv(ordered, f"{out}/ranking", ranking.schema, partition_by=["snapshot_date"]).drop("ask_size", "bid_size")


def warrant_ranking_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rankings by rise or fall, rate or amount, for each right type, with and without ended warrants."""
    return W.attach_sizes(W.rank_warrants(_warrant_rows(spark, data_dir)), read_table(spark, data_dir, "warrant_depth"))


# ----------------------------------------------------------- fundamentals


SNAPSHOT_BUCKETS = 16


def fundamentals_snapshot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the fundamentals feed and upsert the current snapshot table.

    The table is partitioned by a hash of the code, so a load rewrites only the buckets of its instruments.
    """
    out = out_dir or new_run_dir(spark, "fundamentals_snapshot_load")
    conformed = FU.conform_fundamentals(read_table(spark, data_dir, "fundamentals_feed"))
    quarantine(conformed.where(F.col("reject_reason").isNotNull()), f"{out}/rejects")
    kept = conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bucket = F.pmod(F.xxhash64("stock_code"), F.lit(SNAPSHOT_BUCKETS)).cast("int").alias("bucket")
    batch = kept.withColumn("dt", F.col("run_date")).select("seq", *FU.SNAPSHOT_COLUMNS, bucket)
    table = upsert(
        spark, f"{out}/fundamentals", batch, keys=["stock_code"], partition_cols=["bucket"], set_by_key=("bucket",)
    )
    return table.select(*FU.SNAPSHOT_COLUMNS)


def fundamentals_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current snapshot computed from the feed (no table written)."""
    return FU.snapshot(FU.conform_fundamentals(read_table(spark, data_dir, "fundamentals_feed")))


def fundamentals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed fundamentals per code and run date for trends across runs."""
    return FU.history(read_table(spark, data_dir, "fundamentals_feed"))


REPORT_SUMMARY = ["stock_code", "stock_name", "market_type", "dt", "close_price", "market_capitalization"]


def fundamentals_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the current snapshot, every column, as CSV with a header row.

    Returns the report read back with the typed schema, summarised to the
    code, name, market, date, close and market capitalisation.
    """
    out = out_dir or new_run_dir(spark, "fundamentals_report_export")
    snap = fundamentals_snapshot(spark, data_dir)
    return write_csv(snap, f"{out}/fundamentals_report", snap.schema).select(*REPORT_SUMMARY)


# ---------------------------------------------------------------- universe


def instrument_universe(
    spark: SparkSession,
    data_dir: str,
    prefixes: tuple[str, ...] = ("누리", "하늘"),
    token: str = "KOSPI200",
    resume_from: int = 1,
    watchlist: tuple[str, ...] = (),
) -> DataFrame:
    """Numbered collection universe per market from the broker code lists."""
    return build_universe(
        read_table(spark, data_dir, "market_lists"), read_table(spark, data_dir, "instruments"),
        list(prefixes), token, resume_from, list(watchlist),
    )


def series_stack(spark: SparkSession, data_dir: str, start: _dt.date = _dt.date(2021, 1, 1)) -> DataFrame:
    """FX and index close series from ``start``, stacked row-wise with their label."""
    q = read_table(spark, data_dir, "series_quotes")
    return stack_series(q.where(F.col("dt") >= F.lit(start)))


# ---------------------------------------------------------------- positions


def order_positions(spark: SparkSession, data_dir: str, block_rows: int = 10_000) -> DataFrame:
    """Batch twin of the position stream over the whole notice table.

    Each code's order and fill notices are applied in (recv_ts, seq) order;
    a very active code is split into blocks of ``block_rows`` notices that
    are resolved in parallel (see :mod:`barlake.operators.positions`).
    """
    from barlake.operators.positions import track_positions_batch
    from barlake.streaming.notices import order_fills

    return track_positions_batch(order_fills(read_table(spark, data_dir, "order_notices")), block_rows)


def order_execution_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its filled and open quantity, number of fills and average price."""
    return O.order_executions(read_table(spark, data_dir, "order_notices"))


def account_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per account and instrument, holdings valued at the newest daily close."""
    from barlake.plans.bar_jobs import daily

    return O.account_profit(order_execution_list(spark, data_dir), daily(spark, data_dir))


def trade_spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective spread and traded side per instrument and day."""
    return T.trade_spreads(read_table(spark, data_dir, "ticks"))


def decode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with the symbol and message of every result code."""
    return JN.decode_errors(read_table(spark, data_dir, "request_log"), JN.error_dictionary(spark))


# ------------------------------------------------------------------- rules


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all price rules over the recorded ticks: shares and amounts traded, capital tied up and profit per instrument."""
    trades = R.priced_trades(read_table(spark, data_dir, "ticks"))
    signals = R.rule_signals(trades, R.rule_versions(read_table(spark, data_dir, "raw_messages")))
    path = new_run_dir(spark, "rule_backtest_signals")
    signals.write.parquet(path)
    return R.backtest(spark.read.schema(signals.schema).parquet(path), trades)
