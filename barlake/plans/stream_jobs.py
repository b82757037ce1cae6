"""Streaming jobs over landed tick and notice files.

Each job reads its table as a file stream with an explicit schema, writes
to a checkpointed sink under ``out_dir`` (default: a fresh folder under
``spark.checkpoint.dir``), processes everything that has landed and
returns the sink's contents.  Running a job again with the same
``out_dir`` resumes from its checkpoint and only processes new files.
``max_files`` bounds the files read per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.rules import priced_trades, rule_signals, rule_versions
from barlake.sources.schemas import SCHEMAS
from barlake.sources.store import new_run_dir
from barlake.sources.tables import read_stream, read_table
from barlake.streaming import notices as N
from barlake.streaming import pushes
from barlake.streaming import ticks as TS
from barlake.streaming.runner import append_files, run_available


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def tick_decode_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, codes: list[str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Decode trade and quote records into typed columns (append sink)."""
    out = _out(spark, "tick_decode_stream", out_dir)
    return append_files(TS.decode_ticks(read_stream(spark, data_dir, "ticks", max_files), codes), f"{out}/ticks", f"{out}/_checkpoint")


def tick_signal_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    threshold: int = 112_800, quantity: int = 20, max_files: int | None = None,
) -> DataFrame:
    """Emit a market buy signal of ``quantity`` for every trade below ``threshold``."""
    out = _out(spark, "tick_signal_stream", out_dir)
    signals = TS.threshold_signals(read_stream(spark, data_dir, "ticks", max_files), threshold, quantity)
    return append_files(signals, f"{out}/signals", f"{out}/_checkpoint")


def market_status_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Decode market-session status records (append sink)."""
    out = _out(spark, "market_status_stream", out_dir)
    return append_files(TS.session_status(read_stream(spark, data_dir, "ticks", max_files)), f"{out}/status", f"{out}/_checkpoint")


def notice_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Split order notices by type into one sink partition per route."""
    out = _out(spark, "notice_routing", out_dir)
    routed = N.route_notices(read_stream(spark, data_dir, "order_notices", max_files))
    return append_files(routed, f"{out}/notices", f"{out}/_checkpoint", partition_by=["route"]).select(
        "seq", "route", "recv_ts", "stock_code", "side", "unfilled", "price"
    )


def order_position_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = 16,
) -> DataFrame:
    """Follow fills per code with keyed state; one action row per notice.

    A code's notices are processed in order inside one group per
    micro-batch, so ``max_files`` (files per micro-batch) bounds what a
    very active code puts into one task.
    """
    out = _out(spark, "order_position_stream", out_dir)
    positions = N.track_positions(N.order_fills(read_stream(spark, data_dir, "order_notices", max_files)))
    return append_files(positions, f"{out}/positions", f"{out}/_checkpoint").select("seq", "code", "action", "held", "pending")


def _stream_bars(spark, data_dir, out, minutes, delay_seconds, max_files):
    table = f"{out}/bars"
    writer = read_stream(spark, data_dir, "ticks", max_files).writeStream.foreachBatch(
        TS.bar_upserter(table, minutes, delay_seconds)
    )
    run_available(writer, f"{out}/_checkpoint")
    schema = TS.batch_bars(spark.createDataFrame([], SCHEMAS["ticks"]), minutes, delay_seconds).schema
    return spark.read.schema(schema).parquet(table)


def stream_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    minutes: int = 5, delay_seconds: int = 600, max_files: int | None = None,
) -> DataFrame:
    """Live 5-minute bars upserted per micro-batch; ticks later than the delay are left out."""
    out = _out(spark, "stream_minute_bars", out_dir)
    bars = _stream_bars(spark, data_dir, out, minutes, delay_seconds, max_files)
    return bars.select(
        "stock_code", "bar_start", "open_price", "high_price", "low_price", "close_price", "volume", "trade_count"
    )


def closed_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    minutes: int = 5, delay_seconds: int = 600, max_files: int | None = None,
) -> DataFrame:
    """Minute bars from the tick stream, each written once when it is final and never revised.

    Unlike :func:`stream_minute_bars` nothing is rewritten; the newest bars appear only after the
    delay.  Trades that arrive later than the delay are in no bar; they go to ``out_dir/late``.
    """
    out = _out(spark, "closed_minute_bars", out_dir)
    ticks = lambda: read_stream(spark, data_dir, "ticks", max_files)
    append_files(TS.late_trades(ticks(), delay_seconds), f"{out}/late", f"{out}/_late_checkpoint")
    return append_files(TS.closed_bars(ticks(), minutes, delay_seconds), f"{out}/closed", f"{out}/_checkpoint")


def stream_daily_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, delay_seconds: int = 4 * 3600,
    max_files: int | None = None,
) -> DataFrame:
    """Live daily bars with traded value upserted as the day goes on."""
    out = _out(spark, "stream_daily_bars", out_dir)
    bars = _stream_bars(spark, data_dir, out, None, delay_seconds, max_files)
    return bars.select(
        "stock_code", "dt", "open_price", "high_price", "low_price", "close_price", "volume",
        "trading_value", "trade_count",
    )


def push_record_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Decode pushed records of numbered fields into named and typed columns (append sink)."""
    out = _out(spark, "push_record_decode", out_dir)
    records = pushes.decode_records(read_stream(spark, data_dir, "raw_messages", max_files))
    return append_files(records, f"{out}/records", f"{out}/_checkpoint")


def rule_signal_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Emit a signal for every trade and side whose price rule fires; no order is placed.

    The rules are read again for every micro-batch, so a rule that lands while the stream
    runs counts from the next batch on.  Each batch has a folder of its own in the sink: one
    that is repeated after a failure replaces its own signals.
    """
    out = _out(spark, "rule_signal_stream", out_dir)

    def signals(ticks: DataFrame) -> DataFrame:
        return rule_signals(priced_trades(ticks), rule_versions(read_table(ticks.sparkSession, data_dir, "raw_messages")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        signals(batch).write.mode("overwrite").parquet(f"{out}/signals/batch={batch_id}")

    run_available(read_stream(spark, data_dir, "ticks", max_files).writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    schema = signals(spark.createDataFrame([], SCHEMAS["ticks"])).schema
    return spark.read.schema(schema).parquet(f"{out}/signals").select(*schema.names)
