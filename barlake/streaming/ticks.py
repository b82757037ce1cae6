"""Real-time tick streams: decoding, signals, session status and live bars.

Stateless decoders append to checkpointed file sinks.  Live bars are
upserted from ``foreachBatch``: each micro-batch is reduced to partial bars
(first and last carried with their ordering key), merged with the stored
rows of the dates it touches and written back with dynamic partition
overwrite.  Merging partial bars is order-independent, so the final table
does not depend on how ticks were split into batches, and a batch that
is re-run after a failure is recognised by its batch id and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import (
    clean_text,
    decimal_number,
    event_time,
    hhmmss_seconds,
    local_day_number,
    magnitude,
    signed_int,
)
from barlake.operators.ticks import QUOTE, STATUS, TRADE, bar_start, trades


def decode_ticks(stream: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Typed, named trade and quote columns; absent, blank or bad fields are NULL.

    Prices are magnitudes (the sign shows direction only); ``side`` comes
    from the volume's sign.  ``codes`` restricts to subscribed codes.
    """
    s = stream.where(F.col("real_type").isin(TRADE, QUOTE))
    code = clean_text("stock_code")
    if codes:
        s = s.where(code.isin(codes))
    vol = clean_text("volume")
    side = F.when(vol.startswith("+"), "buy").when(vol.startswith("-"), "sell")
    return s.select(
        "seq", code.alias("stock_code"), "real_type",
        event_time("recv_ts", "trade_time").alias("event_time"), "recv_ts",
        magnitude("price").alias("price"),
        signed_int("net_change").alias("net_change"),
        decimal_number("change_rate", 10, 2).alias("change_rate"),
        magnitude("best_ask").alias("best_ask"),
        magnitude("best_bid").alias("best_bid"),
        magnitude("volume").alias("qty"),
        side.alias("side"),
        signed_int("cum_volume").alias("cum_volume"),
        magnitude("open_price").alias("open_price"),
        magnitude("high_price").alias("high_price"),
        magnitude("low_price").alias("low_price"),
    )


def threshold_signals(stream: DataFrame, threshold: int, quantity: int, signed: bool = False) -> DataFrame:
    """A market buy signal for every trade priced below ``threshold``.

    The price's leading sign shows direction, so the magnitude is compared;
    ``signed=True`` compares the signed value instead.  Signals only: no
    order is placed.
    """
    price = signed_int("price") if signed else magnitude("price")
    t = stream.where(F.col("real_type") == TRADE).withColumn("_p", price)
    return t.where(F.col("_p") < threshold).select(
        "seq", clean_text("stock_code").alias("stock_code"), "recv_ts", F.col("_p").alias("price"),
        F.lit("buy").alias("side"), F.lit(quantity).cast("int").alias("quantity"),
        F.lit("market").alias("order_type"),
    )


def session_status(stream: DataFrame) -> DataFrame:
    """Market phase, local status time and seconds to the open of status records."""
    s = stream.where(F.col("real_type") == STATUS)
    return s.select(
        "seq", "recv_ts", clean_text("market_phase").alias("phase"),
        event_time("recv_ts", "trade_time").alias("status_time"),
        hhmmss_seconds("time_to_open").cast("int").alias("seconds_to_open"),
    )


# ------------------------------------------------------------- live bars


def _lag_ok(delay_seconds: int) -> Column:
    lag_us = F.unix_micros("recv_ts") - F.unix_micros("event_ts")
    return lag_us <= delay_seconds * 1_000_000


def partial_bars(tr: DataFrame, keys: list[Column], with_value: bool) -> DataFrame:
    """Bars of one batch, carrying the ordering keys of their first and last tick."""
    order = F.struct("event_ts", "seq")
    aggs = [
        F.min(order).alias("_first"), F.max(order).alias("_last"),
        F.min_by("price", order).alias("open_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max_by("price", order).alias("close_price"),
        F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trade_count"),
    ]
    if with_value:
        aggs.append(F.sum(F.col("price") * F.col("qty")).alias("trading_value"))
    return tr.groupBy(*keys).agg(*aggs)


def merge_partials(df: DataFrame, keys: list[str], with_value: bool) -> DataFrame:
    """Combine partial bars of the same key (associative and commutative)."""
    aggs = [
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.min_by("open_price", "_first").alias("open_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max_by("close_price", "_last").alias("close_price"),
        F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"),
    ]
    if with_value:
        aggs.append(F.sum("trading_value").alias("trading_value"))
    return df.groupBy(*keys).agg(*aggs)


def on_time(stream: DataFrame, delay_seconds: int) -> DataFrame:
    """Trades that arrived within the delay, with a watermark that none of them falls behind."""
    return trades(stream).where(_lag_ok(delay_seconds)).withWatermark("event_ts", f"{delay_seconds} seconds")


def closed_bars(stream: DataFrame, minutes: int, delay_seconds: int) -> DataFrame:
    """Bars that no trade can change any more, each emitted once.

    Open bars are kept in the stream's state.  A bar closes when a trade is newer than its end by
    the delay; no trade within the delay can then belong to it.
    """
    bars = on_time(stream, delay_seconds).groupBy("stock_code", F.window("event_ts", f"{minutes} minutes").alias("_w"))
    order = F.struct("event_ts", "seq")
    return bars.agg(
        F.min_by("price", order).alias("open_price"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.max_by("price", order).alias("close_price"),
        F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trade_count"),
    ).select("stock_code", F.col("_w.start").alias("bar_start"), "open_price", "high_price", "low_price", "close_price", "volume", "trade_count")


def late_trades(stream: DataFrame, delay_seconds: int) -> DataFrame:
    """Trades that arrived after the delay, which no closed bar holds."""
    return trades(stream).where(~_lag_ok(delay_seconds)).select("seq", "stock_code", "recv_ts", "event_ts", "price", "qty")


def batch_bars(ticks: DataFrame, minutes: int | None, delay_seconds: int) -> DataFrame:
    """Partial bars of the trades that arrived within the delay, with their local date."""
    tr = trades(ticks).where(_lag_ok(delay_seconds))
    if minutes is None:
        return partial_bars(tr, [F.col("stock_code"), F.col("dt")], with_value=True)
    start = bar_start(F.col("event_ts"), minutes)
    part = partial_bars(tr, [F.col("stock_code"), start.alias("bar_start")], with_value=False)
    return part.withColumn("dt", F.date_from_unix_date(local_day_number("bar_start").cast("int")))


def bar_upserter(table_path: str, minutes: int | None, delay_seconds: int):
    """``foreachBatch`` function that keeps a bar table current with a tick stream.

    ``minutes=None`` builds daily bars (with traded value) keyed by
    ``(stock_code, dt)``; otherwise ``minutes`` bars keyed by
    ``(stock_code, bar_start)``.  The table is partitioned by local date.

    Each batch's partial bars are saved under its id beside the table, and the
    dates it touches are rebuilt from all saved partial bars.  A batch that is
    repeated after a failure overwrites its own partial bars, so the table
    becomes the same wherever the failure struck.
    """
    daily = minutes is None
    keys = ["stock_code", "dt"] if daily else ["stock_code", "bar_start", "dt"]
    partials = f"{table_path}_partials"

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, batch_bars(batch, minutes, delay_seconds)
        dynamic = {"partitionOverwriteMode": "dynamic"}
        part.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").options(**dynamic).partitionBy(
            "dt", "batch"
        ).parquet(partials)
        saved = spark.read.schema(part.schema.add("batch", "long")).parquet(partials)
        touched = saved.where(F.col("batch") == batch_id).select("dt").distinct()
        rebuilt = merge_partials(saved.join(touched, "dt", "left_semi").drop("batch"), keys, with_value=daily)
        rebuilt.write.mode("overwrite").options(**dynamic).partitionBy("dt").parquet(table_path)

    return upsert_batch
