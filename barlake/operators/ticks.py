"""Trade ticks: event time, OHLCV bars, audits and sketches.

Ticks are the largest table and one instrument may carry a large share of
them.  Every operator here is a grouped aggregation whose functions
(``min_by``, ``max_by``, ``sum``, ``count``, ``percentile_approx``) combine
partially before the shuffle, so a hot instrument is reduced on the map
side and never lands whole in one task.  The only window is over already
aggregated bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import clean_text, event_time, local_date, local_day_number, magnitude, signed_int
from barlake.functions.times import _US_PER_SEC, EXCHANGE_OFFSET_HOURS

TRADE = "주식체결"  # real-time record type of a trade
QUOTE = "주식우선호가"  # real-time record type of a best bid/ask quote
STATUS = "장시작시간"  # real-time record type of a market-session status

_OFFSET_US = EXCHANGE_OFFSET_HOURS * 3600 * _US_PER_SEC


def trades(ticks: DataFrame) -> DataFrame:
    """Trade records whose price and volume parse as signed integers.

    Adds ``event_ts`` (receipt's local date at the trade's local time),
    ``dt`` (its local date), ``price`` and ``qty`` (magnitudes; the sign only
    shows direction) and keeps ``seq`` and ``recv_ts``.  Every record counts,
    repeated deliveries included.
    """
    t = ticks.where(F.col("real_type") == TRADE).where(
        signed_int("price").isNotNull() & signed_int("volume").isNotNull()
    )
    ev = event_time("recv_ts", "trade_time")
    return t.select(
        "seq",
        "recv_ts",
        clean_text("stock_code").alias("stock_code"),
        ev.alias("event_ts"),
        F.date_from_unix_date(local_day_number(ev).cast("int")).alias("dt"),
        magnitude("price").alias("price"),
        magnitude("volume").alias("qty"),
    )


def _first_last(order: Column) -> list[Column]:
    return [
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.sum("qty").alias("volume"),
    ]


def _order() -> Column:
    return F.struct("event_ts", "seq")


def tick_daily_bars(tr: DataFrame) -> DataFrame:
    """Daily OHLCV with traded value per code and local date of event time."""
    return tr.groupBy("stock_code", "dt").agg(
        *_first_last(_order()),
        F.sum(F.col("price") * F.col("qty")).alias("trading_value"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def bar_start(ts: Column, minutes: int) -> Column:
    """Start of the ``minutes`` bucket, aligned to multiples from local midnight."""
    step = minutes * 60 * _US_PER_SEC
    local = F.unix_micros(ts) + _OFFSET_US
    return F.timestamp_micros((F.floor(local / step) * step - _OFFSET_US).cast("bigint"))


def tick_minute_bars(tr: DataFrame, intervals: tuple[int, ...] = (5, 30)) -> DataFrame:
    """OHLCV bars per code for each interval, labelled by bucket start.

    Each tick is expanded into one (interval, bucket) pair per interval and
    all bars are built by a single partial aggregation, so the tick table
    is scanned and shuffled once whatever the number of intervals; the
    expansion is combined away map-side before the shuffle.
    """
    buckets = F.explode(
        F.array(*[
            F.struct(F.lit(m).alias("interval_min"), bar_start(F.col("event_ts"), m).alias("bar_start"))
            for m in intervals
        ])
    ).alias("_b")
    expanded = tr.select("stock_code", "event_ts", "seq", "price", "qty", buckets)
    return expanded.groupBy(
        "stock_code", F.col("_b.interval_min").alias("interval_min"), F.col("_b.bar_start").alias("bar_start")
    ).agg(*_first_last(_order()), F.count(F.lit(1)).alias("trade_count"))


def duplicate_tick_audit(ticks: DataFrame) -> DataFrame:
    """Per code and local day: records, distinct contents and repeats.

    Two records are copies when every column except ``seq`` and ``recv_ts``
    is equal (NULLs equal).  Only a 128-bit hash of the content is shuffled, with a mask of
    the NULLs, which hashing skips; no pairs are formed.
    """
    content = [c for c in ticks.columns if c not in ("seq", "recv_ts")]
    tr = ticks.where(F.col("real_type") == TRADE).where(
        signed_int("price").isNotNull() & signed_int("volume").isNotNull()
    )
    ev = event_time("recv_ts", "trade_time")
    nulls = sum((F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(content)), F.lit(0).cast("long"))
    keyed = tr.select(
        clean_text("stock_code").alias("stock_code"),
        F.date_from_unix_date(local_day_number(ev).cast("int")).alias("dt"),
        F.xxhash64(nulls, *content).alias("_a"), F.xxhash64(F.lit(1), nulls, *content).alias("_b"),
    )
    per_content = keyed.groupBy("stock_code", "dt", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    return per_content.groupBy("stock_code", "dt").agg(
        F.sum("_n").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("n_repeats", F.col("n_records") - F.col("n_distinct"))


def late_tick_audit(tr: DataFrame, late_ms: int = 600_000) -> DataFrame:
    """Per code and day: trades, trades later than ``late_ms`` and the worst lag."""
    lag = F.floor((F.unix_micros("recv_ts") - F.unix_micros("event_ts")) / 1000).cast("bigint")
    return tr.withColumn("_lag", lag).groupBy("stock_code", "dt").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(F.col("_lag") > late_ms).alias("n_late"),
        F.max("_lag").alias("max_lag_ms"),
    )


def price_quantiles(tr: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile trade price per code and day.

    ``percentile_approx`` keeps a bounded quantile summary per group that
    merges across partitions; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return tr.groupBy("stock_code", "dt").agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("_q")).select(
        "stock_code", "dt", "n_ticks",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def distinct_codes_per_minute(tr: DataFrame) -> DataFrame:
    """Trades and distinct codes per one-minute bucket of event time.

    Counted exactly with a two-level aggregation (minute and code first,
    then minute), which is partial at both levels; an HLL sketch cannot
    promise exact answers for small minutes.
    """
    per_code = tr.groupBy(bar_start(F.col("event_ts"), 1).alias("minute_start"), "stock_code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_code.groupBy("minute_start").agg(
        F.sum("_n").alias("n_trades"), F.count(F.lit(1)).alias("est_codes")
    )


def heavy_hitters(tr: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes holding more than ``share`` of a day's trade records.

    Per-(day, code) counts are a partial aggregation; the per-day totals
    are derived from those counts (one row per day) and joined back.
    """
    counts = tr.groupBy("dt", "stock_code").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("dt").agg(F.sum("est_count").alias("_total"))
    return (
        counts.join(totals, "dt")
        .where(F.col("est_count") > F.col("_total") * F.lit(share))
        .select("dt", "stock_code", "est_count")
    )


def trade_spreads(ticks: DataFrame, block_seconds: int = 300) -> DataFrame:
    """Effective spread and traded side per instrument and day, against the quote before each trade.

    Records are put in sequence within blocks of time, so a very active
    instrument is spread over many tasks.  A trade before its block's first quote
    takes the last quote of the blocks before, at most one per block.
    """
    kind, ask, bid = clean_text("real_type"), magnitude("best_ask"), magnitude("best_bid")
    is_trade = (kind == TRADE) & magnitude("price").isNotNull() & magnitude("volume").isNotNull()
    is_quote = (kind == QUOTE) & (bid > 0) & (bid < ask)
    rows = ticks.select(
        clean_text("stock_code").alias("stock_code"), local_date("recv_ts").alias("dt"),
        F.floor(F.unix_seconds("recv_ts") / block_seconds).alias("block"), F.struct("recv_ts", "seq").alias("at"),
        F.when(is_trade, magnitude("price")).alias("price"), F.when(is_quote, F.struct(ask.alias("ask"), bid.alias("bid"))).alias("quote"),
    ).where(F.col("price").isNotNull() | F.col("quote").isNotNull())
    block = ["stock_code", "dt", "block"]
    so_far = Window.partitionBy(*block).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    trades = rows.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far)).where(F.col("price").isNotNull())
    last = rows.groupBy(*block).agg(F.max_by("quote", F.when(F.col("quote").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy("stock_code", "dt").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*block, F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    matched = trades.join(carried, block).withColumn("quote", F.coalesce("quote", "carried"))
    mid = (F.col("quote.ask") + F.col("quote.bid")) / 2
    return matched.groupBy("stock_code", "dt").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count("quote").alias("n_quoted"),
        F.count_if(F.col("price") >= F.col("quote.ask")).alias("n_at_ask"),
        F.count_if(F.col("price") <= F.col("quote.bid")).alias("n_at_bid"),
        F.avg(20000 * F.abs(F.col("price") - mid) / mid).alias("avg_spread_bp"),
    )
