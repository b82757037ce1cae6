"""Price bars: conforming chart feeds and rolling bars up.

Scale notes
-----------
* Deduplication keeps the highest ``seq`` per natural key with a grouped
  ``max_by``; it aggregates partially before the shuffle, so a key landed
  many times (or a hot instrument) is combined map-side.
* Numbering (``day_num`` and friends) is a window per instrument.  It runs
  after deduplication, when an instrument has at most one row per bar
  time, so a partition holds one instrument's calendar, never its raw feed.
* Rollups are grouped aggregations with ``min_by``/``max_by`` for open and
  close; all of them combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import (
    clean_text,
    local_day_number,
    local_stamp14,
    parse_yyyymmdd,
    signed_int,
    abs_number,
)
from barlake.functions.times import _US_PER_DAY, _US_PER_SEC, EXCHANGE_OFFSET_HOURS

BAR_NUMBERS = ("open_price", "high_price", "low_price", "close_price", "volume", "trading_value")
MINUTE_NUMBERS = ("open_price", "high_price", "low_price", "close_price", "volume")

# Column order of the typed day / week / month bar tables.
def bar_columns(num_col: str) -> list[str]:
    return [
        "stock_code", "stock_name", "market_type", num_col, "dt", "volume",
        "trading_value", "close_price", "open_price", "high_price", "low_price",
    ]


MINUTE_COLUMNS = [
    "stock_code", "stock_name", "interval_min", "min_num", "conclusion_time", "volume",
    "close_price", "open_price", "high_price", "low_price", "market_type",
]

NUM_COLUMN = {"day": "day_num", "week": "week_num", "month": "month_num"}

MAX_CODE_LENGTH = 20


def conform_bar_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type day, week and month chart rows and give each a ``reject_reason``.

    Strings are trimmed.  When the trimmed close is exactly ``'0'`` (a halted
    day) the volume becomes 0; other spellings of zero do not trigger it.
    Numbers keep their sign.  ``reject_reason`` is the first of
    ``blank_code``, ``bad_date``, ``bad_number`` and ``code_too_long`` that
    applies, NULL for a clean row.  ``keep`` names raw feed columns passed
    through under a ``raw_`` prefix.
    """
    code = clean_text("stock_code")
    dt_text = clean_text("dt")
    close_text = clean_text("close_price")
    volume_text = F.when(close_text == "0", F.lit("0")).otherwise(clean_text("volume"))
    typed = feed.select(
        "seq",
        "fetched_at",
        "page_no",
        clean_text("period").alias("period"),
        clean_text("market_type").alias("market_type"),
        code.alias("stock_code"),
        dt_text.alias("dt_text"),
        parse_yyyymmdd(dt_text).alias("dt"),
        signed_int("open_price").alias("open_price"),
        signed_int("high_price").alias("high_price"),
        signed_int("low_price").alias("low_price"),
        signed_int(close_text).alias("close_price"),
        signed_int(volume_text).alias("volume"),
        signed_int("trading_value").alias("trading_value"),
        *[F.col(c).alias(f"raw_{c}") for c in keep],
    )
    bad_number = F.lit(False)
    for name in BAR_NUMBERS:
        bad_number = bad_number | F.col(name).isNull()
    reason = (
        F.when(F.col("stock_code").isNull() | (F.col("stock_code") == ""), "blank_code")
        .when(F.col("dt").isNull(), "bad_date")
        .when(bad_number, "bad_number")
        .when(F.length("stock_code") > MAX_CODE_LENGTH, "code_too_long")
    )
    return typed.withColumn("reject_reason", reason)


def load_rejects(conformed: DataFrame) -> Column:
    """Rows a bar load must quarantine (the load keeps over-long codes)."""
    return F.col("reject_reason").isNotNull() & (F.col("reject_reason") != "code_too_long")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "seq") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    ``max_by`` over a struct is a partial aggregate, so repeated keys are
    reduced before the shuffle instead of sorting whole partitions.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, "_row.*")


def attach_names(df: DataFrame, instruments: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Add the trimmed instrument name by code; NULL when the code is absent
    (and, with ``blank_as_null``, when the name is blank).

    The master grows with the market, so no broadcast hint is given: Spark
    broadcasts it when its measured size is under the broadcast threshold
    (statically or at run time with AQE) and sort-merges otherwise.
    """
    name = clean_text("stock_name")
    names = instruments.select(
        clean_text("stock_code").alias("_code"),
        (F.when(name != "", name) if blank_as_null else name).alias("stock_name"),
    ).dropDuplicates(["_code"])
    return df.join(names, df["stock_code"] == names["_code"], "left").drop("_code")


def number_newest_first(df: DataFrame, num_col: str, partition: list[str], time_col: str) -> DataFrame:
    """``num_col`` = 1 for the newest bar of each partition, counting up without gaps."""
    w = Window.partitionBy(*partition).orderBy(F.col(time_col).desc())
    return df.withColumn(num_col, F.row_number().over(w))


def clean_bars(feed: DataFrame, instruments: DataFrame, period: str, keep_seq: bool = False) -> DataFrame:
    """Typed bar table of one period (``day``, ``week`` or ``month``).

    Rejected rows are left out, the highest ``seq`` per ``(stock_code, dt)``
    wins, names are attached and bars are numbered newest first per
    ``(market_type, stock_code)``.
    """
    conformed = conform_bar_feed(feed.where(F.col("period") == period))
    kept = conformed.where(~load_rejects(conformed) | F.col("reject_reason").isNull())
    cols = ["stock_code", "dt", "seq", "market_type", *BAR_NUMBERS]
    winners = latest_per_key(kept.select(*cols), ["stock_code", "dt"])
    named = attach_names(winners, instruments)
    num_col = NUM_COLUMN[period]
    numbered = number_newest_first(named, num_col, ["market_type", "stock_code"], "dt")
    out = bar_columns(num_col) + (["seq"] if keep_seq else [])
    return numbered.select(*out)


def daily_bars(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """The typed daily bar table (see :func:`clean_bars`)."""
    return clean_bars(feed, instruments, "day")


def latest_bars(bars: DataFrame, n: int, num_col: str = "day_num") -> DataFrame:
    """Newest ``n`` bars per instrument; ``n = 0`` keeps every bar."""
    return bars if n == 0 else bars.where(F.col(num_col) <= n)


# ---------------------------------------------------------------- minute bars


def conform_minute_feed(feed: DataFrame) -> DataFrame:
    """Type 5- and 30-minute chart rows and give each a ``reject_reason``.

    In this order: a trimmed close of exactly ``'0'`` zeroes the volume, blank
    prices and volume become 0, and every number becomes its magnitude.
    ``conclusion_time`` is exchange-local ``yyyyMMddHHmmss`` (bar end).
    """
    close_text = clean_text("close_price")
    volume_text = F.when(close_text == "0", F.lit("0")).otherwise(clean_text("volume"))
    typed = feed.select(
        "seq",
        "fetched_at",
        "interval_min",
        clean_text("market_type").alias("market_type"),
        clean_text("stock_code").alias("stock_code"),
        clean_text("conclusion_time").alias("time_text"),
        local_stamp14("conclusion_time").alias("conclusion_time"),
        abs_number("open_price").alias("open_price"),
        abs_number("high_price").alias("high_price"),
        abs_number("low_price").alias("low_price"),
        abs_number(close_text).alias("close_price"),
        abs_number(volume_text).alias("volume"),
    )
    bad_number = F.lit(False)
    for name in MINUTE_NUMBERS:
        bad_number = bad_number | F.col(name).isNull()
    reason = (
        F.when(F.col("stock_code").isNull() | (F.col("stock_code") == ""), "blank_code")
        .when(F.col("conclusion_time").isNull(), "bad_time")
        .when(bad_number, "bad_number")
    )
    return typed.withColumn("reject_reason", reason)


def minute_bars(feed: DataFrame, instruments: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Typed minute bar table, numbered newest first per market, code and interval."""
    conformed = conform_minute_feed(feed).where(F.col("reject_reason").isNull())
    cols = ["stock_code", "interval_min", "conclusion_time", "seq", "market_type", *MINUTE_NUMBERS]
    winners = latest_per_key(conformed.select(*cols), ["stock_code", "interval_min", "conclusion_time"])
    named = attach_names(winners, instruments)
    numbered = number_newest_first(
        named, "min_num", ["market_type", "stock_code", "interval_min"], "conclusion_time"
    )
    return numbered.select(*MINUTE_COLUMNS, *(["seq"] if keep_seq else []))


# --------------------------------------------------------------------- rollups


def _ohlc(order: Column, with_value: bool) -> list[Column]:
    aggs = [
        F.min_by("open_price", order).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]
    if with_value:
        aggs.append(F.sum("trading_value").alias("trading_value"))
    return aggs


def week_start(dt) -> Column:
    """Monday of a date's Monday-to-Sunday week."""
    d = F.col(dt) if isinstance(dt, str) else dt
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def rollup_daily(daily: DataFrame, unit: str, start=None, end=None) -> DataFrame:
    """Roll daily bars into ``week`` (Monday to Sunday) or ``month`` bars.

    Each bar is labelled by its first trading day; open is the first day's
    open and close the last day's close.  ``start`` and ``end`` (dates,
    inclusive) bound the daily bars used; the filter reaches the scan.
    """
    if start is not None:
        daily = daily.where(F.col("dt") >= F.lit(start).cast("date"))
    if end is not None:
        daily = daily.where(F.col("dt") <= F.lit(end).cast("date"))
    bucket = week_start("dt") if unit == "week" else F.trunc("dt", "month")
    grouped = daily.groupBy("stock_code", bucket.alias("_bucket")).agg(
        F.min("dt").alias("dt"),
        *_ohlc(F.col("dt"), with_value=True),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )
    return grouped.select(
        "stock_code", "dt", "open_price", "high_price", "low_price", "close_price",
        "volume", "trading_value", "n_days",
    )


def minute_to_daily(five_min: DataFrame) -> DataFrame:
    """One daily bar per code and exchange-local date from stored minute bars."""
    day = F.date_from_unix_date(local_day_number("conclusion_time").cast("int"))
    return five_min.groupBy("stock_code", day.alias("dt")).agg(
        *_ohlc(F.col("conclusion_time"), with_value=False),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
    ).select("stock_code", "dt", "open_price", "high_price", "low_price", "close_price", "volume", "n_bars")


def bucket_end(ts_col: str, minutes: int, offset_hours: int = EXCHANGE_OFFSET_HOURS) -> Column:
    """Smallest multiple of ``minutes`` from local midnight at or after the instant."""
    step = minutes * 60 * _US_PER_SEC
    offset = offset_hours * 3600 * _US_PER_SEC
    local = F.unix_micros(F.col(ts_col)) + offset
    midnight = F.floor(local / _US_PER_DAY) * _US_PER_DAY
    since = local - midnight
    end = midnight + F.ceil(since / step) * step - offset
    return F.timestamp_micros(end.cast("bigint"))


def rollup_minutes(five_min: DataFrame, minutes: int = 30) -> DataFrame:
    """Roll minute bars into ``minutes`` bars labelled by their end time."""
    return five_min.groupBy("stock_code", bucket_end("conclusion_time", minutes).alias("bar_end")).agg(
        *_ohlc(F.col("conclusion_time"), with_value=False),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
    ).select("stock_code", "bar_end", "open_price", "high_price", "low_price", "close_price", "volume", "n_bars")


QUOTE_NUMBERS = ("open_price", "high_price", "low_price", "close_price", "volume")


def normalize_quotes(raw: DataFrame) -> DataFrame:
    """Daily quote rows with typed numbers; rows that can't be typed are left out.

    Blank prices and volumes become 0 and every number its magnitude.  There is no
    zero-close rule; change rate and traded value pass through as trimmed text.
    """
    typed = raw.select(
        "seq", clean_text("stock_code").alias("stock_code"), parse_yyyymmdd("dt").alias("dt"),
        *[abs_number(c).alias(c) for c in QUOTE_NUMBERS],
        clean_text("change_rate").alias("change_rate"), clean_text("trading_value").alias("trading_value"),
    )
    return typed.where(F.col("stock_code") != "").dropna(subset=["dt", *QUOTE_NUMBERS])
