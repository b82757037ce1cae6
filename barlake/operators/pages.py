"""Nested chart response pages: one page names an instrument in its head and lists its bars.

Pages are taken apart into rows like those of the flat chart feeds and follow the same rules,
with one addition: a number that a row leaves out becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import clean_text
from barlake.operators import bars as B

DAY_KINDS = ("day", "week", "month")
MINUTE_KINDS = ("5min", "30min")
# A number left out.  It reads as 0 but, unlike a close of "0", does not mark a halted day.
LEFT_OUT = "00"


def chart_pages(messages: DataFrame, max_code: int, max_market: int) -> DataFrame:
    """Chart pages with the code of their head and, for broken ones, a ``reject_reason``."""
    pages = messages.where(clean_text("source") == "chart").select(
        "msg_id", "recv_ts", clean_text("kind").alias("kind"), clean_text("market_type").alias("market_type"),
        clean_text("head.stock_code").alias("stock_code"), "rows",
    )
    known = F.col("kind").isin(*DAY_KINDS, *MINUTE_KINDS)
    reason = (
        F.when(~F.coalesce(known, F.lit(False)), "unknown_kind")
        .when(F.coalesce("stock_code", F.lit("")) == "", "blank_code")
        .when(F.length("stock_code") > max_code, "code_too_long")
        .when(F.length("market_type") > max_market, "market_too_long")
        .when(F.coalesce(F.size("rows"), F.lit(0)) <= 0, "no_rows")
    )
    return pages.withColumn("reject_reason", reason)


def _number(name: str) -> Column:
    return F.when(F.col("bar").isNotNull(), F.coalesce(f"bar.{name}", F.lit(LEFT_OUT))).alias(name)


def page_bars(pages: DataFrame) -> DataFrame:
    """The typed bars of whole pages; rows that can't be typed have a ``reject_reason``."""
    rows = pages.where(F.col("reject_reason").isNull()).select(
        "msg_id", "recv_ts", "kind", "market_type", "stock_code", F.posexplode("rows").alias("row", "bar")
    )
    head = [F.struct("msg_id", "row").alias("seq"), F.col("recv_ts").alias("fetched_at"), "market_type", "stock_code"]
    time, numbers = F.col("bar.time"), [_number(c) for c in B.BAR_NUMBERS]
    days = rows.where(F.col("kind").isin(*DAY_KINDS)).select(
        *head, F.col("row").alias("page_no"), F.col("kind").alias("period"), time.alias("dt"), *numbers
    )
    minutes = rows.where(F.col("kind").isin(*MINUTE_KINDS)).select(
        *head, F.col("kind").alias("interval_min"), time.alias("conclusion_time"), *numbers
    )
    return _stored(B.conform_bar_feed(days), "period", "dt_text", F.col("trading_value")).unionByName(
        _stored(B.conform_minute_feed(minutes), "interval_min", "time_text", F.lit(None).cast("bigint"))
    )


def _stored(conformed: DataFrame, kind: str, time: str, value: Column) -> DataFrame:
    return conformed.select(
        F.col(kind).alias("kind"), "stock_code", F.col(time).alias("bar_time"), F.col("seq").alias("arrival"), "market_type",
        *B.MINUTE_NUMBERS, value.alias("trading_value"), "reject_reason",
    )
