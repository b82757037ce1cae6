"""Fundamentals snapshots: typing the broker's 45 fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import clean_text, keep_sign_number, signed_int, unsigned_number
from barlake.operators.bars import latest_per_key

TEXT_FIELDS = ("high_price_date_250", "low_price_date_250", "face_value_unit")
INT_FIELDS = (
    "settlement_month", "capital", "listed_stock", "market_capitalization",
    "market_capitalization_weight", "substitute_price", "earnings_per_share",
    "bookvalue_per_share", "turnover", "business_profit", "net_profit", "high_price_250",
    "low_price_250", "open_price", "high_price", "low_price", "upper_limit_price",
    "lower_limit_price", "estimated_settlement_price", "estimated_settlement_amount",
    "close_price", "contrast_symbol", "net_change", "volume", "outstanding_stock",
)
DOUBLE_FIELDS = (
    "face_value", "credit_ratio", "record_high", "record_low", "foreigner_burnout_rate",
    "price_earnings_ratio", "return_on_equity", "price_on_book_value_ratio", "enterprise_value",
    "high_price_ratio_250", "low_price_ratio_250", "fluctuation_rate", "trade_contrast",
    "distribution_ratio",
)
SNAPSHOT_COLUMNS = [
    "stock_code", "stock_name", *INT_FIELDS, *DOUBLE_FIELDS, "standard_price",
    *TEXT_FIELDS, "market_type", "dt",
]


def conform_fundamentals(feed: DataFrame, keep_sign: bool = False) -> DataFrame:
    """Type every field and add ``reject_reason``.

    Numbers follow the broker client's rule: blank is 0 and leading signs
    are stripped, so losses lose their sign, unless ``keep_sign`` is set.
    ``standard_price`` always keeps its sign and must not be blank.
    """
    parse = keep_sign_number if keep_sign else unsigned_number
    cols = [
        "seq", "run_date",
        clean_text("stock_code").alias("stock_code"),
        clean_text("stock_name").alias("stock_name"),
        clean_text("market_type").alias("market_type"),
    ]
    cols += [parse(c, "bigint").alias(c) for c in INT_FIELDS]
    cols += [parse(c, "double").alias(c) for c in DOUBLE_FIELDS]
    cols += [signed_int("standard_price").alias("standard_price")]
    cols += [clean_text(c).alias(c) for c in TEXT_FIELDS]
    typed = feed.select(*cols)
    bad = F.lit(False)
    for c in INT_FIELDS + DOUBLE_FIELDS:
        bad = bad | F.col(c).isNull()
    reason = (
        F.when(F.col("stock_code").isNull() | (F.col("stock_code") == ""), "blank_code")
        .when(F.col("standard_price").isNull(), "bad_standard_price")
        .when(bad, "bad_number")
    )
    return typed.withColumn("reject_reason", reason)


def snapshot(conformed: DataFrame) -> DataFrame:
    """Current snapshot: one row per code, the highest ``seq`` winning over dates."""
    kept = conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    latest = latest_per_key(kept, ["stock_code"])
    return latest.withColumn("dt", F.col("run_date")).select(*SNAPSHOT_COLUMNS)


HISTORY_COLUMNS = [
    "stock_code", "run_date", "market_type", "close_price", "market_capitalization",
    "listed_stock", "earnings_per_share", "business_profit", "net_profit", "net_change",
    "price_earnings_ratio", "return_on_equity",
]


def history(feed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One signed row per code and run date, the highest ``seq`` winning, with the fields ``more`` behind the usual ones."""
    kept = conform_fundamentals(feed, keep_sign=True).where(F.col("reject_reason").isNull())
    return latest_per_key(kept.select("seq", *HISTORY_COLUMNS, *more), ["stock_code", "run_date"]).select(
        *HISTORY_COLUMNS, *more
    )
