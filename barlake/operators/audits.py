"""Data-quality checks over bar feeds and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import clean_text
from barlake.operators.bars import BAR_NUMBERS, conform_bar_feed


def bar_feed_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be conformed to the typed bar schema, with the reason.

    The raw code, period and date travel with the conformed row, so the
    feed is read once.
    """
    conformed = conform_bar_feed(feed, keep=("stock_code", "period", "dt"))
    return conformed.where(F.col("reject_reason").isNotNull()).select(
        "seq", F.col("raw_stock_code").alias("stock_code"), F.col("raw_period").alias("period"),
        F.col("raw_dt").alias("dt"), F.col("reject_reason").alias("reason"),
    )


def bar_key_violations(feed: DataFrame) -> DataFrame:
    """Natural keys (code, period, dt) landed more than once, with version counts.

    One grouped aggregation; the number of distinct value tuples is an
    exact distinct count on a packed struct, planned as a two-level
    aggregation by Spark.
    """
    values = F.struct(*[clean_text(c).alias(c) for c in BAR_NUMBERS])
    keyed = feed.select(
        clean_text("stock_code").alias("stock_code"),
        "period",
        clean_text("dt").alias("dt"),
        "seq",
        values.alias("_v"),
    )
    return (
        keyed.groupBy("stock_code", "period", "dt")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_v").alias("n_versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("n_rows") > 1)
    )


def load_summary(bars: DataFrame) -> DataFrame:
    """Rows per instrument, and instruments and rows per market, of a bar load."""
    per_code = bars.groupBy("market_type", "stock_code").agg(F.count(F.lit(1)).alias("n_rows"))
    instrument = per_code.select(
        F.lit("instrument").alias("level"), "market_type", "stock_code",
        F.lit(1).cast("bigint").alias("n_instruments"), "n_rows",
    )
    market = per_code.groupBy("market_type").agg(
        F.count(F.lit(1)).alias("n_instruments"), F.sum("n_rows").alias("n_rows")
    ).select(
        F.lit("market").alias("level"), "market_type", F.lit(None).cast("string").alias("stock_code"),
        "n_instruments", "n_rows",
    )
    return instrument.unionByName(market)


def reconcile_bars(feed_bars: DataFrame, rolled: DataFrame) -> DataFrame:
    """Full outer match of delivered and rolled-up bars on (stock_code, dt)."""
    cols = ["open_price", "high_price", "low_price", "close_price", "volume"]
    f = feed_bars.select("stock_code", "dt", *[F.col(c).alias(f"f_{c}") for c in cols], F.lit(True).alias("_f"))
    r = rolled.select("stock_code", "dt", *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"f_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (
        F.when(F.col("_r").isNull(), "feed_only")
        .when(F.col("_f").isNull(), "rollup_only")
        .when(same, "match")
        .otherwise("mismatch")
    )
    return f.join(r, ["stock_code", "dt"], "full").select(
        "stock_code", "dt",
        F.col("f_close_price").alias("feed_close"), F.col("r_close_price").alias("rollup_close"),
        F.col("f_volume").alias("feed_volume"), F.col("r_volume").alias("rollup_volume"),
        status.alias("status"),
    )


def bar_coverage(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Missing bars, gaps and lag of every (market_type, stock_code) of the universe.

    A market's trading days are the dates of all its bars.  Numbering them turns
    gaps into arithmetic on an instrument's first and last date.
    """
    key = ["market_type", "stock_code"]
    days = bars.select("market_type", "dt").distinct().withColumn(
        "_no", F.row_number().over(Window.partitionBy("market_type").orderBy("dt"))
    )
    own = bars.groupBy(*key).agg(F.count(F.lit(1)).alias("n_bars"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    for end in ("first", "last"):
        own = own.join(days.select("market_type", F.col("dt").alias(f"{end}_dt"), F.col("_no").alias(f"_{end}")), ["market_type", f"{end}_dt"])
    total = days.groupBy("market_type").agg(F.max("_no").alias("_days"))
    found = universe.select(*key).distinct().join(total, "market_type", "left").join(own, key, "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    missing, behind = zero(F.col("_last") - F.col("_first") + 1 - F.col("n_bars")), zero(F.col("_days") - zero(F.col("_last")))
    status = (
        F.when(F.col("n_bars").isNull(), "no_bars").when(behind > 0, "behind").when(missing > 0, "gaps").otherwise("complete")
    )
    return found.select(
        *key, zero(F.col("n_bars")).alias("n_bars"), "first_dt", "last_dt", missing.alias("n_missing"), behind.alias("n_behind"),
        status.alias("status"),
    )
