"""Bar jobs: load chart feeds into routed bar tables and answer bar queries.

Every job takes ``(spark, data_dir)``, reads the landed tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that maintain tables also take
``out_dir`` (default: a fresh folder under ``spark.checkpoint.dir``) and
return the table read back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import audits
from barlake.operators import pages as P
from barlake.operators import bars as B
from barlake.operators import fundamentals as FU
from barlake.operators import series as S
from barlake.operators.universe import numbered_codes
from barlake.sources import declared
from barlake.sources.export import write_csv
from barlake.sources.store import (
    CATCH_ALL,
    balanced,
    MARKET_TABLES,
    market_suffix,
    new_run_dir,
    quarantine,
    read_if_exists,
    swap_partitions,
    target_table,
    upsert,
)
from barlake.functions import local_date
from barlake.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def _instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed daily bar table, computed from the landed feed."""
    return B.daily_bars(_feed(spark, data_dir), _instruments(spark, data_dir))


# ------------------------------------------------------------------ loads


def stored_rows(feed: DataFrame, instruments: DataFrame, period: str) -> DataFrame:
    """One period's accepted feed rows as the routed bar table stores them."""
    rows = cleaned_rows(feed, instruments, period)
    placed = rows.withColumn("target_table", target_table(period)).withColumn("year", F.year("dt"))
    return placed.select("stock_code", "dt", "seq", "market_type", "stock_name", *B.BAR_NUMBERS, "target_table", "year")


def load_period_bars(
    spark: SparkSession, feed: DataFrame, instruments: DataFrame, period: str, out_dir: str
) -> DataFrame:
    """Load one period's chart feed into the routed bar table under ``out_dir``.

    Rejected rows go to ``out_dir/rejects``.  The table lives in
    ``out_dir/stock_{period}``, partitioned by ``target_table`` (the market's
    table) and ``year``, so a load rewrites only the market-years it
    touches.  The newest-first number changes for every bar of an
    instrument whenever a new bar arrives, so it is not stored: it is
    computed over the whole table when the table is read back.
    """
    num_col = B.NUM_COLUMN[period]
    conformed = B.conform_bar_feed(feed.where(F.col("period") == period))
    quarantine(conformed.where(B.load_rejects(conformed)), f"{out_dir}/rejects")
    table = upsert(
        spark, f"{out_dir}/stock_{period}", stored_rows(feed, instruments, period),
        keys=["stock_code", "dt"], partition_cols=["target_table", "year"], set_by_key=("year",),
    )
    numbered = B.number_newest_first(table, num_col, ["market_type", "stock_code"], "dt")
    return numbered.select(*B.bar_columns(num_col))


def _period_load(period: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        out = out_dir or new_run_dir(spark, f"{period}_bar_load")
        return load_period_bars(spark, _feed(spark, data_dir), _instruments(spark, data_dir), period, out)

    job.__name__ = f"{period}_bar_load"
    job.__doc__ = (
        f"Clean the landed {period} chart pages into the routed {period} bar table, "
        "upserted on (stock_code, dt) with the latest arrival winning and "
        "numbered newest first; a repeated load changes nothing."
    )
    return job


daily_bar_load = _period_load("day")
weekly_bar_load = _period_load("week")
monthly_bar_load = _period_load("month")


def minute_bar_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean 5- and 30-minute chart pages into the routed minute bar tables.

    Upserted per interval on (stock_code, conclusion_time) into
    ``stock_{interval}min_{market}`` tables, partitioned further by the bar's
    local month so a load rewrites only the months it touches; ``min_num``
    is computed over the whole table on read.
    """
    out = out_dir or new_run_dir(spark, "minute_bar_load")
    feed = read_table(spark, data_dir, "minute_feed")
    conformed = B.conform_minute_feed(feed)
    quarantine(conformed.where(F.col("reject_reason").isNotNull()), f"{out}/rejects")
    kept = conformed.where(F.col("reject_reason").isNull())
    cols = ["stock_code", "interval_min", "conclusion_time", "seq", "market_type", *B.MINUTE_NUMBERS]
    table_name = F.concat(F.lit("stock_"), F.col("interval_min").cast("string"), F.lit("min_"),
                          market_suffix("market_type"))
    month = F.date_format(local_date("conclusion_time"), "yyyy-MM")
    batch = B.attach_names(kept.select(*cols), _instruments(spark, data_dir)).withColumn(
        "target_table", table_name
    ).withColumn("month", month)
    table = upsert(
        spark, f"{out}/stock_minute", batch,
        keys=["stock_code", "interval_min", "conclusion_time"],
        partition_cols=["interval_min", "target_table", "month"], set_by_key=("interval_min", "month"),
    )
    numbered = B.number_newest_first(
        table, "min_num", ["market_type", "stock_code", "interval_min"], "conclusion_time"
    )
    return numbered.select(*B.MINUTE_COLUMNS)


def chart_page_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Load nested chart pages of every kind into one declared bar table, partitioned by kind, market and year.

    Broken pages and rows that can't be typed go to ``out_dir/rejected_pages`` and
    ``out_dir/rejected_rows``; all others load.  Upserted on (kind, stock_code, bar_time), the newest page
    winning, so the same pages loaded again change nothing.  ``table`` names the table in the catalog.
    """
    out = out_dir or new_run_dir(spark, "chart_page_load")
    pages = P.chart_pages(read_table(spark, data_dir, "raw_messages"), declared.MAX_CODE, declared.MAX_MARKET)
    quarantine(pages.where(F.col("reject_reason").isNotNull()), f"{out}/rejected_pages", key="msg_id")
    typed = f"{new_run_dir(spark, 'chart_page_rows')}/typed"
    bars = P.page_bars(pages)
    bars.write.parquet(typed)
    bars = spark.read.schema(bars.schema).parquet(typed)
    quarantine(bars.where(F.col("reject_reason").isNotNull()), f"{out}/rejected_rows", key="arrival")
    market_table = F.concat(F.lit("stock_"), F.col("kind"), F.lit("_"), market_suffix("market_type"))
    placed = bars.where(F.col("reject_reason").isNull()).drop("reject_reason").withColumns(
        {"target_table": market_table, "year": F.substring("bar_time", 1, 4).cast("int")}
    )
    stored = upsert(
        spark, f"{out}/chart_bars", placed, keys=["kind", "stock_code", "bar_time"], partition_cols=["target_table", "year"],
        set_by_key=("year",), order_col="arrival", table=declared.declare_bars(spark, f"{out}/chart_bars", table),
    )
    return stored.select("kind", "stock_code", "bar_time", "market_type", *B.BAR_NUMBERS)


def minute_bars(spark: SparkSession, data_dir: str, interval: int | None = None) -> DataFrame:
    """The typed minute bar table (one interval, or both)."""
    bars = B.minute_bars(read_table(spark, data_dir, "minute_feed"), _instruments(spark, data_dir))
    return bars if interval is None else bars.where(F.col("interval_min") == interval)


# --------------------------------------------------------------- queries


def latest_daily_bars(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The newest ``n`` daily bars of every instrument (0 = all)."""
    return B.latest_bars(daily(spark, data_dir), n, "day_num")


def latest_minute_bars(spark: SparkSession, data_dir: str, n: int = 78) -> DataFrame:
    """The newest ``n`` five-minute bars of every instrument (78 = one session)."""
    return B.latest_bars(minute_bars(spark, data_dir, 5), n, "min_num")


def volume_spikes(spark: SparkSession, data_dir: str, threshold: int = 10_000_000) -> DataFrame:
    """Daily bars with volume strictly above ``threshold``."""
    return daily(spark, data_dir).where(F.col("volume") > threshold)


def price_history_as_of(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2024, 6, 28)) -> DataFrame:
    """Every instrument's daily OHLCV history up to and including ``as_of``."""
    return S.price_history(daily(spark, data_dir), as_of)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with previous close/volume, net change, direction and ratios."""
    return S.price_changes(daily(spark, data_dir))


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with 250-bar and year-to-date highs and lows."""
    return S.price_extremes(daily(spark, data_dir))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's newest daily bar with its change rate."""
    return S.latest_quote(daily(spark, data_dir))


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices adjusted by the factors of all later corporate actions."""
    return S.adjust_prices(daily(spark, data_dir), read_table(spark, data_dir, "corp_actions"))


def theme_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per theme and day: rising/falling members, breadth and changes."""
    return S.theme_breadth(read_table(spark, data_dir, "theme_members"), S.price_changes(daily(spark, data_dir)))


def weekly_bars_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up into Monday-to-Sunday weeks."""
    return B.rollup_daily(daily(spark, data_dir), "week")


def monthly_bars_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up into calendar months."""
    return B.rollup_daily(daily(spark, data_dir), "month")


def minute_to_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored 5-minute bars rolled up into one bar per code and local date."""
    return B.minute_to_daily(minute_bars(spark, data_dir, 5))


def thirty_from_five_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored 5-minute bars rolled up into 30-minute bars labelled by end time."""
    return B.rollup_minutes(minute_bars(spark, data_dir, 5), 30)


def bar_rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered weekly bars against weekly bars rolled up from daily bars."""
    feed, inst = _feed(spark, data_dir), _instruments(spark, data_dir)
    delivered = B.clean_bars(feed, inst, "week")
    rolled = B.rollup_daily(B.daily_bars(feed, inst), "week")
    return audits.reconcile_bars(delivered, rolled)


def route_by_market(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each daily bar into its market table's partition (by year); return the routing."""
    out = out_dir or new_run_dir(spark, "route_by_market")
    routed = daily(spark, data_dir).withColumn("target_table", target_table("day")).withColumn("year", F.year("dt"))
    balanced(routed, ["target_table", "year"]).write.mode("overwrite").partitionBy("target_table", "year").parquet(
        f"{out}/stock_day"
    )
    back = spark.read.parquet(f"{out}/stock_day")
    return back.select("stock_code", "dt", "market_type", "target_table")


def market_backfill(
    spark: SparkSession,
    data_dir: str,
    market: str = "0",
    cutoff: _dt.date = _dt.date(2024, 6, 28),
    out_dir: str | None = None,
) -> DataFrame:
    """Copy one market's daily bars up to ``cutoff`` into the daily bar table.

    ``out_dir`` holds the table of :func:`daily_bar_load`.  The market's rows up
    to the cutoff are replaced by the copy; its later rows and all other
    markets stay.  Returns the copied rows read back, numbered newest first
    among themselves.
    """
    out = out_dir or new_run_dir(spark, "market_backfill")
    path, parts = f"{out}/stock_day", ["target_table", "year"]
    before = F.col("dt") <= F.lit(cutoff).cast("date")
    rows = B.latest_per_key(stored_rows(_feed(spark, data_dir), _instruments(spark, data_dir), "day"), ["stock_code", "dt"])
    copy = rows.where((F.col("market_type") == market) & before)
    existing = read_if_exists(spark, path)
    if existing is None:
        balanced(copy, parts).write.mode("overwrite").partitionBy(*parts).parquet(path)
    else:
        replaced = (F.col("target_table") == f"stock_day_{MARKET_TABLES.get(market, CATCH_ALL)}") & (F.col("year") <= cutoff.year)
        old = existing.where(replaced)
        kept = old.where(~((F.col("market_type") == market) & before)).select(*copy.columns)
        touched = old.select(*parts).unionByName(copy.select(*parts)).distinct().checkpoint()
        swap_partitions(spark, path, kept.unionByName(copy), touched, parts, new_run_dir(spark, "market_backfill_staging"))
    back = spark.read.parquet(path).where((F.col("market_type") == market) & before)
    return B.number_newest_first(back, "day_num", ["stock_code"], "dt").select(*B.bar_columns("day_num"))


def merge_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace target rows on (stock_code, dt); all other rows stay.

    Within the batch the highest ``seq`` per key wins.
    """
    winners = B.latest_per_key(batch, ["stock_code", "dt"])
    cols = ["stock_code", "stock_name", "market_type", "dt", *B.BAR_NUMBERS]
    kept = target.join(winners.select("stock_code", "dt"), ["stock_code", "dt"], "left_anti")
    return kept.select(*cols).unionByName(winners.select(*cols))


def merge_bars(target: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`merge_rows`, numbered newest first; merging the same batch again changes nothing."""
    merged = merge_rows(target, batch)
    return B.number_newest_first(merged, "day_num", ["market_type", "stock_code"], "dt").select(
        *B.bar_columns("day_num")
    )


def cleaned_rows(feed: DataFrame, instruments: DataFrame, period: str = "day") -> DataFrame:
    """One period's rows under the load's rules, without deduplication."""
    conformed = B.conform_bar_feed(feed.where(F.col("period") == period))
    kept = conformed.where(~B.load_rejects(conformed) | F.col("reject_reason").isNull())
    return B.attach_names(kept.select("stock_code", "dt", "seq", "market_type", *B.BAR_NUMBERS), instruments)


def upsert_bars_merge(
    spark: SparkSession, target: DataFrame, batch: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Merge a batch into a stored daily bar table, rewriting only touched partitions.

    The table is partitioned by market table and year, like that of the loads.
    Numbers are computed on read.
    """
    path, parts = f"{out_dir or new_run_dir(spark, 'upsert_bars_merge')}/stock_day", ["target_table", "year"]

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("target_table", target_table("day")).withColumn("year", F.year("dt"))

    balanced(placed(target.drop("day_num")), parts).write.mode("overwrite").partitionBy(*parts).parquet(path)
    table = upsert(
        spark, path, placed(batch), keys=["stock_code", "dt"], partition_cols=parts, set_by_key=("year",),
        merge=lambda old, new: placed(merge_rows(old, new)),
    )
    return B.number_newest_first(table, "day_num", ["market_type", "stock_code"], "dt").select(
        *B.bar_columns("day_num")
    )


def watchlist_bars(spark: SparkSession, data_dir: str, codes: DataFrame | list[str]) -> DataFrame:
    """Daily bars restricted to a watchlist; an empty watchlist keeps everything."""
    from barlake.operators.joins import apply_watchlist

    return apply_watchlist(daily(spark, data_dir), codes).select("stock_code", "dt", "close_price", "volume")


def bar_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar feed rows that cannot be conformed, each with its reason."""
    return audits.bar_feed_rejects(_feed(spark, data_dir))


def bar_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys of the bar feed that occur more than once."""
    return audits.bar_key_violations(_feed(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per instrument and instruments per market of the daily load."""
    return audits.load_summary(daily(spark, data_dir))


def daily_bars_to_database(spark: SparkSession, data_dir: str, url: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the daily bar table into per-market database tables and read it back.

    The cleaned bars are staged once as Parquet, so each per-market insert
    reads the staged copy instead of recomputing the cleaning.  Inserts are
    batched; the read-back splits each table by ``day_num`` into parallel
    range reads.  Without ``url`` an embedded in-process database is used.
    """
    from barlake.sources import jdbc

    out = out_dir or new_run_dir(spark, "daily_bars_to_database")
    db = url or jdbc.embedded_url()
    routed = daily(spark, data_dir).withColumn("target_table", target_table("day"))
    routed.write.mode("overwrite").partitionBy("target_table").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    tables = [f"stock_day_{m}" for m in (*MARKET_TABLES.values(), CATCH_ALL)]
    jdbc.write_routed(staged, db, "target_table", tables)
    back = None
    driver = jdbc.DERBY_DRIVER if db.startswith("jdbc:derby:") else None
    for t in tables:
        part = jdbc.read_table(spark, db, t, partition_column="day_num", driver=driver)
        back = part if back is None else back.unionByName(part)
    return back.select(*B.bar_columns("day_num"))


# ------------------------------------------------------- quotes and audits

QUOTE_COLUMNS = ("stock_code", "dt", *B.QUOTE_NUMBERS, "change_rate", "trading_value")


def daily_quote_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the landed quote pages into the daily quote table; a repeated load changes nothing."""
    out = out_dir or new_run_dir(spark, "daily_quote_load")
    batch = B.normalize_quotes(read_table(spark, data_dir, "quote_feed")).withColumn("year", F.year("dt"))
    table = upsert(spark, f"{out}/quote_day", batch, keys=["stock_code", "dt"], partition_cols=["year"], set_by_key=("year",))
    return table.select(*QUOTE_COLUMNS)


def latest_quote_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every instrument's newest quote, with its list number and name, as a CSV report."""
    out = out_dir or new_run_dir(spark, "latest_quote_report")
    quotes = B.normalize_quotes(read_table(spark, data_dir, "quote_feed"))
    newest = quotes.groupBy("stock_code").agg(F.max_by(F.struct(*quotes.columns[2:]), F.struct("dt", "seq")).alias("q"))
    numbers = numbered_codes(read_table(spark, data_dir, "market_lists")).groupBy("stock_code").agg(F.min("ordinal").alias("stock_number"))
    named = B.attach_names(newest.select("stock_code", "q.*"), _instruments(spark, data_dir)).join(numbers, "stock_code", "left")
    report = named.select(
        "stock_number", "stock_code", "stock_name", "dt", *B.QUOTE_NUMBERS, F.nullif("change_rate", F.lit("")).alias("change_rate")
    )
    return write_csv(report, f"{out}/latest_quotes", report.schema)


def fx_sensitivity(spark: SparkSession, data_dir: str, series: str = "FX00_000") -> DataFrame:
    """Correlation and beta of each instrument's daily returns with an exchange rate."""
    quotes = read_table(spark, data_dir, "series_quotes").where(F.col("series") == series)
    return S.rate_sensitivity(daily(spark, data_dir), quotes)


def bar_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments of the collection universe whose daily bars are missing, have gaps or lag behind."""
    return audits.bar_coverage(numbered_codes(read_table(spark, data_dir, "market_lists")), daily(spark, data_dir))


def valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-earnings and price-to-book ratio of each daily close with the fundamentals known at that date."""
    return S.valuation(daily(spark, data_dir), FU.history(read_table(spark, data_dir, "fundamentals_feed"), ("bookvalue_per_share",)))
