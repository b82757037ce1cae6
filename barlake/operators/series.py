"""Per-instrument time-series operators over typed daily bars.

Windows here are partitioned by instrument and ordered by date.  They run
on deduplicated bars (one row per trading day), so a partition's size is
bounded by the calendar, not by feed volume.  As-of lookups and
corporate-action adjustment avoid range joins: both sides are unioned
into one date-ordered stream per instrument and a running window picks
the value, which is a single sort instead of a theta join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume", "trading_value")


def _ratio(num: Column, base: Column) -> Column:
    """100 * num / base as double; NULL on a NULL input or a zero base."""
    return F.when(base != 0, F.lit(100.0) * num.cast("double") / base.cast("double"))


def price_changes(bars: DataFrame) -> DataFrame:
    """Previous close and volume, net change, direction, change and volume ratios."""
    w = Window.partitionBy("stock_code").orderBy("dt")
    prev_close = F.lag("close_price").over(w)
    prev_volume = F.lag("volume").over(w)
    out = bars.select(
        "stock_code", "dt", "close_price", prev_close.alias("prev_close"),
        "volume", prev_volume.alias("prev_volume"),
    )
    net = F.col("close_price") - F.col("prev_close")
    return out.select(
        "stock_code", "dt", "close_price", "prev_close",
        net.alias("net_change"),
        F.signum(net).cast("int").alias("direction"),
        _ratio(net, F.col("prev_close")).alias("change_rate"),
        "volume",
        _ratio(F.col("volume"), F.col("prev_volume")).alias("volume_ratio"),
    )


def price_extremes(bars: DataFrame, n: int = 250) -> DataFrame:
    """Rolling ``n``-bar high/low with dates (latest on ties) and year-to-date extremes.

    An instrument's bars are cut into blocks of ``n``.  Any ``n`` bars are the end of one block
    and the start of the next, so their extreme is the greater of two running ones, whatever ``n`` is.
    """
    by_date = Window.partitionBy("stock_code").orderBy("dt")
    block = Window.partitionBy("stock_code", "_block")
    so_far, from_here = (w.rowsBetween(Window.unboundedPreceding, 0) for w in (block.orderBy("dt"), block.orderBy(F.desc("dt"))))
    ytd = Window.partitionBy("stock_code", F.year("dt")).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    # The greatest (-low, dt) is the lowest low, and among equal lows the latest date.
    marks = {"high": F.struct("high_price", "dt"), "low": F.struct((-F.col("low_price")).alias("neg_low"), "dt")}
    out = bars.withColumn("_block", F.floor((F.row_number().over(by_date) - 1) / n))
    out = out.withColumns({f"_{m}_end": F.max(marks[m]).over(from_here) for m in marks})
    out = out.withColumns({f"_{m}": F.max(marks[m]).over(so_far) for m in marks})
    high, low = (F.greatest(f"_{m}", F.lag(f"_{m}_end", n - 1).over(by_date)) for m in marks)
    out = out.withColumns({"_high": high, "_low": low}).select(
        "stock_code", "dt", "close_price",
        F.col("_high.high_price").alias("high_250"), F.col("_high.dt").alias("high_250_date"),
        (-F.col("_low.neg_low")).alias("low_250"), F.col("_low.dt").alias("low_250_date"),
        F.max("high_price").over(ytd).alias("ytd_high"),
        F.min("low_price").over(ytd).alias("ytd_low"),
    )
    close = F.col("close_price")
    return out.select(
        "stock_code", "dt", "high_250", "high_250_date", "low_250", "low_250_date",
        _ratio(close - F.col("high_250"), F.col("high_250")).alias("high_ratio_250"),
        _ratio(close - F.col("low_250"), F.col("low_250")).alias("low_ratio_250"),
        "ytd_high", "ytd_low",
    )


def latest_quote(bars: DataFrame) -> DataFrame:
    """Each instrument's newest bar with its change rate (ten-column layout).

    The change rate (as :func:`price_changes` defines it) is computed in the
    same per-instrument window, and the newest bar is picked with a
    partial ``max_by``, so the bars are computed and shuffled once.
    """
    w = Window.partitionBy("stock_code").orderBy("dt")
    prev_close = F.lag("close_price").over(w)
    rated = bars.withColumn("change_rate", _ratio(F.col("close_price") - prev_close, prev_close))
    fields = ["stock_name", "open_price", "high_price", "low_price", "close_price",
              "change_rate", "volume", "trading_value"]
    newest = rated.groupBy("stock_code").agg(
        F.max_by(F.struct("dt", *fields), F.col("dt")).alias("_b")
    )
    return newest.select(
        "stock_code", "_b.stock_name", "_b.dt", "_b.open_price", "_b.high_price", "_b.low_price",
        "_b.close_price", "_b.change_rate", "_b.volume", "_b.trading_value",
    )


def price_history(bars: DataFrame, as_of) -> DataFrame:
    """Every bar on or before ``as_of`` (a date); prunes partitions when stored by date."""
    return bars.where(F.col("dt") <= F.lit(as_of).cast("date")).select(
        "stock_code", "dt", "open_price", "high_price", "low_price", "close_price", "volume"
    )


def price_as_of(requests: DataFrame, bars: DataFrame, field: str = "close_price") -> DataFrame:
    """For each (stock_code, base_date) request, ``field`` of the latest bar on or before it.

    Requests and bars are unioned per instrument and ordered by date with
    bars first on equal dates; ``last(..., ignorenulls)`` over the running
    frame then carries the latest bar forward onto each request.  Repeated
    requests are answered once, so an instrument's window is bounded by the
    calendar.
    """
    if field not in PRICE_FIELDS:
        raise ValueError(f"unknown price field: {field!r}")
    keys = ["stock_code", "base_date"]
    asked = requests.select("stock_code", F.col("base_date").cast("date").alias("base_date"))
    req = asked.distinct().select(
        "stock_code", F.col("base_date").cast("date").alias("_d"), F.lit(1).alias("_kind"),
        F.col("base_date").cast("date").alias("base_date"),
        F.lit(None).cast("date").alias("_bar_dt"), F.lit(None).cast("bigint").alias("_value"),
    )
    bar = bars.select(
        "stock_code", F.col("dt").alias("_d"), F.lit(0).alias("_kind"),
        F.lit(None).cast("date").alias("base_date"),
        F.col("dt").alias("_bar_dt"), F.col(field).cast("bigint").alias("_value"),
    )
    w = (
        Window.partitionBy("stock_code")
        .orderBy("_d", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    both = req.unionByName(bar).withColumn(
        "_b", F.when(F.col("_kind") == 0, F.struct("_bar_dt", "_value"))
    )
    carried = F.last("_b", ignorenulls=True).over(w)
    answers = both.withColumn("_c", carried).where(F.col("_kind") == 1).select(
        *keys, F.col("_c._bar_dt").alias("bar_dt"), F.col("_c._value").alias("value"),
    )
    return asked.join(answers, keys, "left")


def action_factors(actions: DataFrame) -> DataFrame:
    """Per action date, the product of the instrument's factors from that date on.

    An action counts once per distinct (stock_code, ex_date, factor).  The product keeps 16
    decimals and is rounded to 8; where a factor or the product is 1,000,000 or more, it is a
    double's.
    """
    distinct = actions.select("stock_code", "ex_date", "factor").distinct()
    later = Window.partitionBy("stock_code").orderBy(F.desc("ex_date")).rangeBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list("factor").over(later)
    exact = F.aggregate(
        factors, F.lit(1).cast("decimal(23,16)"), lambda acc, x: (acc * x.try_cast("decimal(14,8)")).try_cast("decimal(23,16)")
    )
    rough = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x.cast("double")).try_cast("decimal(38,8)")
    product = F.coalesce(exact.cast("decimal(38,8)"), rough)
    return distinct.select("stock_code", "ex_date", product.alias("factor")).distinct()


def adjustment_factors(bars: DataFrame, actions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per bar, the product of the instrument's action factors with ex_date after dt.

    The few actions are multiplied first; their products are then carried back in time onto the
    bars.  On an equal date the bar comes first, so an action never adjusts its own
    ex-date.  ``carry`` names bar columns passed through, so callers need no join back.
    """
    a = action_factors(actions).select("stock_code", F.col("ex_date").alias("dt"), F.lit(1).alias("_kind"), "factor")
    b = bars.select("stock_code", "dt", F.lit(0).alias("_kind"), *carry)
    later = Window.partitionBy("stock_code").orderBy(F.desc("dt"), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    factor = F.coalesce(F.last("factor", ignorenulls=True).over(later), F.lit(1).cast("decimal(38,8)"))
    both = b.unionByName(a, allowMissingColumns=True).withColumn("factor", factor)
    return both.where(F.col("_kind") == 0).select("stock_code", "dt", "factor", *carry)


def adjust_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Corporate-action-adjusted prices (times f) and volume (divided by f).

    With a factor of 0 prices become 0 and the volume null.  A result too large for its type is null.
    """
    prices = ("open_price", "high_price", "low_price", "close_price")
    f = adjustment_factors(bars, actions, carry=(*prices, "volume"))

    def times_f(c: str) -> Column:
        exact = F.try_multiply(F.col(c).try_cast("decimal(15,0)"), F.col("factor").try_cast("decimal(20,8)"))
        return F.round(exact, 0).try_cast("bigint").alias(c)

    vol = F.round(F.try_divide(F.col("volume").cast("decimal(20,0)"), F.col("factor")).try_cast("decimal(38,8)"), 0)
    return f.select(
        "stock_code", "dt", "factor", *[times_f(c) for c in prices], vol.try_cast("bigint").alias("volume"),
    )


def theme_breadth(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Per theme and day: members counted, rising, falling, breadth and changes.

    Members repeated for the same (tmid, stock_code) count once.  Members
    without a bar or change rate that day are not counted.  The previous
    row is the same theme's row with the next smaller date.
    """
    m = members.dropDuplicates(["tmid", "stock_code"]).select("tmid", "tmcode", "tmname", "stock_code")
    c = changes.where(F.col("change_rate").isNotNull()).select("stock_code", "dt", "change_rate", "volume")
    per_day = m.select("tmid", "stock_code").join(c, "stock_code").groupBy("tmid", "dt").agg(
        F.count(F.lit(1)).cast("int").alias("totcnt"),
        F.count_if(F.col("change_rate") > 0).cast("int").alias("upcnt"),
        F.count_if(F.col("change_rate") < 0).cast("int").alias("dncnt"),
        F.avg("change_rate").alias("avgdiff"),
        F.sum("volume").alias("_vol"),
    )
    names = m.groupBy("tmid").agg(F.min("tmcode").alias("_tmcode"), F.min("tmname").alias("_tmname"))
    w = Window.partitionBy("tmid").orderBy("dt")
    prev_vol = F.lag("_vol").over(w)
    prev_avg = F.lag("avgdiff").over(w)
    out = per_day.join(names, "tmid").select(
        "tmid", F.col("_tmcode").alias("tmcode"), F.col("_tmname").alias("tmname"), "dt",
        "totcnt", "upcnt", "dncnt",
        (F.lit(100.0) * F.col("upcnt") / F.col("totcnt")).alias("uprate"),
        _ratio(F.col("_vol") - prev_vol, prev_vol).alias("diff_vol"),
        "avgdiff",
        (F.col("avgdiff") - prev_avg).alias("chgdiff"),
    )
    return out


def stack_series(*frames: DataFrame) -> DataFrame:
    """Row-wise stack of (series, dt, close) frames; repeated dates stay.

    This is a union by column name, not a join on dates: a date missing in
    one series is simply absent there.
    """
    out = None
    for f in frames:
        part = f.select("series", "dt", "close")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def rate_sensitivity(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Correlation and beta of each instrument's daily returns with those of a series.

    Returns compare neighbouring dates with a close other than 0.  The series is
    first reduced to one close per date.  With fewer than two common dates, or a
    series that never moves, both figures are NULL.
    """
    def returns(closes: DataFrame, name: str) -> DataFrame:
        before = F.lag("close").over(Window.partitionBy("of").orderBy("dt"))
        return closes.withColumn(name, F.col("close") / before - 1).dropna(subset=[name]).select("of", "dt", name)

    rate = quotes.groupBy(F.col("series").alias("of"), "dt").agg(F.avg("close").alias("close")).where("close != 0")
    close = F.abs("close_price").cast("double")
    own = bars.select(F.col("stock_code").alias("of"), "dt", close.alias("close")).where("close != 0")
    both = returns(own, "own").join(returns(rate, "rate").select("dt", "rate"), "dt")
    sums = both.groupBy(F.col("of").alias("stock_code")).agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop("own", "rate").alias("_both"),
        F.var_pop("own").alias("_own"), F.var_pop("rate").alias("_rate"),
    )
    moves = (F.col("n_days") >= 2) & (F.col("_rate") > 0)
    return sums.select(
        "stock_code", "n_days",
        F.when(moves & (F.col("_own") > 0), F.try_divide("_both", F.sqrt(F.col("_own")) * F.sqrt(F.col("_rate")))).alias("correlation"),
        F.when(moves, F.try_divide("_both", "_rate")).alias("beta"),
    )


def valuation(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Price-earnings and price-to-book ratio of each daily close, by the newest run on or before its date.

    Runs and bars of an instrument are put in one sequence, so each bar takes the last run
    before it and no later figure leaks into the past.  Bars before the first run and
    halted days (close 0) are left out; a ratio with a zero divisor is null.
    """
    figures = ("earnings_per_share", "bookvalue_per_share")
    runs = fundamentals.select("stock_code", F.col("run_date").alias("dt"), F.struct("run_date", *figures).alias("run"))
    closes = bars.select("stock_code", "dt", F.abs("close_price").alias("close_price")).where(F.col("close_price") != 0)
    # Nulls sort first, so a run counts for the bar of its own date.
    known = Window.partitionBy("stock_code").orderBy("dt", "close_price").rowsBetween(Window.unboundedPreceding, 0)
    both = closes.unionByName(runs, allowMissingColumns=True).withColumn("run", F.last("run", ignorenulls=True).over(known))
    ratio = lambda c: F.when(F.col(f"run.{c}") != 0, F.col("close_price").cast("double") / F.col(f"run.{c}"))
    return both.where(F.col("close_price").isNotNull() & F.col("run").isNotNull()).select(
        "stock_code", "dt", "run.run_date", "close_price", *[f"run.{c}" for c in figures],
        ratio(figures[0]).alias("per"), ratio(figures[1]).alias("pbr"),
    )
