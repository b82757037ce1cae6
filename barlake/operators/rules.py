"""Price rules per instrument and side: the version in force, the signals it gives and their outcome.

A rule is replaced by the next of the same code and side, so each version holds from its
arrival until the next one's.  Matching trades with versions is a join on the code with
that time range.  The versions are small beside the ticks; Spark broadcasts them when their
measured size allows it and otherwise splits an instrument that holds a large share of the trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import clean_text, magnitude
from barlake.operators.ticks import TRADE

SIDES = ("buy", "sell")


def rule_versions(messages: DataFrame) -> DataFrame:
    """Rule versions that can fire, each with the time of the next version (``until``, null for the newest).

    Of versions that arrive at the same moment the greatest id counts.  A version without a
    limit or a positive quantity never fires, but still ends the one before.
    """
    rules = messages.where(clean_text("source") == "rule").select(
        clean_text("stock_code").alias("stock_code"), clean_text("kind").alias("side"),
        F.col("recv_ts").alias("since"), F.struct(F.col("msg_id").alias("rule_id"), "limit_price", "quantity").alias("rule"),
    )
    newest = rules.where(F.col("side").isin(*SIDES)).groupBy("stock_code", "side", "since").agg(F.max_by("rule", "rule.rule_id").alias("rule"))
    until = F.lead("since").over(Window.partitionBy("stock_code", "side").orderBy("since"))
    versions = newest.withColumn("until", until).select("stock_code", "side", "since", "until", "rule.*")
    return versions.where(F.col("limit_price").isNotNull() & (F.col("quantity") > 0))


def priced_trades(ticks: DataFrame) -> DataFrame:
    """Trades with a price; its sign shows direction only."""
    priced = ticks.where(F.col("real_type") == TRADE).select(
        "seq", clean_text("stock_code").alias("stock_code"), "recv_ts", magnitude("price").alias("price")
    )
    return priced.where(F.col("price").isNotNull())


def rule_signals(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """A row per trade and side whose rule fires: below the limit to buy, above it to sell."""
    t, r = trades.alias("t"), versions.alias("r")
    in_force = (F.col("t.recv_ts") >= F.col("r.since")) & (F.col("r.until").isNull() | (F.col("t.recv_ts") < F.col("r.until")))
    price, limit = F.col("t.price"), F.col("r.limit_price")
    fires = F.when(F.col("r.side") == "buy", price < limit).otherwise(price > limit)
    return t.join(r, (F.col("t.stock_code") == F.col("r.stock_code")) & in_force & fires).select(
        "seq", "side", "rule_id", "t.stock_code", "recv_ts", "price", "quantity"
    )


def backtest(signals: DataFrame, trades: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """What every instrument's signals would have bought, sold, tied up and earned.

    A sale takes at most what is held, so the holding after any signal is the running sum of
    all quantities less its lowest value so far (if below zero).  Both are kept per block of
    time first and carried over the blocks, so a very active instrument is spread over many tasks.
    """
    sell = F.col("side") == "sell"
    rows = signals.select(
        "stock_code", "side", "price", F.struct("recv_ts", "seq", "side").alias("at"),
        F.floor(F.unix_seconds("recv_ts") / block_seconds).alias("block"),
        F.when(sell, -F.col("quantity")).otherwise(F.col("quantity")).cast("long").alias("change"),
    )
    block = ["stock_code", "block"]
    in_block = Window.partitionBy(*block).orderBy("at")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("stock_code").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("sum", F.sum("change").over(so_far)).withColumn("low", F.min("sum").over(so_far))

    ends = summed.groupBy(*block).agg(F.sum("change").alias("total"), F.min("sum").alias("lowest"))
    ends = ends.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    ends = ends.withColumn("floor", F.least(F.lit(0), F.min(F.col("before") + F.col("lowest")).over(earlier)))
    placed = summed.join(ends.select(*block, "before", "floor"), block)
    held = F.col("before") + F.col("sum") - F.least(F.col("floor"), F.col("before") + F.col("low"))
    held_before = F.coalesce(F.lag("held").over(in_block), F.col("before") - F.col("floor"))
    traded = placed.withColumn("held", held).withColumn("shares", F.col("held") - held_before)
    spent = traded.withColumn("spent", F.sum(F.col("shares") * F.col("price")).over(so_far))

    bought, sold = F.greatest("shares", F.lit(0)), F.greatest(-F.col("shares"), F.lit(0))
    blocks = spent.groupBy(*block).agg(
        F.count_if(F.col("shares") > 0).alias("n_buys"), F.count_if(F.col("shares") < 0).alias("n_sells"),
        F.sum(bought).alias("bought_qty"), F.sum(bought * F.col("price")).alias("bought_amount"),
        F.sum(sold).alias("sold_qty"), F.sum(sold * F.col("price")).alias("sold_amount"), F.max("spent").alias("peak"),
    )
    outlay = F.coalesce(F.sum(F.col("bought_amount") - F.col("sold_amount")).over(earlier), F.lit(0)) + F.col("peak")
    sums = ("n_buys", "n_sells", "bought_qty", "bought_amount", "sold_qty", "sold_amount")
    totals = blocks.withColumn("peak", outlay).groupBy("stock_code").agg(
        *[F.sum(c).alias(c) for c in sums], F.greatest(F.max("peak"), F.lit(0)).alias("peak_outlay")
    )
    last = trades.groupBy("stock_code").agg(F.max_by("price", F.struct("recv_ts", "seq")).alias("last_price"))
    open_qty = F.col("bought_qty") - F.col("sold_qty")
    profit = F.col("sold_amount") - F.col("bought_amount") + open_qty * F.col("last_price")
    return totals.join(last, "stock_code").select(
        "stock_code", *sums, open_qty.alias("open_qty"), "peak_outlay", "last_price", profit.alias("profit")
    )
