"""Orders and account results from the broker's order and fill notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import blank_to_null, clean_text, magnitude, signed_int

BUY, SELL = "+매수", "-매도"  # side labels of buy and sell orders
FILLED = "체결"  # order status of a fill notice


def order_executions(notices: DataFrame) -> DataFrame:
    """One row per order with its filled and open quantity, fills and average price.

    A fill notice gives the order's running total, so each distinct total is one
    fill and a notice that is delivered again changes nothing.  Notices are
    reduced to one row per order and total before an order is put in sequence.
    """
    order = ["account_no", "order_no"]
    total = signed_int("filled_qty")
    is_fill = (clean_text("order_status") == FILLED) & (total > 0) & magnitude("fill_price").isNotNull()
    rows = notices.where((clean_text("gubun") == "0") & (clean_text("order_no") != "")).select(
        "seq", *[clean_text(c).alias(c) for c in order],
        F.struct(
            blank_to_null(F.regexp_replace(clean_text("stock_code"), "^A", "")).alias("stock_code"),
            clean_text("side").alias("side"), signed_int("order_qty").alias("order_qty"),
        ).alias("first"),
        F.when(is_fill, total).alias("total"), magnitude("fill_price").alias("price"),
    )
    fills = rows.groupBy(*order, "total").agg(
        F.min("seq").alias("seq"), F.min_by("first", "seq").alias("first"), F.min_by("price", "seq").alias("price")
    )
    before = F.coalesce(F.lag("total").over(Window.partitionBy(*order).orderBy(F.col("total").asc_nulls_first())), F.lit(0))
    orders = fills.withColumn("amount", (F.col("total") - before) * F.col("price")).groupBy(*order).agg(
        F.min_by("first", "seq").alias("first"), F.coalesce(F.max("total"), F.lit(0)).alias("filled_qty"),
        F.count("total").alias("n_fills"), F.coalesce(F.sum("amount"), F.lit(0)).alias("fill_amount"),
    )
    average = F.when(F.col("filled_qty") > 0, F.try_divide(F.col("fill_amount").cast("double"), F.col("filled_qty").cast("double")))
    return orders.select(
        *order, "first.stock_code", "first.side", "first.order_qty", "filled_qty",
        (F.col("first.order_qty") - F.col("filled_qty")).alias("open_qty"), "n_fills", "fill_amount", average.alias("avg_price"),
    )


def account_profit(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """Purchases, sales, net quantity and profit per account and instrument.

    What is still held (or was sold from earlier holdings) counts at the newest
    daily close; without one the profit is NULL.
    """
    done = orders.where((F.col("n_fills") > 0) & F.col("stock_code").isNotNull() & F.col("side").isin(BUY, SELL))
    part = lambda side, column: F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0))
    totals = done.groupBy("account_no", "stock_code").agg(
        part(BUY, "filled_qty").alias("bought_qty"), part(BUY, "fill_amount").alias("bought_amount"),
        part(SELL, "filled_qty").alias("sold_qty"), part(SELL, "fill_amount").alias("sold_amount"),
    ).withColumn("net_qty", F.col("bought_qty") - F.col("sold_qty"))
    closes = bars.groupBy("stock_code").agg(F.abs(F.max_by("close_price", "dt")).alias("last_close"))
    profit = F.col("sold_amount") - F.col("bought_amount") + F.col("net_qty") * F.col("last_close")
    return totals.join(closes, "stock_code", "left").select(
        "account_no", "stock_code", "bought_qty", "bought_amount", "sold_qty", "sold_amount", "net_qty", "last_close",
        profit.alias("profit"),
    )
