"""Pushed real-time records, whose values arrive under field numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import clean_text, magnitude, signed_double, signed_int

# The broker's field numbers of trade, quote and session records: column and type.
# A magnitude's sign shows direction only.
PUSH_FIELDS = {
    20: ("trade_time", "text"),
    10: ("price", "magnitude"),
    11: ("net_change", "integer"),
    12: ("change_rate", "decimal"),
    27: ("best_ask", "magnitude"),
    28: ("best_bid", "magnitude"),
    15: ("volume", "integer"),
    13: ("cum_volume", "integer"),
    14: ("cum_value", "integer"),
    16: ("open_price", "magnitude"),
    17: ("high_price", "magnitude"),
    18: ("low_price", "magnitude"),
    25: ("change_sign", "text"),
    26: ("volume_change", "integer"),
    29: ("value_change", "integer"),
    30: ("volume_ratio", "decimal"),
    31: ("turnover_rate", "decimal"),
    32: ("trade_cost", "integer"),
    228: ("trade_strength", "decimal"),
    311: ("market_cap", "integer"),
    290: ("session_type", "text"),
    691: ("ko_proximity", "decimal"),
    567: ("upper_limit_time", "text"),
    568: ("lower_limit_time", "text"),
    215: ("market_phase", "text"),
    214: ("time_to_open", "text"),
}
PARSERS = {"text": clean_text, "magnitude": magnitude, "integer": signed_int, "decimal": signed_double}


def last_value(field_id: int) -> Column:
    """The last value sent under a field number; null if there is none."""
    return F.get("_values", F.array_position("_ids", F.lit(field_id)).cast("int") - 1)


def decode_records(messages: DataFrame, fields: dict[int, tuple[str, str]] = PUSH_FIELDS) -> DataFrame:
    """Pushed records with a named and typed column per field number of ``fields``.

    Fields that are absent, blank or not of their type are null, also in records without
    a list.  Numbers in no dictionary change nothing.  The list is turned round once, so the
    first match of a number is the last that was sent.
    """
    pushed = messages.where(clean_text("source") == "push").withColumn("_last_first", F.reverse("fields"))
    split = pushed.withColumn("_ids", F.col("_last_first.field_id")).withColumn("_values", F.col("_last_first.value"))
    typed = [
        (F.nullif(clean_text(last_value(i)), F.lit("")) if kind == "text" else PARSERS[kind](last_value(i))).alias(name)
        for i, (name, kind) in fields.items()
    ]
    return split.select("msg_id", "recv_ts", clean_text("kind").alias("kind"), clean_text("stock_code").alias("stock_code"), *typed)
