"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from barlake.functions.text import blank_to_null, clean_text, first_item, join_list, split_list
from barlake.functions.numbers import (
    abs_number,
    decimal_number,
    keep_sign_number,
    magnitude,
    signed_double,
    signed_int,
    unsigned_number,
    INT_PATTERN,
)
from barlake.functions.times import (
    EXCHANGE_OFFSET_HOURS,
    event_time,
    expiry_month,
    format_yyyymmdd,
    hhmmss_seconds,
    local_date,
    local_day_number,
    local_stamp14,
    parse_yyyymmdd,
)

__all__ = [
    "blank_to_null",
    "clean_text",
    "split_list",
    "first_item",
    "join_list",
    "expiry_month",
    "format_yyyymmdd",
    "abs_number",
    "decimal_number",
    "keep_sign_number",
    "magnitude",
    "signed_double",
    "signed_int",
    "unsigned_number",
    "INT_PATTERN",
    "EXCHANGE_OFFSET_HOURS",
    "event_time",
    "hhmmss_seconds",
    "local_date",
    "local_day_number",
    "local_stamp14",
    "parse_yyyymmdd",
]
