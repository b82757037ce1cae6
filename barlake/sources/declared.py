"""Declared tables: column types, length limits and number defaults stand in the table itself.

Rows are written through the table, so it refuses an over-long code, and an insert that
leaves a number out stores its default.  The files lie in a folder of the caller's choice;
declaring a table again over the same folder, also from a new session, finds its rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

MAX_CODE, MAX_MARKET = 20, 2
# Numbers that a page left out are stored as this default.
DEFAULT_NUMBER = 0
BAR_COLUMNS = f"""
    kind STRING, stock_code VARCHAR({MAX_CODE}), bar_time VARCHAR(14), arrival STRUCT<msg_id: BIGINT, row: INT>,
    market_type VARCHAR({MAX_MARKET}), open_price BIGINT DEFAULT {DEFAULT_NUMBER}, high_price BIGINT DEFAULT {DEFAULT_NUMBER},
    low_price BIGINT DEFAULT {DEFAULT_NUMBER}, close_price BIGINT DEFAULT {DEFAULT_NUMBER},
    volume BIGINT DEFAULT {DEFAULT_NUMBER}, trading_value BIGINT, target_table STRING, year INT
"""


def declare_bars(spark: SparkSession, folder: str, name: str | None = None) -> str:
    """Declare a bar table over ``folder``, partitioned by the market's table and the year; returns its name."""
    name = name or f"bars_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    place = folder.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({BAR_COLUMNS}) USING parquet PARTITIONED BY (target_table, year) LOCATION '{place}'"
    )
    spark.catalog.refreshTable(name)
    return name
