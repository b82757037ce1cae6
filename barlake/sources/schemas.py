"""Explicit schemas of the landed tables.

Feed values are kept as the strings the broker sent; only the columns the
landing process itself writes (arrival number, fetch time, page number,
run and snapshot dates) are typed.  Reading with these schemas means no
inference pass over the files and a stable plan when files change.
"""

from __future__ import annotations

def _ddl(*parts: str) -> str:
    return ", ".join(parts)


def _strings(*names: str) -> str:
    return ", ".join(f"{n} string" for n in names)


OHLC = ("open_price", "high_price", "low_price", "close_price")

# Fundamentals fields in the broker's field-list order.
FUNDAMENTAL_FIELDS = (
    "settlement_month", "capital", "listed_stock", "market_capitalization",
    "market_capitalization_weight", "substitute_price", "earnings_per_share",
    "bookvalue_per_share", "turnover", "business_profit", "net_profit",
    "high_price_250", "low_price_250", "open_price", "high_price", "low_price",
    "upper_limit_price", "lower_limit_price", "estimated_settlement_price",
    "estimated_settlement_amount", "close_price", "contrast_symbol", "net_change",
    "volume", "outstanding_stock", "standard_price", "face_value", "credit_ratio",
    "record_high", "record_low", "foreigner_burnout_rate", "price_earnings_ratio",
    "return_on_equity", "price_on_book_value_ratio", "enterprise_value",
    "high_price_ratio_250", "low_price_ratio_250", "fluctuation_rate",
    "trade_contrast", "distribution_ratio", "high_price_date_250",
    "low_price_date_250", "face_value_unit",
)

# Warrant search fields in the order the search returns them.
WARRANT_FIELDS = (
    "stock_code", "issuer", "series_no", "underlying", "right_type", "expiry",
    "close_price", "change_sign", "net_change", "change_rate", "volume",
    "volume_ratio", "trading_value", "prev_volume", "ask", "bid", "parity",
    "gearing", "breakeven_rate", "capital_fulcrum", "theoretical_price",
    "implied_vol", "delta", "leverage", "strike", "conversion_ratio",
    "lp_holding_ratio", "breakeven_point", "last_trade_date", "listing_date",
    "lp_last_supply_date", "stock_name", "days_left", "disparity_rate", "lp_name",
    "lp_name_1", "lp_name_2", "liquidation_flag", "full_margin_flag",
)

TICK_FIELDS = (
    "price", "net_change", "change_rate", "best_ask", "best_bid", "volume",
    "cum_volume", "cum_value", "open_price", "high_price", "low_price",
    "change_sign", "trade_strength", "session_type", "market_phase", "time_to_open",
)

# DDL strings, accepted by ``spark.read.schema`` and ``readStream.schema``.
SCHEMAS: dict[str, str] = {
    "instruments": _ddl(
        "stock_code string, stock_name string, market_type string, listed_on date, lot_size int"
    ),
    "market_lists": _ddl(
        "list_id bigint, market_type string, snapshot_date date, code_list string"
    ),
    "theme_members": _ddl("tmid int, tmcode string, tmname string, stock_code string"),
    "corp_actions": _ddl(
        "action_id bigint, stock_code string, ex_date date, factor decimal(18,8), kind string"
    ),
    "bar_feed": _ddl(
        "seq bigint, fetched_at timestamp, period string, market_type string, page_no int",
        "stock_code string, dt string",
        _strings(*OHLC, "volume", "trading_value"),
    ),
    "minute_feed": _ddl(
        "seq bigint, fetched_at timestamp, interval_min int, market_type string, page_no int",
        "stock_code string, conclusion_time string",
        _strings(*OHLC, "volume", "prev_close", "adj_type", "adj_rate",
                 "major_industry", "minor_industry", "stock_info"),
    ),
    "ticks": _ddl(
        "seq bigint, recv_ts timestamp, real_type string, stock_code string, trade_time string",
        _strings(*TICK_FIELDS),
    ),
    "fundamentals_feed": _ddl(
        "seq bigint, run_date date, fetched_at timestamp, market_type string",
        "stock_code string, stock_name string",
        _strings(*FUNDAMENTAL_FIELDS),
    ),
    "warrant_quotes": _ddl(
        "seq bigint, snapshot_date date, fetched_at timestamp, page_no int",
        _strings(*WARRANT_FIELDS),
    ),
    "order_notices": _ddl(
        "seq bigint, recv_ts timestamp",
        _strings("gubun", "account_no", "order_no", "stock_code", "stock_name", "side",
                 "order_qty", "filled_qty", "unfilled", "price", "fill_price", "order_status"),
    ),
    "filing_docs": _ddl(
        "doc_id bigint, kind string, rcp_no string, stock_code string, url string",
        "fetched_at timestamp, body string",
    ),
    "series_quotes": _ddl(
        "series string, dt date, open double, high double, low double, close double, volume bigint"
    ),
    "request_log": _ddl(
        "request_id bigint, requested_at timestamp, request_type string, stock_code string, result_code int"
    ),
    "warrant_depth": _ddl(
        "seq bigint, snapshot_date date, fetched_at timestamp", _strings("stock_code", "ask_size", "bid_size")
    ),
    "quote_feed": _ddl(
        "seq bigint, fetched_at timestamp, stock_code string, dt string",
        _strings(*OHLC, "net_change", "change_rate", "volume", "trading_value"),
    ),
    "raw_messages": _ddl(
        "msg_id bigint, recv_ts timestamp",
        _strings("source", "kind", "stock_code", "market_type"),
        "fields array<struct<field_id: int, value: string>>",
        "head struct<stock_code: string, next: string>",
        f"rows array<struct<{_strings('time', *OHLC, 'volume', 'trading_value')}>>",
        "limit_price bigint, quantity int",
    ),
}
