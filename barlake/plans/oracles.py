"""Reference SQL (DuckDB dialect) stating what the bar and tick jobs return.

Each constant is a self-contained query over the landed tables registered
as views under their table names.  Tests compare the Spark jobs with them.
Shared building blocks (the typed daily bars, the trade records) are
written once and composed into each query.
"""

# Characters trimmed around feed values: space and tab.
_PAD = "' ' || chr(9)"


def _t(col: str) -> str:
    return f"trim({col}, {_PAD})"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


_CONFORMED_BARS = f"""
conformed AS (
    SELECT seq, period, {_t('market_type')} AS market_type, {_t('stock_code')} AS stock_code,
           {_t('dt')} AS dt_text,
           CASE WHEN regexp_full_match({_t('dt')}, '[0-9]{{8}}')
                THEN CAST(try_strptime({_t('dt')}, '%Y%m%d') AS DATE) END AS dt,
           {_int(_t('open_price'))} AS open_price,
           {_int(_t('high_price'))} AS high_price,
           {_int(_t('low_price'))} AS low_price,
           {_int(_t('close_price'))} AS close_price,
           {_int(f"CASE WHEN {_t('close_price')} = '0' THEN '0' ELSE {_t('volume')} END")} AS volume,
           {_int(_t('trading_value'))} AS trading_value
    FROM bar_feed
),
rejects AS (
    SELECT *, CASE
        WHEN stock_code IS NULL OR stock_code = '' THEN 'blank_code'
        WHEN dt IS NULL THEN 'bad_date'
        WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
             OR volume IS NULL OR trading_value IS NULL THEN 'bad_number'
        WHEN length(stock_code) > 20 THEN 'code_too_long'
    END AS reason
    FROM conformed
)"""

_DAILY_BARS = f"""
WITH {_CONFORMED_BARS.strip()},
winners AS (
    SELECT * FROM rejects
    WHERE period = 'day' AND (reason IS NULL OR reason = 'code_too_long')
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY seq DESC) = 1
),
names AS (
    SELECT {_t('stock_code')} AS code, nullif({_t('stock_name')}, '') AS stock_name FROM instruments
),
daily_bars AS (
    SELECT w.stock_code, n.stock_name, w.market_type,
           CAST(row_number() OVER (PARTITION BY w.market_type, w.stock_code ORDER BY w.dt DESC) AS INTEGER)
               AS day_num,
           w.dt, w.volume, w.trading_value, w.close_price, w.open_price, w.high_price, w.low_price
    FROM winners w LEFT JOIN names n ON n.code = w.stock_code
)"""

DAILY_BAR_LOAD_SQL = _DAILY_BARS + """
SELECT * FROM daily_bars
"""

LATEST_DAILY_BARS_SQL = _DAILY_BARS + """
SELECT * FROM daily_bars WHERE day_num <= 60
"""

VOLUME_SPIKES_SQL = _DAILY_BARS + """
SELECT * FROM daily_bars WHERE volume > 10000000
"""

PRICE_HISTORY_AS_OF_SQL = _DAILY_BARS + """
SELECT stock_code, dt, open_price, high_price, low_price, close_price, volume
FROM daily_bars WHERE dt <= DATE '2024-06-28'
"""

_CHANGES = """,
changes AS (
    SELECT stock_code, dt, close_price,
           lag(close_price) OVER w AS prev_close, volume, lag(volume) OVER w AS prev_volume
    FROM daily_bars WINDOW w AS (PARTITION BY stock_code ORDER BY dt)
),
price_changes AS (
    SELECT stock_code, dt, close_price, prev_close, close_price - prev_close AS net_change,
           CAST(sign(close_price - prev_close) AS INTEGER) AS direction,
           CASE WHEN prev_close <> 0
                THEN 100.0::DOUBLE * CAST(close_price - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END
               AS change_rate,
           volume,
           CASE WHEN prev_volume <> 0
                THEN 100.0::DOUBLE * CAST(volume AS DOUBLE) / CAST(prev_volume AS DOUBLE) END AS volume_ratio
    FROM changes
)"""

PRICE_CHANGES_SQL = _DAILY_BARS + _CHANGES + """
SELECT * FROM price_changes
"""

LATEST_QUOTE_SQL = _DAILY_BARS + _CHANGES + """
SELECT b.stock_code, b.stock_name, b.dt, b.open_price, b.high_price, b.low_price, b.close_price,
       c.change_rate, b.volume, b.trading_value
FROM daily_bars b JOIN price_changes c USING (stock_code, dt)
QUALIFY row_number() OVER (PARTITION BY b.stock_code ORDER BY b.dt DESC) = 1
"""


def _rollup(bucket: str) -> str:
    return _DAILY_BARS + f"""
SELECT stock_code, min(dt) AS dt,
       arg_min(open_price, dt) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, dt) AS close_price,
       sum(volume)::BIGINT AS volume, sum(trading_value)::BIGINT AS trading_value,
       CAST(count(*) AS INTEGER) AS n_days
FROM daily_bars
GROUP BY stock_code, {bucket}
"""


WEEKLY_BARS_FROM_DAILY_SQL = _rollup("date_trunc('week', dt)")
MONTHLY_BARS_FROM_DAILY_SQL = _rollup("date_trunc('month', dt)")

ROUTE_BY_MARKET_SQL = _DAILY_BARS + """
SELECT stock_code, dt, market_type,
       'stock_day_' || CASE market_type WHEN '0' THEN 'kospi' WHEN '10' THEN 'kosdaq' WHEN '3' THEN 'elw'
                                        WHEN '8' THEN 'etf' WHEN '30' THEN 'kotc' WHEN '50' THEN 'konex'
                                        ELSE 'info' END AS target_table
FROM daily_bars
"""

MARKET_BACKFILL_SQL = _DAILY_BARS + """
SELECT stock_code, stock_name, market_type,
       CAST(row_number() OVER (PARTITION BY stock_code ORDER BY dt DESC) AS INTEGER) AS day_num,
       dt, volume, trading_value, close_price, open_price, high_price, low_price
FROM daily_bars WHERE market_type = '0' AND dt <= DATE '2024-06-28'
"""

LOAD_SUMMARY_SQL = _DAILY_BARS + """
SELECT 'instrument' AS level, market_type, stock_code, 1::BIGINT AS n_instruments, count(*)::BIGINT AS n_rows
FROM daily_bars GROUP BY market_type, stock_code
UNION ALL
SELECT 'market', market_type, NULL, count(DISTINCT stock_code)::BIGINT, count(*)::BIGINT
FROM daily_bars GROUP BY market_type
"""

BAR_FEED_REJECTS_SQL = f"""
WITH {_CONFORMED_BARS.strip()}
SELECT b.seq, b.stock_code, b.period, b.dt, r.reason
FROM rejects r JOIN bar_feed b USING (seq)
WHERE r.reason IS NOT NULL
"""

BAR_KEY_VIOLATIONS_SQL = f"""
SELECT {_t('stock_code')} AS stock_code, period, {_t('dt')} AS dt, count(*)::BIGINT AS n_rows,
       count(DISTINCT [{_t('open_price')}, {_t('high_price')}, {_t('low_price')}, {_t('close_price')},
                       {_t('volume')}, {_t('trading_value')}])::BIGINT AS n_versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM bar_feed
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""

_DAY_US = 86_400_000_000
_OFFSET_US = 9 * 3_600_000_000

_TRADES = f"""
WITH raw AS (
    SELECT seq, recv_ts, {_t('stock_code')} AS stock_code, {_t('trade_time')} AS tt,
           CAST(floor((epoch_us(recv_ts) + {_OFFSET_US}) / {_DAY_US}) AS BIGINT) AS day_no,
           abs({_int(_t('price'))}) AS price, abs({_int(_t('volume'))}) AS qty
    FROM ticks
    WHERE real_type = '주식체결'
      AND regexp_full_match({_t('price')}, '[+-]?[0-9]+') AND regexp_full_match({_t('volume')}, '[+-]?[0-9]+')
),
trades AS (
    SELECT *,
           CASE WHEN regexp_full_match(tt, '[0-9]{{6}}') AND try_cast(substr(tt, 1, 2) AS INT) < 24
                     AND try_cast(substr(tt, 3, 2) AS INT) < 60 AND try_cast(substr(tt, 5, 2) AS INT) < 60
                THEN day_no * {_DAY_US}
                     + (try_cast(substr(tt, 1, 2) AS BIGINT) * 3600 + try_cast(substr(tt, 3, 2) AS BIGINT) * 60
                        + try_cast(substr(tt, 5, 2) AS BIGINT)) * 1000000 - {_OFFSET_US}
           END AS event_us
    FROM raw
),
tr AS (
    SELECT *, DATE '1970-01-01' + CAST(floor((event_us + {_OFFSET_US}) / {_DAY_US}) AS INTEGER) AS dt
    FROM trades
)"""

TICK_DAILY_BARS_SQL = _TRADES + """
SELECT stock_code, dt,
       first(price ORDER BY event_us, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY event_us, seq) AS close_price,
       sum(qty)::BIGINT AS volume, sum(price * qty)::BIGINT AS trading_value, count(*)::BIGINT AS trade_count
FROM tr GROUP BY stock_code, dt
"""


def _minute_bars(minutes: int) -> str:
    step = minutes * 60_000_000
    return f"""
SELECT stock_code, {minutes} AS interval_min,
       to_timestamp((CAST(floor((event_us + {_OFFSET_US}) / {step}) * {step} - {_OFFSET_US} AS BIGINT)) / 1000000.0) AS bar_start,
       first(price ORDER BY event_us, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY event_us, seq) AS close_price,
       sum(qty)::BIGINT AS volume, count(*)::BIGINT AS trade_count
FROM tr GROUP BY 1, 2, 3"""


TICK_MINUTE_BARS_SQL = _TRADES + _minute_bars(5) + "\nUNION ALL" + _minute_bars(30) + "\n"

LATE_TICK_AUDIT_SQL = _TRADES + """
SELECT stock_code, dt, count(*)::BIGINT AS n_trades,
       count(*) FILTER (WHERE floor((epoch_us(recv_ts) - event_us) / 1000) > 600000)::BIGINT AS n_late,
       max(CAST(floor((epoch_us(recv_ts) - event_us) / 1000) AS BIGINT)) AS max_lag_ms
FROM tr GROUP BY stock_code, dt
"""

DUPLICATE_TICK_AUDIT_SQL = _TRADES + """,
content AS (
    SELECT t.*, tr.dt AS _dt FROM ticks t JOIN tr USING (seq)
),
per_content AS (
    SELECT _dt, stock_code, count(*) AS n
    FROM content
    GROUP BY _dt, stock_code, real_type, trade_time, price, net_change, change_rate, best_ask, best_bid,
             volume, cum_volume, cum_value, open_price, high_price, low_price, change_sign, trade_strength,
             session_type, market_phase, time_to_open
)
SELECT trim(stock_code, ' ' || chr(9)) AS stock_code, _dt AS dt, sum(n)::BIGINT AS n_records,
       count(*)::BIGINT AS n_distinct, (sum(n) - count(*))::BIGINT AS n_repeats
FROM per_content GROUP BY 1, 2
"""

TICK_SIGNAL_STREAM_SQL = f"""
SELECT seq, {_t('stock_code')} AS stock_code, recv_ts, abs({_int(_t('price'))}) AS price,
       'buy' AS side, 20 AS quantity, 'market' AS order_type
FROM ticks
WHERE real_type = '주식체결' AND abs({_int(_t('price'))}) < 112800
"""

NOTICE_ROUTING_SQL = f"""
SELECT seq,
       CASE {_t('gubun')} WHEN '0' THEN 'order_fill' WHEN '1' THEN 'stock_balance'
                          WHEN '4' THEN 'derivative_balance' ELSE 'other' END AS route,
       recv_ts, {_t('stock_code')} AS stock_code, {_t('side')} AS side, {_t('unfilled')} AS unfilled,
       {_t('price')} AS price
FROM order_notices
"""

SERIES_STACK_SQL = """
SELECT series, dt, close FROM series_quotes WHERE dt >= DATE '2021-01-01'
"""


def _abs0(expr: str) -> str:
    return f"CASE WHEN {expr} = '' THEN 0::BIGINT ELSE abs({_int(expr)}) END"


_MINUTE_BARS = f"""
WITH m AS (
    SELECT seq, interval_min, {_t('market_type')} AS market_type, {_t('stock_code')} AS stock_code,
           {_t('conclusion_time')} AS ct,
           {_abs0(_t('open_price'))} AS open_price, {_abs0(_t('high_price'))} AS high_price,
           {_abs0(_t('low_price'))} AS low_price, {_abs0(_t('close_price'))} AS close_price,
           {_abs0(f"CASE WHEN {_t('close_price')} = '0' THEN '0' ELSE {_t('volume')} END")} AS volume
    FROM minute_feed
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ct, '[0-9]{{14}}')
                     AND try_strptime(substr(ct, 1, 8), '%Y%m%d') IS NOT NULL
                     AND try_cast(substr(ct, 9, 2) AS INT) < 24 AND try_cast(substr(ct, 11, 2) AS INT) < 60
                     AND try_cast(substr(ct, 13, 2) AS INT) < 60
                THEN to_timestamp((
                    (CAST(CAST(try_strptime(substr(ct, 1, 8), '%Y%m%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
                     + try_cast(substr(ct, 9, 2) AS BIGINT) * 3600 + try_cast(substr(ct, 11, 2) AS BIGINT) * 60
                     + try_cast(substr(ct, 13, 2) AS BIGINT) - 32400) * 1000000) / 1000000.0)
           END AS conclusion_time
    FROM m
),
winners AS (
    SELECT * FROM timed
    WHERE stock_code IS NOT NULL AND stock_code <> '' AND conclusion_time IS NOT NULL
      AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, interval_min, conclusion_time ORDER BY seq DESC) = 1
),
names AS (
    SELECT {_t('stock_code')} AS code, nullif({_t('stock_name')}, '') AS stock_name FROM instruments
),
minute_bars AS (
    SELECT w.stock_code, n.stock_name, w.interval_min,
           CAST(row_number() OVER (PARTITION BY w.market_type, w.stock_code, w.interval_min
                                   ORDER BY w.conclusion_time DESC) AS INTEGER) AS min_num,
           w.conclusion_time, w.volume, w.close_price, w.open_price, w.high_price, w.low_price, w.market_type
    FROM winners w LEFT JOIN names n ON n.code = w.stock_code
)"""

MINUTE_BAR_LOAD_SQL = _MINUTE_BARS + """
SELECT * FROM minute_bars
"""

LATEST_MINUTE_BARS_SQL = _MINUTE_BARS + """
SELECT * FROM minute_bars WHERE interval_min = 5 AND min_num <= 78
"""

PRICE_EXTREMES_SQL = _DAILY_BARS + """,
ext AS (
    SELECT stock_code, dt, close_price,
           max(high_price) OVER w AS high_250,
           min(low_price) OVER w AS low_250,
           max(high_price) OVER y AS ytd_high, min(low_price) OVER y AS ytd_low,
           list(struct_pack(h := high_price, l := low_price, d := dt)) OVER w AS win
    FROM daily_bars
    WINDOW w AS (PARTITION BY stock_code ORDER BY dt ROWS BETWEEN 249 PRECEDING AND CURRENT ROW),
           y AS (PARTITION BY stock_code, year(dt) ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT stock_code, dt, high_250,
       list_max(list_transform(list_filter(win, lambda x: x.h = high_250), lambda x: x.d)) AS high_250_date,
       low_250,
       list_max(list_transform(list_filter(win, lambda x: x.l = low_250), lambda x: x.d)) AS low_250_date,
       CASE WHEN high_250 <> 0 THEN 100.0::DOUBLE * CAST(close_price - high_250 AS DOUBLE) / CAST(high_250 AS DOUBLE) END
           AS high_ratio_250,
       CASE WHEN low_250 <> 0 THEN 100.0::DOUBLE * CAST(close_price - low_250 AS DOUBLE) / CAST(low_250 AS DOUBLE) END
           AS low_ratio_250,
       ytd_high, ytd_low
FROM ext
"""

THEME_BREADTH_SQL = _DAILY_BARS + _CHANGES + """,
members AS (
    SELECT DISTINCT ON (tmid, stock_code) tmid, stock_code FROM theme_members
),
theme_names AS (
    SELECT tmid, min(tmcode) AS tmcode, min(tmname) AS tmname FROM theme_members GROUP BY tmid
),
per_day AS (
    SELECT m.tmid, c.dt, CAST(count(*) AS INTEGER) AS totcnt,
           CAST(count(*) FILTER (WHERE c.change_rate > 0) AS INTEGER) AS upcnt,
           CAST(count(*) FILTER (WHERE c.change_rate < 0) AS INTEGER) AS dncnt,
           avg(c.change_rate) AS avgdiff, sum(c.volume) AS vol
    FROM members m JOIN price_changes c ON c.stock_code = m.stock_code
    WHERE c.change_rate IS NOT NULL
    GROUP BY m.tmid, c.dt
)
SELECT p.tmid, n.tmcode, n.tmname, p.dt, p.totcnt, p.upcnt, p.dncnt,
       100.0::DOUBLE * p.upcnt / p.totcnt AS uprate,
       CASE WHEN lag(p.vol) OVER w <> 0
            THEN 100.0::DOUBLE * CAST(p.vol - lag(p.vol) OVER w AS DOUBLE) / CAST(lag(p.vol) OVER w AS DOUBLE) END
           AS diff_vol,
       p.avgdiff, p.avgdiff - lag(p.avgdiff) OVER w AS chgdiff
FROM per_day p JOIN theme_names n USING (tmid)
WINDOW w AS (PARTITION BY p.tmid ORDER BY p.dt)
"""

HEAVY_HITTER_CODES_SQL = _TRADES + """,
counts AS (SELECT dt, stock_code, count(*) AS n FROM tr GROUP BY dt, stock_code),
totals AS (SELECT dt, sum(n) AS total FROM counts GROUP BY dt)
SELECT c.dt, c.stock_code, c.n::BIGINT AS est_count
FROM counts c JOIN totals t USING (dt)
WHERE c.n > t.total * 0.01
"""

APPROX_DISTINCT_CODES_PER_MINUTE_SQL = _TRADES + """
SELECT to_timestamp((CAST(floor((event_us + 32400000000) / 60000000) * 60000000 - 32400000000 AS BIGINT)) / 1000000.0)
           AS minute_start,
       count(*)::BIGINT AS n_trades, count(DISTINCT stock_code)::BIGINT AS est_codes
FROM tr GROUP BY 1
"""


def _period_bars(period: str, num_col: str) -> str:
    """The typed bar table of one period, as the CTE ``period_bars``."""
    return f"""
WITH {_CONFORMED_BARS.strip()},
winners AS (
    SELECT * FROM rejects
    WHERE period = '{period}' AND (reason IS NULL OR reason = 'code_too_long')
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY seq DESC) = 1
),
names AS (
    SELECT {_t('stock_code')} AS code, nullif({_t('stock_name')}, '') AS stock_name FROM instruments
),
period_bars AS (
    SELECT w.stock_code, n.stock_name, w.market_type,
           CAST(row_number() OVER (PARTITION BY w.market_type, w.stock_code ORDER BY w.dt DESC) AS INTEGER)
               AS {num_col},
           w.dt, w.volume, w.trading_value, w.close_price, w.open_price, w.high_price, w.low_price
    FROM winners w LEFT JOIN names n ON n.code = w.stock_code
)"""


WEEKLY_BAR_LOAD_SQL = _period_bars("week", "week_num") + "\nSELECT * FROM period_bars\n"
MONTHLY_BAR_LOAD_SQL = _period_bars("month", "month_num") + "\nSELECT * FROM period_bars\n"

MINUTE_TO_DAILY_ROLLUP_SQL = _MINUTE_BARS + """
SELECT stock_code,
       DATE '1970-01-01' + CAST(floor((epoch_us(conclusion_time) + 32400000000) / 86400000000) AS INTEGER) AS dt,
       arg_min(open_price, conclusion_time) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, conclusion_time) AS close_price,
       sum(volume)::BIGINT AS volume, CAST(count(*) AS INTEGER) AS n_bars
FROM minute_bars WHERE interval_min = 5
GROUP BY 1, 2
"""

THIRTY_FROM_FIVE_MINUTE_SQL = _MINUTE_BARS + """,
b AS (
    SELECT *, epoch_us(conclusion_time) + 32400000000 AS local_us FROM minute_bars WHERE interval_min = 5
)
SELECT stock_code,
       to_timestamp((CAST(floor(local_us / 86400000000) * 86400000000
                           + ceil((local_us - floor(local_us / 86400000000) * 86400000000) / 1800000000) * 1800000000
                           - 32400000000 AS BIGINT)) / 1000000.0) AS bar_end,
       arg_min(open_price, conclusion_time) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, conclusion_time) AS close_price,
       sum(volume)::BIGINT AS volume, CAST(count(*) AS INTEGER) AS n_bars
FROM b GROUP BY 1, 2
"""

BAR_ROLLUP_RECONCILIATION_SQL = _DAILY_BARS + """,
rolled AS (
    SELECT stock_code, min(dt) AS dt, arg_min(open_price, dt) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, dt) AS close_price, sum(volume) AS volume
    FROM daily_bars GROUP BY stock_code, date_trunc('week', dt)
),
feed_weeks AS (
    SELECT stock_code, dt, open_price, high_price, low_price, close_price, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code, dt ORDER BY seq DESC) AS _rn
        FROM rejects WHERE period = 'week' AND (reason IS NULL OR reason = 'code_too_long')
    ) WHERE _rn = 1
)
""" + """SELECT coalesce(f.stock_code, r.stock_code) AS stock_code, coalesce(f.dt, r.dt) AS dt,
       f.close_price AS feed_close, r.close_price AS rollup_close,
       f.volume AS feed_volume, r.volume::BIGINT AS rollup_volume,
       CASE WHEN r.stock_code IS NULL THEN 'feed_only' WHEN f.stock_code IS NULL THEN 'rollup_only'
            WHEN f.open_price = r.open_price AND f.high_price = r.high_price AND f.low_price = r.low_price
                 AND f.close_price = r.close_price AND f.volume = r.volume THEN 'match'
            ELSE 'mismatch' END AS status
FROM feed_weeks f FULL OUTER JOIN rolled r ON f.stock_code = r.stock_code AND f.dt = r.dt
"""

PRICE_AS_OF_SQL = _DAILY_BARS + f""",
requests AS (
    SELECT {_t('stock_code')} AS stock_code, d AS base_date
    FROM instruments, (SELECT unnest([DATE '2021-01-03', DATE '2022-07-17', DATE '2024-03-10', DATE '2024-12-29']) AS d)
)
SELECT q.stock_code, q.base_date, arg_max(b.dt, b.dt) AS bar_dt, arg_max(b.close_price, b.dt) AS value
FROM requests q LEFT JOIN daily_bars b ON b.stock_code = q.stock_code AND b.dt <= q.base_date
GROUP BY q.stock_code, q.base_date
"""

ADJUSTED_PRICES_SQL = _DAILY_BARS + """,
actions AS (SELECT DISTINCT stock_code, ex_date, factor FROM corp_actions),
f AS (
    SELECT b.stock_code, b.dt,
           CAST(coalesce(round(product(a.factor::DOUBLE), 8), 1) AS DECIMAL(38, 8)) AS factor
    FROM daily_bars b LEFT JOIN actions a ON a.stock_code = b.stock_code AND a.ex_date > b.dt
    GROUP BY b.stock_code, b.dt
)
SELECT b.stock_code, b.dt, f.factor,
       CAST(round(CAST(b.open_price AS DECIMAL(38, 8)) * f.factor, 0) AS BIGINT) AS open_price,
       CAST(round(CAST(b.high_price AS DECIMAL(38, 8)) * f.factor, 0) AS BIGINT) AS high_price,
       CAST(round(CAST(b.low_price AS DECIMAL(38, 8)) * f.factor, 0) AS BIGINT) AS low_price,
       CAST(round(CAST(b.close_price AS DECIMAL(38, 8)) * f.factor, 0) AS BIGINT) AS close_price,
       CAST(round(CAST(CAST(b.volume AS DOUBLE) / CAST(f.factor AS DOUBLE) AS DECIMAL(38, 8)), 0) AS BIGINT) AS volume
FROM daily_bars b JOIN f USING (stock_code, dt)
"""

WATCHLIST_BARS_SQL = _DAILY_BARS + f"""
SELECT stock_code, dt, close_price, volume FROM daily_bars
WHERE stock_code IN (SELECT {_t('stock_code')} FROM instruments WHERE {_t('market_type')} = '8')
"""

UPSERT_BARS_MERGE_SQL = f"""
WITH {_CONFORMED_BARS.strip()},
names AS (
    SELECT {_t('stock_code')} AS code, nullif({_t('stock_name')}, '') AS stock_name FROM instruments
),
kept AS (
    SELECT r.*, b.fetched_at FROM rejects r JOIN bar_feed b USING (seq)
    WHERE r.period = 'day' AND (r.reason IS NULL OR r.reason = 'code_too_long')
),
target AS (
    SELECT * FROM kept WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY seq DESC) = 1
),
batch AS (
    SELECT * FROM kept WHERE fetched_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY seq DESC) = 1
),
merged AS (
    SELECT * FROM batch
    UNION ALL
    SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.stock_code = t.stock_code AND b.dt = t.dt)
)
SELECT m.stock_code, n.stock_name, m.market_type,
       CAST(row_number() OVER (PARTITION BY m.market_type, m.stock_code ORDER BY m.dt DESC) AS INTEGER) AS day_num,
       m.dt, m.volume, m.trading_value, m.close_price, m.open_price, m.high_price, m.low_price
FROM merged m LEFT JOIN names n ON n.code = m.stock_code
"""


_DEC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"


def _dbl(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_DEC}) THEN try_cast({expr} AS DOUBLE) END"


def _dec(expr: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_DEC}) THEN try_cast({expr} AS DECIMAL({p},{s})) END"


def _ymd(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"


_WARRANT_TEXT = ("stock_code", "issuer", "series_no", "underlying", "right_type", "change_sign", "stock_name",
                 "lp_name", "lp_name_1", "lp_name_2", "liquidation_flag", "full_margin_flag")
_WARRANT_DATES = ("expiry", "last_trade_date", "listing_date", "lp_last_supply_date")
_WARRANT_MAGNITUDES = ("close_price", "ask", "bid", "theoretical_price")
_WARRANT_SIGNED = ("net_change", "volume", "trading_value", "prev_volume", "days_left")
_WARRANT_DOUBLES = ("change_rate", "volume_ratio", "parity", "gearing", "breakeven_rate", "capital_fulcrum",
                    "implied_vol", "delta", "leverage", "strike", "conversion_ratio", "lp_holding_ratio",
                    "breakeven_point", "disparity_rate")
_WARRANT_ALL = _WARRANT_TEXT + _WARRANT_DATES + _WARRANT_MAGNITUDES + _WARRANT_SIGNED + _WARRANT_DOUBLES

WARRANT_QUOTES_TYPED_SQL = "SELECT seq, snapshot_date, " + ", ".join(
    [f"{_t(c)} AS {c}" for c in _WARRANT_TEXT]
    + [f"{_ymd(_t(c))} AS {c}" for c in _WARRANT_DATES]
    + [f"abs({_int(_t(c))}) AS {c}" for c in _WARRANT_MAGNITUDES]
    + [f"{_int(_t(c))} AS {c}" for c in _WARRANT_SIGNED]
    + [f"{_dbl(_t(c))} AS {c}" for c in _WARRANT_DOUBLES]
) + " FROM warrant_quotes\n"

_WARRANT_ROWS = "WITH rows AS (\n    SELECT seq, snapshot_date, " + ", ".join(
    f"{_t(c)} AS {c}" for c in _WARRANT_ALL
) + """
    FROM warrant_quotes
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, trim(stock_code, ' ' || chr(9)) ORDER BY seq DESC) = 1
),
latest AS (
    SELECT * FROM rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM rows)
)"""

WARRANT_SEARCH_SQL = _WARRANT_ROWS + f"""
SELECT snapshot_date, stock_code, stock_name, issuer, underlying, right_type, {_ymd('expiry')} AS expiry,
       abs({_int('close_price')}) AS close_price, abs({_int('volume')}) AS volume
FROM rows WHERE issuer = '누리증권' AND underlying = 'KOSPI200' AND right_type = '1'
"""

EXPIRY_SCREEN_SQL = _WARRANT_ROWS + f"""
SELECT stock_code, stock_name, issuer, underlying, right_type, expiry, {_int('volume')} AS volume
FROM latest WHERE expiry = '20250109' AND {_int('volume')} > 10000
"""

WARRANT_SORT_TOP_SQL = _WARRANT_ROWS + f""",
keyed AS (SELECT stock_code, stock_name, {_dec('trading_value', 20, 2)} AS sort_value FROM latest)
SELECT CAST(row_number() OVER (ORDER BY sort_value DESC NULLS LAST, stock_code) AS INTEGER) AS sort_rank,
       stock_code, stock_name, sort_value
FROM keyed
QUALIFY sort_rank <= 100
"""

WARRANT_MOVER_RANKING_SQL = _WARRANT_ROWS + f""",
live AS (
    SELECT *, {_dec('change_rate', 10, 2)} AS rate FROM rows
    WHERE NOT coalesce({_int('days_left')} <= 0, false) AND {_dec('change_rate', 10, 2)} IS NOT NULL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY rate DESC, stock_code) AS INTEGER) AS rank
    FROM live
)
SELECT snapshot_date, rank, stock_code, stock_name, abs({_int('close_price')}) AS close_price, change_sign,
       {_int('net_change')} AS net_change, rate AS change_rate, coalesce({_int('volume')}, 0) AS volume,
       coalesce({_int('trading_value')}, 0) AS trading_value
FROM ranked WHERE coalesce({_int('trading_value')}, 0) > 0
"""

WARRANT_SCREEN_REPORT_SQL = _WARRANT_ROWS + f""",
kept AS (
    SELECT * FROM latest
    WHERE upper(underlying) = 'KOSPI200' AND upper(issuer) IN ('누리증권', '하늘투자')
      AND substr(expiry, 1, 6) IN ('202501', '202502', '202503') AND {_int('volume')} > 0
)
SELECT CAST(row_number() OVER (ORDER BY coalesce({_int('trading_value')}, 0) DESC, stock_code) AS INTEGER) AS sort_rank,
       stock_code, stock_name, issuer, series_no, underlying, right_type, substr(expiry, 1, 6) AS expiry, strike,
       close_price, theoretical_price, change_sign, net_change, change_rate, {_int('volume')} AS volume
FROM kept
"""


_FUND_INT = (
    "settlement_month", "capital", "listed_stock", "market_capitalization", "market_capitalization_weight",
    "substitute_price", "earnings_per_share", "bookvalue_per_share", "turnover", "business_profit", "net_profit",
    "high_price_250", "low_price_250", "open_price", "high_price", "low_price", "upper_limit_price",
    "lower_limit_price", "estimated_settlement_price", "estimated_settlement_amount", "close_price",
    "contrast_symbol", "net_change", "volume", "outstanding_stock",
)
_FUND_DOUBLE = (
    "face_value", "credit_ratio", "record_high", "record_low", "foreigner_burnout_rate", "price_earnings_ratio",
    "return_on_equity", "price_on_book_value_ratio", "enterprise_value", "high_price_ratio_250",
    "low_price_ratio_250", "fluctuation_rate", "trade_contrast", "distribution_ratio",
)
_FUND_TEXT = ("high_price_date_250", "low_price_date_250", "face_value_unit")


def _unsigned(col: str, kind: str, keep_sign: bool) -> str:
    t = _t(col)
    after_plus = f"ltrim({t}, '+')"
    body = f"ltrim({after_plus}, '-')"
    if kind == "BIGINT":
        parsed = f"CASE WHEN regexp_full_match({body}, '\\+?[0-9]+') THEN try_cast({body} AS BIGINT) END"
    else:
        parsed = (f"CASE WHEN regexp_full_match({body}, '\\+?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
                  f"THEN try_cast({body} AS DOUBLE) END")
    if keep_sign:
        parsed = f"CASE WHEN starts_with({after_plus}, '-') THEN -({parsed}) ELSE {parsed} END"
    return f"CASE WHEN {t} = '' THEN CAST(0 AS {kind}) ELSE {parsed} END"


def _fund_typed(keep_sign: bool) -> str:
    cols = [f"{_t('stock_code')} AS stock_code", f"{_t('stock_name')} AS stock_name"]
    cols += [f"{_unsigned(c, 'BIGINT', keep_sign)} AS {c}" for c in _FUND_INT]
    cols += [f"{_unsigned(c, 'DOUBLE', keep_sign)} AS {c}" for c in _FUND_DOUBLE]
    cols += [f"{_int(_t('standard_price'))} AS standard_price"]
    cols += [f"{_t(c)} AS {c}" for c in _FUND_TEXT]
    cols += [f"{_t('market_type')} AS market_type"]
    checks = " AND ".join(f"{c} IS NOT NULL" for c in (*_FUND_INT, *_FUND_DOUBLE, "standard_price"))
    return f"""
WITH typed AS (
    SELECT seq, run_date, {', '.join(cols)} FROM fundamentals_feed
),
kept AS (
    SELECT * FROM typed WHERE stock_code IS NOT NULL AND stock_code <> '' AND {checks}
)"""


_SNAPSHOT_COLS = ", ".join(["stock_code", "stock_name", *_FUND_INT, *_FUND_DOUBLE, "standard_price", *_FUND_TEXT,
                            "market_type", "run_date AS dt"])

FUNDAMENTALS_SNAPSHOT_LOAD_SQL = _fund_typed(False) + f"""
SELECT {_SNAPSHOT_COLS} FROM kept
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY seq DESC) = 1
"""

# The exported report holds exactly the snapshot's rows and values; the
# query returns its summary columns.
FUNDAMENTALS_REPORT_EXPORT_SQL = f"""
SELECT stock_code, stock_name, market_type, dt, close_price, market_capitalization
FROM ({FUNDAMENTALS_SNAPSHOT_LOAD_SQL})
"""

FUNDAMENTALS_HISTORY_SQL = _fund_typed(True) + """
SELECT stock_code, run_date, market_type, close_price, market_capitalization, listed_stock, earnings_per_share,
       business_profit, net_profit, net_change, price_earnings_ratio, return_on_equity
FROM kept
QUALIFY row_number() OVER (PARTITION BY stock_code, run_date ORDER BY seq DESC) = 1
"""

INSTRUMENT_UNIVERSE_SQL = f"""
WITH latest AS (
    SELECT * FROM market_lists m
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_lists x WHERE x.market_type = m.market_type)
),
lists AS (
    SELECT market_type, list_id,
           list_filter(list_transform(list_slice(string_split(code_list, ';'), 1, len(string_split(code_list, ';')) - 1),
                                      lambda t: trim(t, {_PAD})), lambda t: t <> '') AS codes
    FROM latest
),
tokens AS (
    SELECT market_type, list_id, unnest(codes) AS stock_code, generate_subscripts(codes, 1) AS pos FROM lists
),
numbered AS (
    SELECT {_t('market_type')} AS market_type,
           CAST(row_number() OVER (PARTITION BY market_type ORDER BY list_id, pos) AS INTEGER) AS ordinal, stock_code
    FROM tokens
),
named AS (
    SELECT n.*, {_t('i.stock_name')} AS stock_name
    FROM numbered n LEFT JOIN instruments i ON {_t('i.stock_code')} = n.stock_code
)
SELECT market_type, ordinal, stock_code, stock_name FROM named
WHERE (market_type <> '3'
       OR ((starts_with(stock_name, '누리') OR starts_with(stock_name, '하늘')) AND contains(stock_name, 'KOSPI200')))
  AND ordinal >= 1
"""


def _hhmmss_secs(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{6}}') AND try_cast(substr({expr}, 1, 2) AS INT) < 24 "
            f"AND try_cast(substr({expr}, 3, 2) AS INT) < 60 AND try_cast(substr({expr}, 5, 2) AS INT) < 60 "
            f"THEN try_cast(substr({expr}, 1, 2) AS BIGINT) * 3600 + try_cast(substr({expr}, 3, 2) AS BIGINT) * 60 "
            f"+ try_cast(substr({expr}, 5, 2) AS BIGINT) END")


def _event_ts() -> str:
    day = f"CAST(floor((epoch_us(recv_ts) + {_OFFSET_US}) / {_DAY_US}) AS BIGINT)"
    return f"to_timestamp(({day} * {_DAY_US} + ({_hhmmss_secs(_t('trade_time'))}) * 1000000 - {_OFFSET_US}) / 1000000.0)"


TICK_DECODE_STREAM_SQL = f"""
SELECT seq, {_t('stock_code')} AS stock_code, real_type, {_event_ts()} AS event_time, recv_ts,
       abs({_int(_t('price'))}) AS price, {_int(_t('net_change'))} AS net_change,
       {_dec(_t('change_rate'), 10, 2)} AS change_rate,
       abs({_int(_t('best_ask'))}) AS best_ask, abs({_int(_t('best_bid'))}) AS best_bid,
       abs({_int(_t('volume'))}) AS qty,
       CASE WHEN starts_with({_t('volume')}, '+') THEN 'buy' WHEN starts_with({_t('volume')}, '-') THEN 'sell' END
           AS side,
       {_int(_t('cum_volume'))} AS cum_volume, abs({_int(_t('open_price'))}) AS open_price,
       abs({_int(_t('high_price'))}) AS high_price, abs({_int(_t('low_price'))}) AS low_price
FROM ticks WHERE real_type IN ('주식체결', '주식우선호가')
"""

MARKET_STATUS_STREAM_SQL = f"""
SELECT seq, recv_ts, {_t('market_phase')} AS phase, {_event_ts()} AS status_time,
       CAST({_hhmmss_secs(_t('time_to_open'))} AS INTEGER) AS seconds_to_open
FROM ticks WHERE real_type = '장시작시간'
"""

STREAM_DAILY_BARS_SQL = _TRADES + """
SELECT stock_code, dt,
       first(price ORDER BY event_us, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY event_us, seq) AS close_price,
       sum(qty)::BIGINT AS volume, sum(price * qty)::BIGINT AS trading_value, count(*)::BIGINT AS trade_count
FROM tr WHERE epoch_us(recv_ts) - event_us <= 14400000000
GROUP BY stock_code, dt
"""

STREAM_MINUTE_BARS_SQL = _TRADES + """
SELECT stock_code,
       to_timestamp((CAST(floor((event_us + 32400000000) / 300000000) * 300000000 - 32400000000 AS BIGINT)) / 1000000.0)
           AS bar_start,
       first(price ORDER BY event_us, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY event_us, seq) AS close_price,
       sum(qty)::BIGINT AS volume, count(*)::BIGINT AS trade_count
FROM tr WHERE epoch_us(recv_ts) - event_us <= 600000000
GROUP BY 1, 2
"""


LOCATE_SECTION_SQL = """
WITH pages AS (
    SELECT doc_id, rcp_no, regexp_extract(body, '(?s)<head>(.*?)</head>', 1) AS head
    FROM filing_docs WHERE kind = 'main'
),
marked AS (
    SELECT *, CASE WHEN contains(head, '연결재무제표",') THEN '연결재무제표",'
                   WHEN contains(head, '연 결 재 무 제 표",') THEN '연 결 재 무 제 표",'
                   WHEN contains(head, '재무제표",') THEN '재무제표",'
                   WHEN contains(head, '재 무 제 표",') THEN '재 무 제 표",' END AS m
    FROM pages
)
SELECT doc_id, rcp_no, CASE WHEN m IS NOT NULL THEN left(m, length(m) - 2) END AS marker,
       CASE WHEN m IS NOT NULL THEN split_part(head, m, 2) END AS section,
       CASE WHEN m IS NULL THEN 'no_section' ELSE 'ok' END AS status
FROM marked
"""

VIEWER_REFERENCE_SQL = """
WITH sections AS (""" + LOCATE_SECTION_SQL + """),
calls AS (
    SELECT doc_id, rcp_no, section, split_part(section, 'cnt++', 1) AS before FROM sections
),
parts AS (
    SELECT *, contains(before, 'viewDoc(') AS has_call,
           list_transform(string_split(split_part(split_part(before, 'viewDoc(', 2), ')', 1), ', '),
                          lambda p: substr(p, 2, length(p) - 2)) AS pieces
    FROM calls
),
fields AS (
    SELECT doc_id, rcp_no, section,
           CASE WHEN section IS NOT NULL AND has_call THEN pieces[1] END AS rcp_ref,
           CASE WHEN section IS NOT NULL AND has_call THEN pieces[2] END AS dcm_no,
           CASE WHEN section IS NOT NULL AND has_call THEN pieces[3] END AS ele_id,
           CASE WHEN section IS NOT NULL AND has_call THEN pieces[4] END AS "offset",
           CASE WHEN section IS NOT NULL AND has_call THEN pieces[5] END AS length
    FROM parts
)
SELECT doc_id, rcp_no, rcp_ref, dcm_no, ele_id, "offset", length,
       'https://filings.example.invalid/viewer.do?rcpNo=' || rcp_ref || '&dcmNo=' || dcm_no || '&eleId=' || ele_id
           AS viewer_url,
       CASE WHEN section IS NULL THEN 'no_section' WHEN rcp_ref IS NULL THEN 'no_call' ELSE 'ok' END AS status
FROM fields
"""

LOCATE_BALANCE_SHEET_SQL = """
WITH pages AS (
    SELECT doc_id, rcp_no, regexp_extract(body, '(?s)<body>(.*?)</body>', 1) AS b
    FROM filing_docs WHERE kind = 'viewer'
),
marked AS (
    SELECT *, CASE WHEN contains(b, '재 무 상 태 표') THEN '재 무 상 태 표'
                   WHEN contains(b, '재무상태표') THEN '재무상태표' END AS marker
    FROM pages
),
frag AS (
    SELECT *, CASE WHEN marker IS NOT NULL THEN split_part(b, marker, 2) END AS fragment FROM marked
)
SELECT doc_id, rcp_no, marker,
       CASE WHEN regexp_matches(fragment, '<\\w+[^>]*\\balign\\s*=\\s*["'']?RIGHT\\b')
            THEN trim(regexp_replace(regexp_extract(fragment,
                     '(?s)<\\w+[^>]*\\balign\\s*=\\s*["'']?RIGHT\\b["'']?[^>]*>(.*?)</', 1), '<[^>]*>', '', 'g'),
                      ' ' || chr(9) || chr(13) || chr(10)) END AS unit_text,
       CASE WHEN marker IS NOT NULL THEN CAST(len(regexp_extract_all(fragment, '(?i)<table\\b')) AS INTEGER) END
           AS n_tables,
       CASE WHEN marker IS NULL THEN 'no_marker'
            WHEN len(regexp_extract_all(fragment, '(?i)<table\\b')) >= 2 THEN 'ok' ELSE 'no_table' END AS status
FROM frag
"""


# The database round trip and the partitioned table scan return the daily bar table.
DAILY_BARS_TO_DATABASE_SQL = DAILY_BAR_LOAD_SQL
DATABASE_TABLE_SCAN_SQL = DAILY_BAR_LOAD_SQL


RATIO_ROW_CELLS_SQL = r"""
WITH pages AS (
    SELECT doc_id, stock_code,
           regexp_extract(body,
               '(?is)<tr\b[^>]*\bid\s*=\s*(?:"grid_r10"[^>]*|''grid_r10''[^>]*|grid_r10(?:[\s/][^>]*)?)>(.*?)</tr\s*>', 1)
               AS row_html,
           regexp_matches(body, '(?is)<tr\b[^>]*\bid\s*=\s*(?:"grid_r10"|''grid_r10''|grid_r10[\s/>])') AS found
    FROM filing_docs WHERE kind = 'ratio'
),
lists AS (
    SELECT doc_id, stock_code, regexp_extract_all(row_html, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS tds
    FROM pages WHERE found
),
cells AS (
    SELECT doc_id, stock_code, unnest(tds) AS raw, unnest(generate_series(1, len(tds))) AS cell_no FROM lists
),
texts AS (
    SELECT doc_id, stock_code, cell_no,
           trim(replace(replace(replace(replace(replace(replace(regexp_replace(raw, '<[^>]*>', '', 'g'),
                '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
                ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS t
    FROM cells
)
SELECT doc_id, stock_code, CAST(cell_no AS INTEGER) AS cell_no, nullif(t, '') AS cell_text, 'ok' AS status FROM texts
UNION ALL
SELECT doc_id, stock_code, 0, NULL, 'missing' FROM pages WHERE NOT found
"""


def _size(expr: str) -> str:
    return f"abs({_int(expr)})"


_ORDERS = f"""
notices AS (
    SELECT seq, {_t('account_no')} AS account_no, {_t('order_no')} AS order_no,
           nullif(regexp_replace({_t('stock_code')}, '^A', ''), '') AS stock_code, {_t('side')} AS side,
           {_int(_t('order_qty'))} AS order_qty,
           CASE WHEN {_t('order_status')} = '체결' AND {_size(_t('fill_price'))} IS NOT NULL AND {_int(_t('filled_qty'))} > 0
                THEN {_int(_t('filled_qty'))} END AS total,
           {_size(_t('fill_price'))} AS price
    FROM order_notices WHERE {_t('gubun')} = '0' AND {_t('order_no')} <> ''
),
first_notices AS (
    SELECT * FROM notices QUALIFY row_number() OVER (PARTITION BY account_no, order_no ORDER BY seq) = 1
),
fills AS (
    SELECT * FROM notices WHERE total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_no, order_no, total ORDER BY seq) = 1
),
steps AS (
    SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY account_no, order_no ORDER BY total) AS quantity FROM fills
),
filled AS (
    SELECT account_no, order_no, max(total) AS filled_qty, count(*) AS n_fills,
           CAST(sum(quantity * price) AS BIGINT) AS fill_amount
    FROM steps GROUP BY ALL
),
orders AS (
    SELECT f.account_no, f.order_no, f.stock_code, f.side, f.order_qty, coalesce(s.filled_qty, 0) AS filled_qty,
           f.order_qty - coalesce(s.filled_qty, 0) AS open_qty, coalesce(s.n_fills, 0) AS n_fills,
           coalesce(s.fill_amount, 0) AS fill_amount, s.fill_amount / s.filled_qty AS avg_price
    FROM first_notices f LEFT JOIN filled s USING (account_no, order_no)
)"""

ORDER_EXECUTION_LIST_SQL = f"WITH {_ORDERS} SELECT * FROM orders"

ACCOUNT_PROFIT_SQL = _DAILY_BARS + f""",
{_ORDERS},
closes AS (SELECT stock_code, abs(arg_max(close_price, dt)) AS last_close FROM daily_bars GROUP BY ALL),
totals AS (
    SELECT account_no, stock_code,
           CAST(coalesce(sum(filled_qty) FILTER (side = '+매수'), 0) AS BIGINT) AS bought_qty,
           CAST(coalesce(sum(fill_amount) FILTER (side = '+매수'), 0) AS BIGINT) AS bought_amount,
           CAST(coalesce(sum(filled_qty) FILTER (side = '-매도'), 0) AS BIGINT) AS sold_qty,
           CAST(coalesce(sum(fill_amount) FILTER (side = '-매도'), 0) AS BIGINT) AS sold_amount
    FROM orders WHERE n_fills > 0 AND stock_code IS NOT NULL AND side IN ('+매수', '-매도') GROUP BY ALL
)
SELECT t.*, bought_qty - sold_qty AS net_qty, last_close,
       sold_amount - bought_amount + (bought_qty - sold_qty) * last_close AS profit
FROM totals t LEFT JOIN closes USING (stock_code)
"""

_QUOTES = f"""
quotes AS (
    SELECT seq, {_t('stock_code')} AS stock_code,
           CASE WHEN regexp_full_match({_t('dt')}, '[0-9]{{8}}') THEN CAST(try_strptime({_t('dt')}, '%Y%m%d') AS DATE) END AS dt,
           {", ".join(f"{_size(f'coalesce(nullif({_t(c)}, {chr(39) * 2}), {chr(39)}0{chr(39)})')} AS {c}" for c in ("open_price", "high_price", "low_price", "close_price", "volume"))},
           {_t('change_rate')} AS change_rate, {_t('trading_value')} AS trading_value
    FROM quote_feed
),
daily_quotes AS (
    SELECT * EXCLUDE (seq) FROM quotes
    WHERE stock_code <> '' AND dt IS NOT NULL AND open_price + high_price + low_price + close_price + volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, dt ORDER BY seq DESC) = 1
)"""

DAILY_QUOTE_LOAD_SQL = f"WITH {_QUOTES} SELECT * FROM daily_quotes"

FX_SENSITIVITY_SQL = _DAILY_BARS + """,
rates AS (SELECT dt, avg(close) AS c FROM series_quotes WHERE series = 'FX00_000' GROUP BY dt HAVING avg(close) <> 0),
rate_returns AS (SELECT dt, c / lag(c) OVER (ORDER BY dt) - 1 AS x FROM rates),
own_returns AS (
    SELECT stock_code, dt, abs(close_price) / lag(abs(close_price)) OVER (PARTITION BY stock_code ORDER BY dt) - 1 AS y
    FROM daily_bars WHERE close_price <> 0
)
SELECT stock_code, count(*) AS n_days,
       CASE WHEN count(*) > 1 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation,
       CASE WHEN count(*) > 1 AND var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS beta
FROM own_returns JOIN rate_returns USING (dt) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY stock_code
"""

BAR_COVERAGE_AUDIT_SQL = _DAILY_BARS + f""",
newest AS (
    SELECT * FROM market_lists QUALIFY rank() OVER (PARTITION BY market_type ORDER BY snapshot_date DESC) = 1
),
tokens AS (SELECT {_t('market_type')} AS market_type, unnest(string_split(code_list, ';')[:-2]) AS token FROM newest),
universe AS (SELECT DISTINCT market_type, {_t('token')} AS stock_code FROM tokens WHERE {_t('token')} <> ''),
days AS (SELECT DISTINCT market_type, dt FROM daily_bars),
own AS (
    SELECT market_type, stock_code, count(b.dt) AS n_bars, min(b.dt) AS first_dt, max(b.dt) AS last_dt
    FROM universe LEFT JOIN daily_bars b USING (market_type, stock_code) GROUP BY ALL
),
counted AS (
    SELECT o.*, count(d.dt) FILTER (d.dt BETWEEN first_dt AND last_dt) AS n_between,
           count(d.dt) FILTER (last_dt IS NULL OR d.dt > last_dt) AS n_behind
    FROM own o LEFT JOIN days d USING (market_type) GROUP BY ALL
)
SELECT market_type, stock_code, n_bars, first_dt, last_dt, n_between - n_bars AS n_missing, n_behind,
       CASE WHEN n_bars = 0 THEN 'no_bars' WHEN n_behind > 0 THEN 'behind' WHEN n_between > n_bars THEN 'gaps'
               ELSE 'complete' END AS status
FROM counted
"""

TRADE_SPREAD_REPORT_SQL = f"""
WITH records AS (
    SELECT {_t('stock_code')} AS stock_code, CAST(to_timestamp(epoch(recv_ts)) AT TIME ZONE 'Asia/Seoul' AS DATE) AS dt,
           recv_ts, seq, {_t('real_type')} AS kind, {_size(_t('price'))} AS price, {_size(_t('volume'))} AS volume,
           {_size(_t('best_ask'))} AS ask, {_size(_t('best_bid'))} AS bid
    FROM ticks
),
kept AS (
    SELECT *, kind = '주식체결' AS trade, CASE WHEN kind = '주식우선호가' THEN {{'ask': ask, 'bid': bid}} END AS quote FROM records
    WHERE (kind = '주식체결' AND price IS NOT NULL AND volume IS NOT NULL) OR (kind = '주식우선호가' AND 0 < bid AND bid < ask)
),
matched AS (
    SELECT *, last_value(quote IGNORE NULLS) OVER (PARTITION BY stock_code, dt ORDER BY recv_ts, seq) AS q FROM kept
)
SELECT stock_code, dt, count(*) AS n_trades, count(q) AS n_quoted, count(*) FILTER (price >= q.ask) AS n_at_ask,
       count(*) FILTER (price <= q.bid) AS n_at_bid,
       avg(20000 * abs(price - (q.ask + q.bid) / 2) / ((q.ask + q.bid) / 2)) AS avg_spread_bp
FROM matched WHERE trade GROUP BY ALL
"""

RULE_SIGNAL_STREAM_SQL = f"""
WITH rules AS (
    SELECT msg_id AS rule_id, {_t('stock_code')} AS code, {_t('kind')} AS side, recv_ts AS since, limit_price, quantity
    FROM raw_messages WHERE {_t('source')} = 'rule'
    QUALIFY row_number() OVER (PARTITION BY code, side, since ORDER BY rule_id DESC) = 1
),
asked AS (
    SELECT seq, {_t('stock_code')} AS stock_code, recv_ts, abs({_int(_t('price'))}) AS price, side
    FROM ticks CROSS JOIN (VALUES ('buy'), ('sell')) sides(side) WHERE real_type = '주식체결'
)
SELECT seq, a.side, rule_id, stock_code, recv_ts, price, quantity
FROM asked a ASOF JOIN rules r ON a.stock_code = r.code AND a.side = r.side AND a.recv_ts >= r.since
WHERE quantity > 0 AND CASE a.side WHEN 'buy' THEN price < limit_price ELSE price > limit_price END
"""


def _pushed(field_id: int) -> str:
    return _t(f"list_filter(fields, lambda x: x.field_id = {field_id})[-1].value")


def _decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({expr} AS DOUBLE) END"


PUSH_RECORD_DECODE_SQL = f"""
SELECT msg_id, recv_ts, {_t('kind')} AS kind, {_t('stock_code')} AS stock_code, nullif({_pushed(20)}, '') AS trade_time,
       abs({_int(_pushed(10))}) AS price, {_int(_pushed(11))} AS net_change, {_decimal(_pushed(12))} AS change_rate,
       abs({_int(_pushed(27))}) AS best_ask, abs({_int(_pushed(28))}) AS best_bid, {_int(_pushed(15))} AS volume,
       {_int(_pushed(13))} AS cum_volume, {_int(_pushed(14))} AS cum_value, abs({_int(_pushed(16))}) AS open_price,
       abs({_int(_pushed(17))}) AS high_price, abs({_int(_pushed(18))}) AS low_price,
       nullif({_pushed(25)}, '') AS change_sign, {_int(_pushed(26))} AS volume_change, {_int(_pushed(29))} AS value_change,
       {_decimal(_pushed(30))} AS volume_ratio, {_decimal(_pushed(31))} AS turnover_rate, {_int(_pushed(32))} AS trade_cost,
       {_decimal(_pushed(228))} AS trade_strength, {_int(_pushed(311))} AS market_cap,
       nullif({_pushed(290)}, '') AS session_type, {_decimal(_pushed(691))} AS ko_proximity,
       nullif({_pushed(567)}, '') AS upper_limit_time, nullif({_pushed(568)}, '') AS lower_limit_time,
       nullif({_pushed(215)}, '') AS market_phase, nullif({_pushed(214)}, '') AS time_to_open
FROM raw_messages WHERE {_t('source')} = 'push'
"""


def _page_number(name: str) -> str:
    """A number of a page's row: 0 if left out; blank gives 0 in minute bars, whose numbers lose their sign."""
    text = _t(f"bar.{name}")
    if name == "volume":
        text = f"CASE WHEN {_t('bar.close_price')} = '0' THEN '0' ELSE {text} END"
    number = f"CASE WHEN minute AND ({text}) = '' THEN 0 WHEN minute THEN abs({_int(f'({text})')}) ELSE {_int(f'({text})')} END"
    return f"CASE WHEN bar IS NULL THEN NULL WHEN ({text}) IS NULL THEN 0 ELSE {number} END"


CHART_PAGE_LOAD_SQL = f"""
WITH pages AS (
    SELECT msg_id, {_t('kind')} AS kind, {_t('head.stock_code')} AS stock_code, {_t('market_type')} AS market_type, rows
    FROM raw_messages WHERE {_t('source')} = 'chart'
),
bars AS (
    SELECT * EXCLUDE (rows), kind LIKE '%min' AS minute, unnest(rows) AS bar, generate_subscripts(rows, 1) AS pos FROM pages
    WHERE kind IN ('day', 'week', 'month', '5min', '30min') AND stock_code <> '' AND length(stock_code) <= 20
          AND coalesce(length(market_type), 0) <= 2 AND len(rows) > 0
),
typed AS (
    SELECT msg_id, pos, minute, kind, stock_code, {_t('bar.time')} AS bar_time, market_type, {_page_number('open_price')} AS open_price,
           {_page_number('high_price')} AS high_price, {_page_number('low_price')} AS low_price,
           {_page_number('close_price')} AS close_price, {_page_number('volume')} AS volume,
           CASE WHEN NOT minute THEN {_page_number('trading_value')} END AS trading_value
    FROM bars
)
SELECT * EXCLUDE (msg_id, pos, minute) FROM typed
WHERE CASE WHEN minute THEN regexp_full_match(bar_time, '[0-9]{{14}}') AND try_strptime(bar_time, '%Y%m%d%H%M%S') IS NOT NULL
           ELSE regexp_full_match(bar_time, '[0-9]{{8}}') AND try_strptime(bar_time, '%Y%m%d') IS NOT NULL END
      AND open_price + high_price + low_price + close_price + volume IS NOT NULL AND (minute OR trading_value IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY kind, stock_code, bar_time ORDER BY msg_id DESC, pos DESC) = 1
"""

VALUATION_HISTORY_SQL = _DAILY_BARS + f""",
fundamentals AS (
    {_fund_typed(True)}
    SELECT stock_code, run_date, earnings_per_share, bookvalue_per_share FROM kept
    QUALIFY row_number() OVER (PARTITION BY stock_code, run_date ORDER BY seq DESC) = 1
)
SELECT b.stock_code, b.dt, f.run_date, abs(b.close_price) AS close_price, earnings_per_share, bookvalue_per_share,
       abs(b.close_price)::DOUBLE / nullif(earnings_per_share, 0) AS per, abs(b.close_price)::DOUBLE / nullif(bookvalue_per_share, 0) AS pbr
FROM daily_bars b ASOF JOIN fundamentals f ON b.stock_code = f.stock_code AND b.dt >= f.run_date
WHERE b.close_price <> 0
"""
