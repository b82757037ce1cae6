"""Exchange-time arithmetic.

Feeds stamp receipt in UTC and trade times in exchange local time without
a date.  All conversions here use epoch arithmetic on microseconds, so the
result does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.text import clean_text

# The exchange runs on UTC+9 all year (no daylight saving time).
EXCHANGE_OFFSET_HOURS = 9

_US_PER_SEC = 1_000_000
_US_PER_DAY = 86_400 * _US_PER_SEC


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _offset_us(offset_hours: int) -> int:
    return offset_hours * 3600 * _US_PER_SEC


def parse_yyyymmdd(c) -> Column:
    """Parse 8-digit ``yyyyMMdd`` text into a date; NULL when not a real date."""
    t = clean_text(_c(c))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def hhmmss_seconds(c) -> Column:
    """Seconds since midnight of ``HHmmss`` text; NULL unless six valid digits."""
    t = clean_text(_c(c))
    hh = F.substring(t, 1, 2).cast("int")
    mm = F.substring(t, 3, 2).cast("int")
    ss = F.substring(t, 5, 2).cast("int")
    ok = t.rlike(r"^[0-9]{6}$") & (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(ok, hh * 3600 + mm * 60 + ss)


def local_day_number(ts, offset_hours: int = EXCHANGE_OFFSET_HOURS) -> Column:
    """Days since 1970-01-01 of an instant's exchange-local date."""
    return F.floor((F.unix_micros(_c(ts)) + _offset_us(offset_hours)) / _US_PER_DAY)


def local_date(ts, offset_hours: int = EXCHANGE_OFFSET_HOURS) -> Column:
    """Exchange-local calendar date of an instant."""
    return F.date_from_unix_date(local_day_number(ts, offset_hours).cast("int"))


def _instant(day_number: Column, seconds: Column, offset_hours: int) -> Column:
    micros = (
        day_number.cast("bigint") * _US_PER_DAY
        + seconds.cast("bigint") * _US_PER_SEC
        - _offset_us(offset_hours)
    )
    return F.timestamp_micros(micros.cast("bigint"))


def event_time(recv_ts, trade_time, offset_hours: int = EXCHANGE_OFFSET_HOURS) -> Column:
    """Instant of a trade: the receipt's local date at ``trade_time`` local time."""
    return _instant(local_day_number(recv_ts, offset_hours), hhmmss_seconds(trade_time), offset_hours)


def local_stamp14(c, offset_hours: int = EXCHANGE_OFFSET_HOURS) -> Column:
    """Instant of ``yyyyMMddHHmmss`` exchange-local text; NULL when invalid."""
    t = clean_text(_c(c))
    day = F.unix_date(parse_yyyymmdd(F.substring(t, 1, 8)))
    secs = hhmmss_seconds(F.substring(t, 9, 6))
    return F.when(t.rlike(r"^[0-9]{14}$"), _instant(day, secs, offset_hours))


def format_yyyymmdd(c) -> Column:
    """Format a date as ``yyyyMMdd`` text, the form broker requests take."""
    return F.date_format(_c(c), "yyyyMMdd")


def expiry_month(c) -> Column:
    """The ``yyyyMM`` month of ``yyyyMMdd`` text (its first six characters)."""
    return F.substring(clean_text(_c(c)), 1, 6)
