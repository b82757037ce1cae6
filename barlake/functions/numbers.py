"""Number parsing for feed strings.

Feed numbers are text with optional signs.  Depending on the table the
sign is kept, dropped (magnitude) or stripped the way the broker client
does.  Every parser returns NULL instead of failing, so a caller can turn
NULL into a reject reason; ANSI casts would abort the whole job instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.text import clean_text

# An integer with at most one leading sign.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal with at most one leading sign (no exponent, no words).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _trimmed(c) -> Column:
    return clean_text(F.col(c) if isinstance(c, str) else c)


def signed_int(c) -> Column:
    """Integer with its sign kept; NULL when blank or not an integer."""
    t = _trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def magnitude(c) -> Column:
    """Absolute value of a signed integer; the sign only shows direction."""
    return F.abs(signed_int(c))


def abs_number(c) -> Column:
    """Blank gives 0, otherwise the absolute integer value (NULL if bad)."""
    t = _trimmed(c)
    return F.when(t == "", F.lit(0).cast("bigint")).otherwise(magnitude(t))


def signed_double(c) -> Column:
    """Signed decimal text as double; NULL when blank or unparsable."""
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def decimal_number(c, precision: int = 10, scale: int = 2) -> Column:
    """Signed decimal text as ``decimal(precision, scale)``."""
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def _parse_unsigned_body(body: Column, kind: str) -> Column:
    if kind == "bigint":
        return F.when(body.rlike(r"^\+?[0-9]+$"), body.try_cast("bigint"))
    return F.when(body.rlike(r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)$"), body.try_cast("double"))


def unsigned_number(c, kind: str = "bigint") -> Column:
    """The broker client's number rule.

    Blank gives 0.  Otherwise all leading ``+`` characters are removed, then
    all leading ``-`` characters, and the rest parses as ``kind`` (``bigint``
    or ``double``).  So ``'-30'`` gives 30 and ``'+-5'`` gives 5: the sign is
    lost.  NULL means the text did not parse.
    """
    t = _trimmed(c)
    body = F.ltrim(F.ltrim(t, F.lit("+")), F.lit("-"))
    zero = F.lit(0).cast(kind)
    return F.when(t == "", zero).otherwise(_parse_unsigned_body(body, kind))


def keep_sign_number(c, kind: str = "bigint") -> Column:
    """Like :func:`unsigned_number` but a leading ``-`` (after any ``+``) stays.

    ``'+-5'`` gives -5 and ``'-30'`` gives -30, so losses stay losses.
    """
    t = _trimmed(c)
    after_plus = F.ltrim(t, F.lit("+"))
    negative = after_plus.startswith("-")
    body = F.ltrim(after_plus, F.lit("-"))
    value = _parse_unsigned_body(body, kind)
    zero = F.lit(0).cast(kind)
    return F.when(t == "", zero).otherwise(F.when(negative, -value).otherwise(value))
