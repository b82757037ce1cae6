"""Text cleaning for feed fields that arrive as raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed values carry stray spaces and tabs around them.  Spark's one-argument
# trim only removes spaces, so the characters are named explicitly.
_PAD = " \t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip surrounding spaces and tabs; NULL stays NULL."""
    return F.trim(_col(c), F.lit(_PAD))


def blank_to_null(c) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = clean_text(c)
    return F.when(t != "", t)


def split_list(c, sep: str = ";", drop_last: bool = True) -> Column:
    """Split a ``;``-joined code list into an array.

    Broker lists end with a separator, so the last token is always dropped
    when ``drop_last`` is set (also when the list does not end with one).
    """
    parts = F.split(_col(c), sep, -1)
    if drop_last:
        parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return parts


def join_list(c, sep: str = ";") -> Column:
    """Join an array of codes back into a broker list (with the trailing separator)."""
    arr = _col(c)
    return F.when(F.size(arr) > 0, F.concat(F.array_join(arr, sep), F.lit(sep))).otherwise(F.lit(""))


def first_item(c, sep: str = ";") -> Column:
    """First element of a ``;``-joined list (the first code of a subscription)."""
    return F.get(F.split(_col(c), sep, -1), 0)
