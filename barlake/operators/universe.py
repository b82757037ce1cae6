"""Collection universe: numbered instrument lists per market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import clean_text, split_list
from barlake.operators.bars import attach_names
from barlake.operators.joins import apply_watchlist, keep_by_prefix

WARRANT_MARKET = "3"


def numbered_codes(lists: DataFrame) -> DataFrame:
    """Per market, the codes of its latest snapshot numbered from 1 in list order.

    Each list row drops its last token (the broker's trailing separator),
    trims tokens and skips empty ones.  Ordinals continue across a market's
    list rows in ``list_id`` order.  Only the per-row token counts pass
    through a window (one row per list row); the codes themselves are
    exploded in parallel and numbered by ``offset + position``.
    """
    newest = lists.groupBy("market_type").agg(F.max("snapshot_date").alias("snapshot_date"))
    current = lists.join(newest, ["market_type", "snapshot_date"], "left_semi")
    tokens = F.filter(
        F.transform(split_list("code_list"), lambda t: F.trim(t, F.lit(" \t"))), lambda t: t != ""
    )
    rows = current.select("market_type", "list_id", tokens.alias("_codes")).withColumn(
        "_n", F.size("_codes")
    )
    w = Window.partitionBy("market_type").orderBy("list_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    exploded = offsets.select("market_type", "_off", F.posexplode("_codes").alias("_pos", "stock_code"))
    return exploded.select(
        clean_text("market_type").alias("market_type"),
        (F.col("_off") + F.col("_pos") + 1).cast("int").alias("ordinal"),
        "stock_code",
    )


def instrument_universe(
    lists: DataFrame,
    instruments: DataFrame,
    prefixes: list[str],
    token: str,
    resume_from: int = 1,
    watchlist=(),
) -> DataFrame:
    """Numbered universe with names, the warrant name filter, resume point and watchlist.

    Ordinals are assigned before any filter.  Names are trimmed; a code
    missing from the master has no name.  In the warrant market only,
    a code stays when its name starts with one of ``prefixes`` and contains
    ``token``; other markets pass.
    """
    named = attach_names(numbered_codes(lists), instruments, blank_as_null=False)
    name_ok = keep_by_prefix(named, "stock_name", prefixes, token)
    kept = named.where((F.col("market_type") != WARRANT_MARKET) | F.coalesce(name_ok, F.lit(False)))
    kept = kept.where(F.col("ordinal") >= resume_from)
    kept = apply_watchlist(kept, watchlist)
    return kept.select("market_type", "ordinal", "stock_code", "stock_name")
