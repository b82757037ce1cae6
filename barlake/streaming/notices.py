"""Order-notice streams: routing by notice type and per-code position state."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from barlake.functions import clean_text
from barlake.operators.orders import BUY, SELL

# The state machine runs in Python workers; ship this module's code with
# the task so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Notice types: order or fill, stock balance, derivative balance.
ROUTES = {"0": "order_fill", "1": "stock_balance", "4": "derivative_balance"}
OTHER_ROUTE = "other"


def route_notices(stream: DataFrame) -> DataFrame:
    """Label every notice with its route; the remaining fields are trimmed."""
    g = clean_text("gubun")
    route = F.lit(OTHER_ROUTE)
    for code, name in reversed(list(ROUTES.items())):
        route = F.when(g == code, name).otherwise(route)
    return stream.select(
        "seq", route.alias("route"), "recv_ts",
        clean_text("stock_code").alias("stock_code"), clean_text("side").alias("side"),
        clean_text("unfilled").alias("unfilled"), clean_text("price").alias("price"),
    )


def order_fills(stream: DataFrame) -> DataFrame:
    """Order and fill notices keyed by code (trimmed, leading ``A`` removed)."""
    code = F.regexp_replace(clean_text("stock_code"), "^A", "")
    return stream.where(clean_text("gubun") == "0").select(
        "seq", "recv_ts", code.alias("code"), clean_text("side").alias("side"),
        clean_text("unfilled").alias("unfilled"),
    )


def step(held: bool, pending: bool, code: str, side: str, unfilled) -> tuple[str, bool, bool]:
    """One notice through the fill state machine: (action, held, pending)."""
    if code in ("", "0") or code is None:
        return "reject", held, pending
    if unfilled is None or unfilled == "":
        return "ignore", held, pending
    if not held:
        if unfilled == "0":
            return "open_filled", True, pending
        return "open_partial", True, True
    if side == BUY:
        if pending and unfilled != "0":
            return "keep_buying", held, pending
        if pending:
            return "buy_complete", held, False
        return "rebuy", held, pending
    if side == SELL:
        if unfilled == "0":
            return "close", False, False
        return "partial_sell", True, True
    return "ignore", held, pending


POSITION_SCHEMA = "seq long, code string, action string, held boolean, pending boolean, stale boolean"
STATE_SCHEMA = "held boolean, pending boolean, last_us long, last_seq long"


def _track(key, batches, state):
    import pandas as pd

    code = key[0]
    if state.exists:
        held, pending, last_us, last_seq = state.get
    else:
        held, pending, last_us, last_seq = False, False, None, None
    frames = list(batches)
    pdf = pd.concat(frames) if frames else pd.DataFrame(columns=["seq", "recv_us", "side", "unfilled"])
    pdf = pdf.sort_values(["recv_us", "seq"], kind="stable")
    out = []
    for seq, recv_us, side, unfilled in zip(pdf["seq"], pdf["recv_us"], pdf["side"], pdf["unfilled"]):
        seq, recv_us = int(seq), int(recv_us)
        stale = last_us is not None and (recv_us, seq) < (last_us, last_seq)
        action, held, pending = step(held, pending, code, side, unfilled)
        out.append((seq, code, action, held, pending, stale))
        if not stale:
            last_us, last_seq = recv_us, seq
    state.update((held, pending, last_us, last_seq))
    yield pd.DataFrame(out, columns=["seq", "code", "action", "held", "pending", "stale"])


def track_positions(fills: DataFrame) -> DataFrame:
    """Per-code (held, pending) state and the action each notice triggers.

    Within a micro-batch a code's notices are processed by (recv_ts, seq).
    State is kept across batches without timeout (open positions never
    expire) and resumes from the checkpoint after a restart.  A notice
    older than the last one the state has seen is still applied but
    flagged ``stale``.
    """
    keyed = fills.select("seq", "code", F.unix_micros("recv_ts").alias("recv_us"), "side", "unfilled")
    return keyed.groupBy("code").applyInPandasWithState(
        _track, POSITION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
