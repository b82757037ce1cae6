"""Order-fill positions over a whole notice table, split so no code is one task.

A notice moves a code's state (held, pending) - four possible states - to a
new one, so its effect is a map from 4 states to 4 states, and maps compose
associatively.  The batch job therefore never replays a code's whole history
in one place:

1. notices are ranked per code by (recv_ts, seq) with the range-partitioned
   rank (a hot code is spread over many ranges);
2. each block of ``block_rows`` consecutive notices is reduced to its
   composed map (a JVM-side fold over a bounded, sorted list);
3. the state at the start of each block comes from the same procedure
   applied to the block maps, recursively, until one block per code remains;
4. each block is replayed from its start state (a bounded loop per block).

The result equals processing each code's notices one by one.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.ranking import global_rank
from barlake.streaming.notices import BUY, SELL

# The block replay runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# States are numbered 2 * held + pending: 0 idle, 1 pending only, 2 held, 3 held and pending.
STATES = ((False, False), (False, True), (True, False), (True, True))


def _state(held: bool, pending: bool) -> Column:
    return F.lit(2 * int(held) + int(pending))


def _result(action: str, state: Column) -> Column:
    return F.struct(F.lit(action).alias("a"), state.alias("s"))


def transition(held: bool, pending: bool) -> tuple[Column, Column]:
    """(action, next state) of a notice in the given state, as column expressions."""
    code, side, u = F.col("code"), F.col("side"), F.col("unfilled")
    same = _state(held, pending)
    rules = F.when(code.isNull() | code.isin("", "0"), _result("reject", same))
    rules = rules.when(u.isNull() | (u == ""), _result("ignore", same))
    if not held:
        rules = rules.when(u == "0", _result("open_filled", _state(True, pending)))
        rules = rules.otherwise(_result("open_partial", _state(True, True)))
    else:
        if pending:
            rules = rules.when((side == BUY) & (u != "0"), _result("keep_buying", same))
            rules = rules.when(side == BUY, _result("buy_complete", _state(held, False)))
        else:
            rules = rules.when(side == BUY, _result("rebuy", same))
        rules = rules.when((side == SELL) & (u == "0"), _result("close", _state(False, False)))
        rules = rules.when(side == SELL, _result("partial_sell", _state(True, True)))
        rules = rules.otherwise(_result("ignore", same))
    return rules["a"], rules["s"]


def _compose(sorted_maps: Column) -> Column:
    """Fold a list of maps (in order) into the map of the whole list."""
    identity = F.array(*[F.lit(i) for i in range(4)])
    return F.aggregate(
        sorted_maps, identity, lambda acc, x: F.transform(acc, lambda s: F.element_at(x["m"], s + 1))
    )


def _replay(key, pdf):
    import pandas as pd

    pdf = pdf.sort_values("idx")
    state = int(pdf["block_start"].iloc[0])
    starts = []
    for m in pdf["m"]:
        starts.append(state)
        state = int(m[state])
    return pd.DataFrame({"code": pdf["code"].values, "idx": pdf["idx"].values, "start": starts})


def prefix_states(elements: DataFrame, block_rows: int) -> DataFrame:
    """State before each element, given ``code``, dense ``idx`` (0..) and map ``m``.

    Every code starts idle.  Recurses over block maps while any code has
    more than one block; each level shrinks the data by ``block_rows``.
    """
    blocks = elements.withColumn("blk", F.floor(F.col("idx") / block_rows).cast("long"))
    maps = blocks.groupBy("code", "blk").agg(
        _compose(F.array_sort(F.collect_list(F.struct("idx", "m")))).alias("m")
    )
    if maps.where(F.col("blk") > 0).isEmpty():
        starts = maps.select("code", "blk", F.lit(0).cast("int").alias("block_start"))
    else:
        upper = prefix_states(maps.select("code", F.col("blk").alias("idx"), "m"), block_rows)
        starts = upper.select("code", F.col("idx").alias("blk"), F.col("start").cast("int").alias("block_start"))
    with_start = blocks.join(starts, ["code", "blk"])
    return with_start.groupBy("code", "blk").applyInPandas(
        _replay, "code string, idx long, start int"
    )


def track_positions_batch(fills: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Action and state after each notice, per code in (recv_ts, seq) order."""
    trans = [transition(h, p) for h, p in STATES]
    keyed = fills.select(
        "seq", "code",
        F.array(*[s for _, s in trans]).alias("m"),
        F.array(*[a for a, _ in trans]).alias("acts"),
        F.unix_micros("recv_ts").alias("recv_us"),
    )
    ranked = global_rank(keyed, [F.col("recv_us"), F.col("seq")], "r", partition_by=["code"])
    # The ranked notices feed the block maps, the replay and the final join;
    # a reliable checkpoint (in spark.checkpoint.dir) ranks them once and
    # cuts the lineage, so a lost executor does not re-run the ranking.
    elements = ranked.withColumn("idx", (F.col("r") - 1).cast("long")).checkpoint()
    starts = prefix_states(elements.select("code", "idx", "m"), block_rows)
    out = elements.join(starts, ["code", "idx"])
    after = F.element_at("m", F.col("start") + 1)
    return out.select(
        "seq", "code",
        F.element_at("acts", F.col("start") + 1).alias("action"),
        (after >= 2).alias("held"),
        (after % 2 == 1).alias("pending"),
    )
