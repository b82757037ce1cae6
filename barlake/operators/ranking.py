"""Ordering helpers that do not funnel a table or a group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` (a total order), per ``partition_by`` group.

    A window would sort a whole group (or, unpartitioned, the whole table)
    in a single task.  Here rows are range-partitioned on (group, order),
    so a large group is split over several ranges that are sorted in
    parallel; each range numbers its rows locally, and the row counts per
    (range, group) - at most ranges x groups rows - give each range its
    offset within the group.  The ranged rows are written once (a
    checkpoint): range bounds come from a sample, and both uses must see the
    same ones.
    """
    groups = list(partition_by or [])
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *groups).orderBy(*order))
    )
    counts = local.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if not groups:
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *groups, F.sum("_n").over(before).alias("_off"))
    if not groups:
        offsets = F.broadcast(offsets)
    return (
        local.join(offsets, ["_pid", *groups])
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_off")
    )


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` numbered 1..n (a top-k: each task keeps n)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
