"""Bar table store on Parquet: routed, time-partitioned, upserted.

A bar table is one Parquet dataset partitioned by ``target_table`` (the
per-market table name) and a time column (year, or interval and month for
minute bars).  A load:

1. quarantines rejected feed rows with their reason,
2. merges the batch into the touched partitions only (batch partitions
   plus partitions holding keys the batch replaces), the highest ``seq``
   per key winning, so loading the same feed twice changes nothing,
3. stages the merged partitions, then swaps them in with dynamic
   partition overwrite.  Untouched partitions are not rewritten.  A first
   load, which reads nothing from the table, writes it directly.

Staging cuts the lineage: the overwrite reads the staged copy, never the
table it replaces.  Single writer per table; not atomic across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.bars import latest_per_key

# Per-market table suffixes of the routed bar tables; any other market code
# goes to the catch-all "info" table.
MARKET_TABLES = {
    "0": "kospi",
    "10": "kosdaq",
    "3": "elw",
    "8": "etf",
    "30": "kotc",
    "50": "konex",
}
CATCH_ALL = "info"


def market_suffix(market_type) -> Column:
    m = F.col(market_type) if isinstance(market_type, str) else market_type
    mapping = F.create_map(*[F.lit(x) for kv in MARKET_TABLES.items() for x in kv])
    return F.coalesce(mapping[m], F.lit(CATCH_ALL))


def target_table(period: str, market_type="market_type") -> Column:
    """``stock_{period}_{market}`` for the market's table, ``..._info`` otherwise."""
    return F.concat(F.lit(f"stock_{period}_"), market_suffix(market_type))


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``; a job cannot run without
    one because staged data must survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/barlake/{job}/{uuid.uuid4().hex}"


def balanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Ask AQE to size the write: small table partitions are coalesced into
    few files, and a partition holding a large share of the rows is split
    over several tasks (``rebalance`` hint)."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing lies there; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _overwrite(spark: SparkSession, rows: DataFrame, path: str, partition_cols: list[str], table: str | None) -> None:
    """Replace the partitions that ``rows`` touch, through the declared ``table`` over ``path`` if there is one."""
    if table is None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
        return
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def swap_partitions(
    spark: SparkSession, path: str, rows: DataFrame, touched: DataFrame, partition_cols: list[str], staging: str,
    table: str | None = None,
) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions of the table at ``path``.

    The rows are staged first, since they may come from the table itself.  A
    touched partition that is left without rows is overwritten with none.
    """
    balanced(rows, partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    emptied = touched.exceptAll(staged.select(*partition_cols).distinct()).collect()
    _overwrite(spark, staged, path, partition_cols, table)
    for values in emptied:
        folder = "/".join(f"{c}={values[c]}" for c in partition_cols)
        staged.drop(*partition_cols).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    partition_cols: list[str],
    set_by_key: tuple[str, ...] = (),
    order_col: str = "seq",
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the table read back.

    Touched partitions are those of the batch and those that hold a key of the
    batch, which may lie elsewhere when, say, an instrument changed its
    market.  ``set_by_key`` names the partition columns that follow from the
    key; only partitions with the batch's values of these are searched.
    ``merge(old, batch)`` gives the new rows of the touched partitions; by
    default the highest ``order_col`` per key wins.  ``table`` names a declared table
    over ``path``; rows are then written through it, under its types and length limits.
    """
    merge = merge or (lambda old, new: latest_per_key(old.select(*new.columns).unionByName(new), keys, order_col))
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    existing = spark.table(table) if table else read_if_exists(spark, path)
    batch = latest_per_key(batch, keys, order_col)
    if table and existing.isEmpty():
        _overwrite(spark, balanced(batch, partition_cols), path, partition_cols, table)
        return spark.table(table)
    if existing is None:
        # Nothing is read from the target, so the rows go straight in.
        balanced(batch, partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
        return spark.read.parquet(path)
    batch.write.parquet(f"{staging}/batch")
    batch = spark.read.schema(batch.schema).parquet(f"{staging}/batch")
    if not partition_cols:
        merge(existing, batch).write.parquet(f"{staging}/merged")
        spark.read.parquet(f"{staging}/merged").write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    near = existing
    if set_by_key:
        near = existing.join(F.broadcast(batch.select(*set_by_key).distinct()), list(set_by_key), "left_semi")
    moved = near.join(batch.select(*keys), keys, "left_semi").select(*partition_cols)
    touched = batch.select(*partition_cols).unionByName(moved).distinct()
    touched.write.parquet(f"{staging}/touched")
    touched = spark.read.schema(touched.schema).parquet(f"{staging}/touched")
    old = existing.join(F.broadcast(touched), partition_cols, "left_semi")
    swap_partitions(spark, path, merge(old, batch), touched, partition_cols, f"{staging}/merged", table)
    if table:
        spark.catalog.refreshTable(table)
    return spark.table(table) if table else spark.read.parquet(path)


def quarantine(rejects: DataFrame, path: str, key: str = "seq") -> None:
    """Append rejected feed rows with their ``reject_reason``.

    Rows already quarantined (same ``key``) are not appended again, so a
    repeated load leaves the quarantine unchanged.
    """
    spark = rejects.sparkSession
    existing = read_if_exists(spark, path)
    new = rejects if existing is None else rejects.join(existing.select(key), key, "left_anti")
    new.write.mode("append").parquet(path)
