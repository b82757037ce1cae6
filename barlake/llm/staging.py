"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.sources.store import new_run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return it read back.

    What follows no longer depends on the work before, so it is neither
    repeated for a second use nor after the loss of an executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
