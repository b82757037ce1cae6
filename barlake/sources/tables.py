"""Readers for landed tables, batch and streaming.

A data folder holds one Parquet dataset per table, either a single file
``<name>.parquet`` or a folder of that name.  Both are read with the
explicit schemas of :mod:`barlake.sources.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one landed table with its explicit schema.

    The file source tracks which files it has processed in the query's
    checkpoint, so a restarted query neither skips nor repeats files.  A
    table may be a folder of files or single files named like the table; new
    files of either kind are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
