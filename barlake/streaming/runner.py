"""Running streaming queries to completion over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start ``writer`` with a checkpoint, process every available file, then stop.

    The checkpoint records which source files each micro-batch consumed
    and which batches the sink committed, so a restart with the same
    checkpoint continues where the last run stopped: files are neither
    skipped nor processed twice.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> DataFrame:
    """Exactly-once append of a streaming DataFrame to a Parquet folder; returns the folder's rows."""
    writer = df.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
