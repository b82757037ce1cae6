"""Report sinks: CSV with a header row, and per-filing cp949 CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

NULL_MARK = "\\N"  # how CSV reports write NULL, as distinct from an empty string
# Java's cp949 variant whose bytes equal Python's cp949 (plain "cp949" in Java
# writes '?' for some syllables).
KOREAN_ENCODING = "MS949"
_STANDARD_CHARSETS = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def write_csv(
    df: DataFrame,
    path: str,
    schema: StructType,
    partition_by: list[str] | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Write ``df`` as CSV with a header row and return it read back with ``schema``.

    Every task writes its own part file (each with the header), so the
    export is parallel; readers treat the folder as one CSV table.  A sorted
    input is written in order, part by part.  NULL is written as ``\\N`` so
    that it stays distinct from an empty string (written as ``""``).
    """
    if encoding.lower() not in _STANDARD_CHARSETS:
        # CSV accepts other Java charsets only with this switch; it widens what
        # the session accepts and changes nothing else.
        df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    writer = (
        df.write.mode("overwrite").option("header", True).option("encoding", encoding)
        .option("nullValue", NULL_MARK)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    reader = (
        df.sparkSession.read.option("header", True).option("encoding", encoding).option("nullValue", NULL_MARK)
    )
    if partition_by:
        data_cols = [f for f in schema.fields if f.name not in partition_by]
        part_cols = [schema[c] for c in partition_by]
        back = reader.schema(StructType(data_cols + part_cols)).csv(path)
    else:
        back = reader.schema(schema).csv(path)
    return back.select(*schema.names)
