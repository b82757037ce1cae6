"""barlake: securities market-data jobs on Spark.

Landed broker feeds (chart pages, ticks, fundamentals, warrant searches,
order notices and filing pages) are cleaned into typed tables, rolled up
into bars, screened, ranked and streamed, all as DataFrame operators.

Layout:

- ``functions``: column expressions (text, number and time parsing).
- ``sources``: explicit feed schemas, readers and the table sinks
  (upserting bar store, routed writes, CSV and JDBC).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the live jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
