"""Table loads: a repeated load changes nothing; rejects are quarantined once."""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import functions as F

from barlake.plans import bar_jobs, market_jobs
from barlake.sources.tables import read_table
from frames import same, spark_rows


def test_daily_load_twice_changes_nothing(spark, sf001, tmp_out):
    first = spark_rows(bar_jobs.daily_bar_load(spark, sf001, out_dir=tmp_out))
    rejects = spark.read.parquet(os.path.join(tmp_out, "rejects")).count()
    second = spark_rows(bar_jobs.daily_bar_load(spark, sf001, out_dir=tmp_out))
    assert same(first, second) is None
    assert spark.read.parquet(os.path.join(tmp_out, "rejects")).count() == rejects > 0
    assert same(first, spark_rows(bar_jobs.daily(spark, sf001))) is None
    tables = {r[0] for r in spark.read.parquet(os.path.join(tmp_out, "stock_day")).select("target_table").distinct().collect()}
    assert tables <= {"stock_day_kospi", "stock_day_kosdaq", "stock_day_elw", "stock_day_etf", "stock_day_kotc",
                      "stock_day_konex", "stock_day_info"}


def test_minute_and_snapshot_loads_are_idempotent(spark, sf001, tmp_out):
    m1 = spark_rows(bar_jobs.minute_bar_load(spark, sf001, out_dir=os.path.join(tmp_out, "m")))
    m2 = spark_rows(bar_jobs.minute_bar_load(spark, sf001, out_dir=os.path.join(tmp_out, "m")))
    assert same(m1, m2) is None
    f1 = spark_rows(market_jobs.fundamentals_snapshot_load(spark, sf001, out_dir=os.path.join(tmp_out, "f")))
    f2 = spark_rows(market_jobs.fundamentals_snapshot_load(spark, sf001, out_dir=os.path.join(tmp_out, "f")))
    assert same(f1, f2) is None
    assert same(f1, spark_rows(market_jobs.fundamentals_snapshot(spark, sf001))) is None


def test_odd_tables_run(spark, odd, tmp_out):
    """Nulls, repeated rows and repeated keys do not break the core jobs."""
    for job in (bar_jobs.daily, bar_jobs.price_extremes, market_jobs.tick_minute_bars,
                market_jobs.warrant_mover_ranking, market_jobs.instrument_universe):
        job(spark, odd).count()
    bars = bar_jobs.daily(spark, odd)
    assert bars.count() == bars.select("stock_code", "dt").distinct().count()


def test_cp949_bytes(spark, tmp_out):
    from barlake.sources.export import KOREAN_ENCODING, write_csv

    df = spark.createDataFrame([("똠", "")], "t string, e string")
    back = write_csv(df, os.path.join(tmp_out, "k"), df.schema, encoding=KOREAN_ENCODING)
    assert [tuple(r) for r in back.collect()] == [("똠", "")]
    folder = os.path.join(tmp_out, "k")
    data = b"".join(open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert b"\x8c\x63" in data and "똠".encode("cp949") == b"\x8c\x63"


def test_load_rewrites_only_touched_partitions(spark, tmp_out):
    import datetime as dt

    from barlake.sources.schemas import SCHEMAS

    def feed(rows, first_seq):
        ts = dt.datetime(2024, 1, 1)
        data = [(first_seq + i, ts, "day", m, 1, c, d, "1", "2", "1", "2", "10", "20") for i, (m, c, d) in enumerate(rows)]
        return spark.createDataFrame(data, SCHEMAS["bar_feed"])

    inst = spark.createDataFrame([("000010", "가", "0", None, 1)], SCHEMAS["instruments"])
    first = feed([("0", "000010", "20230103"), ("0", "000010", "20240103"), ("10", "000020", "20240103")], 1)
    bar_jobs.load_period_bars(spark, first, inst, "day", tmp_out)
    table = os.path.join(tmp_out, "stock_day")

    def files():
        out = {}
        for root, _, names in os.walk(table):
            out[os.path.relpath(root, table)] = sorted(n for n in names if n.endswith(".parquet"))
        return out

    before = files()
    again = feed([("0", "000010", "20240104")], 100)
    back = bar_jobs.load_period_bars(spark, again, inst, "day", tmp_out)
    after = files()
    untouched = ["target_table=stock_day_kospi/year=2023", "target_table=stock_day_kosdaq/year=2024"]
    assert all(before[p] == after[p] for p in untouched)
    assert before["target_table=stock_day_kospi/year=2024"] != after["target_table=stock_day_kospi/year=2024"]
    nums = {(r.stock_code, str(r.dt)): r.day_num for r in back.collect()}
    assert nums == {("000010", "2024-01-04"): 1, ("000010", "2024-01-03"): 2, ("000010", "2023-01-03"): 3,
                    ("000020", "2024-01-03"): 1}


def test_snapshot_load_of_one_instrument_rewrites_one_bucket(spark, sf001, tmp_out):
    table = os.path.join(tmp_out, "out", "fundamentals")
    files = lambda: {f.parent.name: f.stat().st_mtime_ns for f in pathlib.Path(table).glob("bucket=*/*.parquet")}
    before = market_jobs.fundamentals_snapshot_load(spark, sf001, out_dir=os.path.join(tmp_out, "out")).count()
    old = files()
    feed = read_table(spark, sf001, "fundamentals_feed").where("trim(standard_price) rlike '^[0-9]+$'").limit(1)
    feed.withColumn("seq", F.lit(10**9).cast("long")).write.parquet(os.path.join(tmp_out, "fundamentals_feed.parquet"))
    assert market_jobs.fundamentals_snapshot_load(spark, tmp_out, out_dir=os.path.join(tmp_out, "out")).count() == before
    assert len(old) > 3 and len(old.items() - files().items()) == 1
