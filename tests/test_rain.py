"""Daily district rain: reference SQL on real tables, and the blocked rolling sum against a plain window."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from floodcast.operators import readings as rd
from floodcast.operators.rolling import trailing_rows_sum
from floodcast.plans import rain, reference_sql
from oracle import assert_same, duckdb_result


def test_daily_rain_features_matches_sql(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        got = rain.daily_rain_features(spark, d)
        assert_same(got, duckdb_result(d, reference_sql("daily_rain_features")), key=["gu", "date"])


def test_a_huge_reading_does_not_stop_the_daily_table(spark):
    rows = [("가구청", f"2023-07-01 00:{m}0", amount, "가구청_2023.csv", m + 2) for m, amount in enumerate(["1.5", "1e13", "2.5"])]
    readings = spark.createDataFrame(rows, "station string, time string, rain10 string, file_name string, line_no int")
    stations = spark.createDataFrame([], "station string, gu string, kind string")
    day = rd.daily_rain_features(readings, stations).first()
    assert day["rain_day"] == pytest.approx(1e13 + 4) and day["rain_max10"] == 1e13 and day["rain_30d"] == pytest.approx(1e13 + 4)


def test_blocked_rolling_sum_equals_plain_window(spark):
    # Rows across hours, days and a long gap; one hour with a single row, ties in time with equal amounts.
    base = dt.datetime(2023, 7, 1, 23, 10)
    times = [0, 10, 20, 30, 40, 50, 60, 61, 61, 130, 24 * 60 * 3, 24 * 60 * 3 + 10, 24 * 60 * 3 + 200]
    rows = []
    for i, m in enumerate(times):
        t = base + dt.timedelta(minutes=m)
        amount = float((i * 7) % 5) + 0.5
        rows.append(("g1", t, "f.csv", i if m != 61 else 7, amount))
        rows.append(("g2", t, "h.csv", i, amount * 2))
    df = spark.createDataFrame(rows, "gu string, dt timestamp_ntz, file_name string, line_no int, v double")
    got = trailing_rows_sum(df, ["gu"], ["dt", "file_name", "line_no"], "v", "roll", preceding=5)
    w = Window.partitionBy("gu").orderBy("dt", "file_name", "line_no").rowsBetween(-5, 0)
    want = df.withColumn("roll", F.sum("v").over(w))
    a = sorted(got.select("gu", "dt", "file_name", "line_no", "roll").collect())
    b = sorted(want.select("gu", "dt", "file_name", "line_no", "roll").collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and abs(x[4] - y[4]) < 1e-9


def test_tails_of_day_blocks_are_few(spark):
    """Made-up minute readings of one gauge: the rows that cross blocks are at most five a day."""
    minutes = spark.range(3 * 1440).select(F.lit("a").alias("g"), F.timestamp_seconds(F.col("id") * 60).alias("t"), F.lit(1).alias("v"))
    rolled = trailing_rows_sum(minutes, ["g"], ["t"], "v", "s")
    assert rolled.agg(F.min("s"), F.max("s"), F.count_if(F.col("s") < 6)).first() == (1, 6, 5)


def test_peaks_cross_batches_and_days(spark):
    """Made-up readings of three gauges, one without a name, read in batches of seven rows."""
    rows = [(("a", "b", None)[i % 3], dt.datetime(2023, 7, 1) + dt.timedelta(minutes=i * 37 % 9000), "f.csv", i, float(i * 7 % 11)) for i in range(400)]
    df = spark.createDataFrame(rows, "gu string, dt timestamp_ntz, file_name string, line_no int, rain10 double").withColumn("date", F.to_date("dt"))
    w = Window.partitionBy("gu", F.when(F.col("gu").isNull(), F.col("date"))).orderBy("dt", "file_name", "line_no").rowsBetween(-5, 0)
    want = df.withColumn("s", F.sum("rain10").over(w)).groupBy("gu", "date").agg(F.sum("rain10"), F.max("rain10"), F.max("s"), F.count("*"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert set(map(tuple, rd.day_peaks(df).collect())) == set(map(tuple, want.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_missing_days_are_filled_from_one_reading_of_the_table(spark):
    days = [("a", dt.date(2023, 7, 1), 2.0), ("a", dt.date(2023, 7, 4), 3.0), ("b", dt.date(2023, 7, 2), None)]
    dense = rd.densify_days(spark.createDataFrame(days, "gu string, date date, mm double"), "gu", ["mm"])
    got = sorted((r["gu"], r["date"].day, r["mm"]) for r in dense.collect())
    assert got == [("a", 1, 2.0), ("a", 2, 0.0), ("a", 3, 0.0), ("a", 4, 3.0), ("b", 2, 0.0)]
    assert dense._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_peaks_leave_out_rows_without_a_day(spark):
    rows = [("a", None, 1, 50.0)] + [("a", dt.datetime(2023, 7, 1, 10, i), i, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "gu string, dt timestamp_ntz, line_no int, rain10 double")
    df = df.withColumns({"date": F.to_date("dt"), "file_name": F.lit("f.csv")})
    assert [tuple(r) for r in rd.day_peaks(df).collect()] == [("a", dt.date(2023, 7, 1), 3.0, 1.0, 3.0, 3)]


def test_quality_summary_finds_conflicts_without_shuffling_amounts_apart(spark):
    # Made-up readings: one time is repeated, one has two amounts, one has the same amount written differently.
    rows = [("10:00", "1.0"), ("10:00", "1.0"), ("10:10", "0.0"), ("10:10", "2.5"), ("10:20", "0.0"), ("10:20", "-0.0"), ("10:30", "x"), ("bad", "1.0")]
    readings = spark.createDataFrame(
        [("a", f"2023-05-01 {t}", mm, "a_2023.csv", i) for i, (t, mm) in enumerate(rows)],
        "station string, time string, rain10 string, file_name string, line_no int",
    )
    found = rd.gauge_quality_summary(readings)
    row = found.first()
    assert (row["files"], row["rows"], row["repeated_times"], row["conflicting_times"]) == (1, 7, 3, 1)
    assert "amount" not in "".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line)


def test_quality_summary_needs_more_tasks_for_more_readings(spark, monkeypatch):
    # Made-up readings: a time comes three times with two amounts, one is copied, some cells are empty.
    rows = [("a", "10:00", "3"), ("a", "10:00", "1"), ("a", "10:00", "3"), ("a", "10:10", "2"), ("a", "10:10", "2"), ("a", "10:20", None), ("b", "x", "1"), (None, "10:00", "1")]
    readings = spark.createDataFrame(
        [(name, f"2023-05-01 {t}", mm, "f_2023.csv", i) for i, (name, t, mm) in enumerate(rows)],
        "station string, time string, rain10 string, file_name string, line_no int",
    )
    monkeypatch.setattr(rd, "TASK_READINGS", 3)
    found = rd.gauge_quality_summary(readings)
    at = lambda minute: dt.datetime(2023, 5, 1, 10, minute)
    assert [tuple(r) for r in found.collect()] == [("a", 1, 6, 2, 1, at(0), at(20))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(dt#\d+, station#\d+, 3\)", plan) and not re.search(r"Aggregate\(keys=\[[^]]*dt#", plan)
