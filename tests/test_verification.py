"""Forecasts and office gauges against measured rain, on hand-built rows (all made up for the tests)."""

import datetime as dt
import json

from floodcast.operators.verification import flood_day_gauge_check, forecast_verification, office_gauge_gaps

STATIONS = "station string, gu string, kind string"


def readings(spark, rows):
    """(station, day, amount) as rows of one file per gauge."""
    rows = [(s, f"2024-07-0{d} 12:00", str(mm), f"{s}_2024.csv", d + 1) for s, d, mm in rows]
    return spark.createDataFrame(rows, "station string, time string, rain10 string, file_name string, line_no int")


def payload(number, base, days):
    """A forecast issued on a day of July for (day, hours, amount of the first hour)."""
    items = [
        {"category": "PCP", "fcstDate": f"2024070{d}", "fcstTime": f"{h:02}00", "fcstValue": mm if h == 0 else "강수없음"}
        for d, hours, mm in days for h in range(hours)
    ]
    body = {"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": items}}}}
    return number, 5, 6, f"2024070{base}", json.dumps(body, ensure_ascii=False)


def test_whole_forecast_days_meet_measured_days(spark):
    rows = [payload(1, 1, [(1, 23, "9mm"), (2, 24, "5mm"), (3, 24, "2mm")]), payload(2, 2, [(2, 24, "강수없음"), (3, 24, "4mm"), (4, 24, "4mm")])]
    payloads = spark.createDataFrame(rows, "payload_id long, nx int, ny int, base_date string, body string")
    payloads = payloads.selectExpr("*", "timestamp_ntz'2024-07-02 00:00:00' as fetched_at")
    grid = spark.createDataFrame([(11, "가구 ", 5, 6), (12, "나구", 5, 6), (13, "다구", 1, 1)], "gu_code long, gu string, nx int, ny int")
    gauges = readings(spark, [("가구청", 2, 3.0), ("가구청", 3, 0.4), ("가구청", 5, 1.0)])
    found = forecast_verification(payloads, grid, gauges, spark.createDataFrame([], STATIONS))
    rows = {(r["gu_code"], r["lead_days"]): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        (11, 0): (1, 0.0, 3.0, 3.0, 0, 1, 0), (11, 1): (2, 4.5, 1.7, 2.8, 1, 0, 1), (11, 2): (1, 2.0, 0.4, 1.6, 0, 0, 1),
        (12, 0): (0, None, None, None, 0, 0, 0), (12, 1): (0, None, None, None, 0, 0, 0), (12, 2): (0, None, None, None, 0, 0, 0),
    }


def test_office_gauges_that_missed_the_rain_of_a_flood(spark):
    day = lambda d: dt.date(2024, 7, d)
    records = [(1, "가", day(1)), (1, "가구", day(1)), (2, "가구", day(2)), (3, "가구", day(3)), (4, "나구", day(1)), (5, "", day(1)), (6, None, day(1))]
    records = spark.createDataFrame(records, "adm_cd long, gu string, date date")
    gauges = readings(spark, [("가구청", 1, 0.9), ("P펌프장", 1, 7.0), ("Q펌프장", 1, 2.0), ("가구청", 2, 1.0), ("P펌프장", 2, 7.0), ("R펌프장", 1, 9.0)])
    stations = spark.createDataFrame([("P펌프장", "가", "pump"), ("Q펌프장", "가구", "pump")], STATIONS)
    found = {(r["gu"], r["date"].day): tuple(r)[2:] for r in flood_day_gauge_check(records, gauges, stations).collect()}
    assert found == {
        ("가구", 1): (2, 1, 0.9, 2, 7.0, True), ("가구", 2): (1, 1, 1.0, 1, 7.0, False),
        ("가구", 3): (1, 1, None, 0, None, False), ("나구", 1): (1, 1, None, 0, None, False),
    }


def test_gaps_of_office_gauges_and_the_rain_meanwhile(spark):
    rows = [
        ("가구청", "2024-07-01 23:50", "1"), ("가구청", "2024-07-02 00:00", "1"), ("가구청", "2024-07-02 00:00", "2"),
        ("가구청", "2024-07-02 00:11", "1"), ("가구청", "2024-07-05 00:00:00", "1"), ("가구청", "bad", "1"),
        # At the ends of a gap a reading lies outside; equal times count once with the larger amount.
        ("P펌프장", "2024-07-02 00:11", "9"), ("P펌프장", "2024-07-02 00:12", "0.4"), ("P펌프장", "2024-07-04 10:00", "0.3"),
        ("P펌프장", "2024-07-04 10:00", "0.6"), ("P펌프장", "2024-07-05 00:00", "9"), ("Q펌프장", "2024-07-03 10:00", "-"),
        ("R펌프장", "2024-07-03 10:00", "50"), ("S펌프장", "2024-07-03 10:00", "50"),
    ]
    gauges = spark.createDataFrame([(*r, f"{r[0]}_2024.csv", i) for i, r in enumerate(rows)],
                                   "station string, time string, rain10 string, file_name string, line_no int")
    stations = spark.createDataFrame([("P펌프장", "가", "pump"), ("Q펌프장", "가구 ", "pump"), ("S펌프장", "나구", "pump")], STATIONS)
    t = lambda day, minute: dt.datetime(2024, 7, day, 0, minute)
    assert sorted(map(tuple, office_gauge_gaps(gauges, stations).collect())) == [
        ("가구청", t(2, 0), t(2, 11), "가구", 0, None, False), ("가구청", t(2, 11), t(5, 0), "가구", 2, 1.0, True),
    ]


def test_gaps_merge_only_the_readings_inside_them(spark):
    # Made-up readings with repeated times, empty cells and a day of a single time that comes twice.
    rows = [
        ("가구청", "2024-07-01 10:00", "1"), ("가구청", "2024-07-01 10:00", "1"), ("가구청", "2024-07-02 10:00", "1"), ("가구청", "2024-07-02 10:00", None),
        ("가구청", "2024-07-02 10:10", "1"), ("가구청", None, "1"), (None, "2024-07-01 12:00", "9"), ("P펌프장", None, "9"), ("P펌프장", "2024-07-01 24:00", "9"),
        ("P펌프장", "2024-07-01 12:00", None), ("P펌프장", "2024-07-02 09:59:59", "0.2"), ("P펌프장", "2024-07-02 10:05", "9"),
    ]
    gauges = spark.createDataFrame([(*r, "f.csv", i) for i, r in enumerate(rows)], "station string, time string, rain10 string, file_name string, line_no int")
    found = office_gauge_gaps(gauges, spark.createDataFrame([("P펌프장", "가구", "pump")], STATIONS))
    assert [tuple(r) for r in found.collect()] == [("가구청", dt.datetime(2024, 7, 1, 10), dt.datetime(2024, 7, 2, 10), "가구", 1, 0.2, False)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_time = [keys for line in plan if "Aggregate [" in line and "dt#" in (keys := line.split("], [")[0])]
    assert by_time and all("gap_start#" in keys for keys in by_time)
