"""Forecasts and office gauges held against what the gauges of a district measured."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.functions.parse import reading_amount, reading_time
from floodcast.functions.text import clean_text
from floodcast.operators.joins import broadcast_if_small
from floodcast.operators.payloads import forecast_daily_rain, forecast_items
from floodcast.operators.readings import (
    DISTRICT_SUFFIX, OFFICE_MARKER, from_units, gauge_peak_intensity, office_rows, station_group_map, to_units,
)

#: Rain from this amount on counts as rain, in mm.
WET_MM = 1.0
#: Minutes between two readings of a gauge.
READING_MINUTES = 10
#: Forecast hours of a whole day.
HOURS = 24
#: Days of gaps up to which every task gets all of them; more are joined by shuffle.
GAP_DAYS = 200_000


def district_name(gu: Column) -> Column:
    """The district's name in one spelling: NFC, trimmed, with its suffix; null if empty."""
    name = F.nullif(clean_text(gu), F.lit(""))
    return F.when(name.endswith(DISTRICT_SUFFIX), name).otherwise(F.concat(name, F.lit(DISTRICT_SUFFIX)))


def whole_day_forecasts(payloads: DataFrame) -> DataFrame:
    """Daily forecast rain of the dates for which a payload has an amount for every hour, with ``lead_days``."""
    items = forecast_items(payloads).groupBy("payload_id", F.try_to_date("fcst_date", "yyyyMMdd").alias("date"))
    whole = items.agg(F.count_distinct("fcst_time").alias("hours")).where(F.col("hours") == HOURS).select("payload_id", "date")
    issued = payloads.select("payload_id", F.try_to_date(F.trim("base_date"), "yyyyMMdd").alias("_issued"))
    rows = forecast_daily_rain(payloads).join(whole, ["payload_id", "date"]).join(issued, "payload_id")
    return rows.select("payload_id", "nx", "ny", "date", "rain_mm", F.datediff("date", "_issued").alias("lead_days")).where("lead_days is not null")


def forecast_verification(payloads: DataFrame, grid: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and lead time, forecast daily rain against the rain that its office gauges measured.

    A forecast counts for every district of its grid cell. Days without readings are no observations, so
    a forecast for them stays without a pair.
    """
    observed = office_rows(readings, stations).groupBy("gu", "date").agg(from_units(F.sum(to_units(F.col("rain10")))).alias("mm"))
    observed = observed.groupBy(clean_text(F.col("gu")).alias("_gu"), "date").agg(F.round(F.max("mm"), 1).alias("seen"))
    cells = grid.select("gu_code", clean_text(F.col("gu")).alias("_gu"), "nx", "ny")
    pairs = whole_day_forecasts(payloads).join(cells, ["nx", "ny"]).join(observed, ["_gu", "date"], "left")
    said, seen = F.round("rain_mm", 1), F.col("seen")
    paired = lambda c: F.when(seen.isNotNull(), c)
    return pairs.groupBy("gu_code", "lead_days").agg(
        F.count("seen").alias("pairs"),
        F.avg(paired(said)).alias("mean_forecast_mm"),
        F.avg(seen).alias("mean_observed_mm"),
        F.avg(F.abs(said - seen)).alias("mean_abs_error_mm"),
        F.count_if((said >= WET_MM) & (seen >= WET_MM)).alias("hits"),
        F.count_if((said < WET_MM) & (seen >= WET_MM)).alias("misses"),
        F.count_if((said >= WET_MM) & (seen < WET_MM)).alias("false_alarms"),
    )


def gauge_districts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """District of every gauge as written (``raw``), with the gauge's name in NFC."""
    names = station_group_map(readings, stations).where("gu is not null")
    return names.select(F.col("station").alias("raw"), F.col("station_nfc").alias("station"), district_name(F.col("gu")).alias("gu"))


def reading_gaps(times: DataFrame) -> DataFrame:
    """Pauses of more than ten minutes between successive times of a gauge: gap_start and gap_end.

    ``times`` holds gu, station, date and dt; a time may come several times. Days are searched one by one;
    a small table of the first and last time of every day links them, so a gauge with most of the rows
    isn't one task.
    """
    in_day = F.lag("dt").over(Window.partitionBy("station", "date").orderBy("dt"))
    within = times.select("gu", "station", in_day.alias("gap_start"), F.col("dt").alias("gap_end"))
    days = times.groupBy("gu", "station", "date").agg(F.min("dt").alias("gap_end"), F.max("dt").alias("_end"))
    before = F.lag("_end").over(Window.partitionBy("station").orderBy("date"))
    across = days.select("gu", "station", before.alias("gap_start"), "gap_end")
    return within.unionByName(across).where(F.col("gap_start") + F.expr(f"INTERVAL {READING_MINUTES} MINUTES") < F.col("gap_end"))


def office_gauge_gaps(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Gaps in the readings of district-office gauges and what the district's other gauges measured meanwhile.

    ``max_other_mm`` is the largest rain of one other gauge strictly inside the gap, null if none
    reported; ``missed_rain`` marks gaps in which it rained. Readings of a gauge with equal time
    count once, with the largest amount.
    """
    names = broadcast_if_small(gauge_districts(readings, stations))
    rows = readings.withColumnRenamed("station", "raw").join(names, "raw").select("gu", "station", "time", "rain10")
    office = F.col("station").endswith(OFFICE_MARKER)
    # The time is asked for within the gauge's condition: alone, it would be tested before the join, on all rows.
    times = rows.where(office).select("gu", "station", F.when(office, reading_time(F.col("time"))).alias("dt")).where("dt is not null")
    gaps = reading_gaps(times.withColumn("date", F.to_date("dt"))).persist(StorageLevel.MEMORY_AND_DISK)
    # A gap meets the readings of each of its days; gaps of a gauge don't overlap, so a reading meets few.
    # A readable time begins with its day, so only times on such days are read, and few readings are merged.
    days = gaps.withColumn("day", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end")).cast("array<string>")))
    others = rows.where(~office).select("gu", F.substring("time", 1, 10).alias("day"), F.col("station").alias("other"), "time", "rain10")
    inside = others.join(broadcast_if_small(days, GAP_DAYS), ["gu", "day"]).withColumn("dt", reading_time(F.col("time")))
    inside = inside.where("dt > gap_start AND dt < gap_end")
    key = ["station", "gap_start"]
    mm = F.coalesce(reading_amount(F.col("rain10")), F.lit(0.0))
    once = inside.groupBy(*key, "other", "dt").agg(F.max(mm).alias("mm"))
    sums = once.groupBy(*key, "other").agg(F.round(from_units(F.sum(to_units(F.col("mm")))), 1).alias("mm"))
    seen = sums.groupBy(*key).agg(F.count("other").alias("other_gauges"), F.max("mm").alias("max_other_mm"))
    found = gaps.join(seen, key, "left").fillna(0, ["other_gauges"])
    missed = F.coalesce(F.col("max_other_mm") >= WET_MM, F.lit(False)).alias("missed_rain")
    return found.select("station", "gap_start", "gap_end", "gu", "other_gauges", "max_other_mm", missed)


def flood_day_gauge_check(records: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and day with flood records, the rain of its office gauges and of its other gauges.

    ``office_missed`` marks days on which another gauge saw rain and the office gauges none. Days
    without any gauge stay. ``records`` are clean flood records.
    """
    floods = records.select(district_name(F.col("gu")).alias("gu"), "date", "adm_cd").where("gu is not null")
    floods = floods.groupBy("gu", "date").agg(F.count("*").alias("records"), F.count_distinct("adm_cd").alias("zones"))
    names = station_group_map(readings, stations).select(F.col("station_nfc").alias("station"), "gu").where("gu is not null").distinct()
    names = names.select("station", district_name(F.col("gu")).alias("gu"))
    gauges = gauge_peak_intensity(readings).select("station", "date", F.round("total", 1).alias("mm")).join(names, "station")
    office = F.col("station").endswith(OFFICE_MARKER)
    days = gauges.groupBy("gu", "date").agg(
        F.max(F.when(office, F.col("mm"))).alias("office_mm"), F.count_if(~office).alias("other_gauges"),
        F.max(F.when(~office, F.col("mm"))).alias("max_other_mm"),
    )
    dry = F.coalesce(F.col("office_mm") < WET_MM, F.lit(True))
    missed = F.coalesce(F.col("max_other_mm") >= WET_MM, F.lit(False)) & dry
    return floods.join(days, ["gu", "date"], "left").fillna(0, ["other_gauges"]).withColumn("office_missed", missed)
