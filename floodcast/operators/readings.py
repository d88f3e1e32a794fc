"""Gauge readings: typing, district mapping, daily features and gauge profiles.

Raw readings are 10-minute rain rows from one file per gauge and year. The
district-office gauges (file names carrying 구청, "district office") feed the
daily district rain table; every gauge feeds the per-gauge profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.functions.parse import reading_amount, reading_time
from floodcast.functions.text import nfc
from floodcast.operators.joins import broadcast_if_small
from floodcast.operators.rolling import block_peaks

# Marker of district-office gauges in file and station names ("district office"),
# and the district suffix ("district").
OFFICE_MARKER = "구청"
DISTRICT_SUFFIX = "구"

# Trailing windows of the daily table, in days.
WINDOW_DAYS: tuple[int, ...] = (1, 3, 7, 14, 30)

# Exact sums: amounts are summed as whole micro-millimetres, kept as doubles. Up to
# 9e9 mm such sums are exact and independent of row order, and much cheaper than
# wide decimals; larger ones are rounded. Results are turned back into mm.
UNITS_PER_MM = 1_000_000

# Readings that one task sorts by time, about 150 MB of memory.
TASK_READINGS = 1_500_000


def to_units(c: Column) -> Column:
    """Amount in mm -> whole micro-millimetres."""
    return F.rint(c.cast("double") * UNITS_PER_MM)


def from_units(c: Column) -> Column:
    """Whole micro-millimetres -> mm."""
    return c / float(UNITS_PER_MM)

DAILY_COLUMNS = (
    "gu",
    "date",
    "rain_day",
    "rain_max10",
    "rain_max60",
    "rain_1d",
    "rain_3d",
    "rain_7d",
    "rain_14d",
    "rain_30d",
    "rain_ante7",
)


def office_district(station_nfc: Column) -> Column:
    """District of an office gauge name: '<stem>구청' -> '<stem>구' ('<stem>' when it already ends in 구)."""
    stem = F.regexp_extract(station_nfc, f"^(.*){OFFICE_MARKER}$", 1)
    return F.when(
        station_nfc.endswith(OFFICE_MARKER),
        F.when(stem.endswith(DISTRICT_SUFFIX), stem).otherwise(F.concat(stem, F.lit(DISTRICT_SUFFIX))),
    )


def station_lookup(stations: DataFrame) -> DataFrame:
    """Gauge lookup keyed by the NFC station name: (station_nfc, lookup_gu); values used as written."""
    return (
        stations.select(nfc(F.col("station")).alias("station_nfc"), F.col("gu").alias("lookup_gu"))
        .where(F.col("station_nfc").isNotNull())
        .groupBy("station_nfc")
        .agg(F.min("lookup_gu").alias("lookup_gu"))
    )


def station_group_map(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station text as written: its NFC form and district (office rule, else lookup)."""
    names = readings.select("station").distinct().withColumn("station_nfc", nfc(F.col("station")))
    look = broadcast_if_small(station_lookup(stations))
    joined = names.join(look, on="station_nfc", how="left")
    return joined.select(
        "station",
        "station_nfc",
        F.coalesce(office_district(F.col("station_nfc")), F.col("lookup_gu")).alias("gu"),
    )


def _name_table(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per distinct (file_name, station): NFC station, district and the office flag."""
    names = readings.select("file_name", "station").distinct()
    names = names.withColumns({"file_name_nfc": nfc(F.col("file_name")), "station_nfc": nfc(F.col("station"))})
    look = broadcast_if_small(station_lookup(stations))
    names = names.join(look, names["station_nfc"] == look["station_nfc"], "left").drop(look["station_nfc"])
    return names.select(
        "file_name",
        "station",
        "station_nfc",
        F.coalesce(office_district(F.col("station_nfc")), F.col("lookup_gu")).alias("gu"),
        (F.instr(F.col("file_name_nfc"), OFFICE_MARKER) > 0).alias("is_office"),
    )


def typed_readings(readings: DataFrame, stations: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Type every raw reading row (repeats included, all files).

    station is NFC, gu from the office rule or the lookup, dt the parsed time
    (null when unreadable), rain10 the amount (0 when unreadable), is_office
    whether the NFC file name carries the office marker. With ``keep_flags`` the
    columns bad_time and bad_amount are kept too.
    """
    names = _name_table(readings, stations)
    rows = readings.withColumnsRenamed({"station": "_station_raw", "rain10": "_text"})
    joined = rows.join(
        broadcast_if_small(names),
        (rows["file_name"] == names["file_name"]) & (rows["_station_raw"] == names["station"]),
        "left",
    )
    # Texts are read after the join, so jobs that keep some files only read no others.
    joined = joined.withColumns({"dt": reading_time(rows["time"]), "_amount": reading_amount(rows["_text"])})
    out = joined.select(
        rows["file_name"],
        rows["line_no"],
        names["station_nfc"].alias("station"),
        names["gu"],
        F.col("dt"),
        F.to_date(F.col("dt")).alias("date"),
        F.coalesce(F.col("_amount"), F.lit(0.0)).alias("rain10"),
        F.coalesce(names["is_office"], F.lit(False)).alias("is_office"),
        F.col("dt").isNull().alias("bad_time"),
        F.col("_amount").isNull().alias("bad_amount"),
    )
    return out if keep_flags else out.drop("bad_time", "bad_amount")


def office_rows(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows that feed the district table: office files, known district, readable time."""
    typed = typed_readings(readings, stations)
    # The time is asked for within the file's condition: alone, it would be tested before the join, on all rows.
    return typed.where(F.col("is_office") & F.col("gu").isNotNull() & F.when(F.col("is_office"), F.col("dt")).isNotNull())


def dropped_for_bad_time(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count of office rows with a known district dropped because their time is unreadable."""
    typed = typed_readings(readings, stations, keep_flags=True)
    return typed.where(F.col("is_office") & F.col("gu").isNotNull()).agg(
        F.count_if(F.col("bad_time")).alias("bad_time_rows"), F.count(F.lit(1)).alias("office_rows")
    )


def day_peaks(rows: DataFrame, key: str = "gu") -> DataFrame:
    """Per ``key`` and date: total, largest amount, largest 6-row sum and number of readings.

    A 6-row sum spans a row and the five before it of the same key, in the order (dt, file_name,
    line_no), across days and gaps; exact copies share those columns and their amount, so ties do
    not change it.
    """
    peaks = block_peaks(rows, key, "date", ["dt", "file_name", "line_no"], "rain10", UNITS_PER_MM)
    return peaks.select(
        key, "date", from_units(F.col("total")).alias("rain_day"), F.col("largest").alias("rain_max10"),
        from_units(F.col("largest_sum")).alias("rain_max60"), "readings",
    )


def densify_days(daily: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Every day from each key's own first to last date; absent days get 0 in ``value_cols``.

    Each day also gives the days up to the key's next one, so ``daily`` is computed only once.
    """
    following = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    days = daily.withColumn("_last", F.coalesce(F.date_sub(following, 1), "date"))
    days = days.select(key, F.posexplode(F.sequence("date", "_last")).alias("_ahead", "_day"), *value_cols)
    return days.select(
        key, F.col("_day").alias("date"),
        *[F.when(F.col("_ahead") == 0, F.coalesce(c, F.lit(0.0))).otherwise(F.lit(0.0)).alias(c) for c in value_cols],
    )


def trailing_day_sums(dense: DataFrame, key: str, value: str, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """rain_<N>d = sum of ``value`` over days t-N+1..t; rain_ante7 = days t-7..t-1 (0 at the start)."""
    day = F.unix_date(F.col("date"))
    w = Window.partitionBy(key).orderBy(day)
    v = to_units(F.col(value))
    out = dense
    for n in windows:
        out = out.withColumn(f"rain_{n}d", from_units(F.sum(v).over(w.rangeBetween(-(n - 1), 0))))
    out = out.withColumn("rain_ante7", F.coalesce(from_units(F.sum(v).over(w.rangeBetween(-7, -1))), F.lit(0.0)))
    return out


def daily_from_rows(rows: DataFrame, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """The daily table of typed office rows, as ``daily_rain_features`` describes it."""
    dense = densify_days(day_peaks(rows), "gu", ["rain_day", "rain_max10", "rain_max60"])
    return trailing_day_sums(dense, "gu", "rain_day", windows).select(*DAILY_COLUMNS)


def daily_rain_features(readings: DataFrame, stations: DataFrame, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Dense per-district daily rain with peak intensities and trailing windows.

    Only office files count. Per district and date: rain_day = sum, rain_max10 =
    largest 10-minute amount, rain_max60 = largest 6-row rolling sum. Dates run
    without gap from the district's first to last date (absent days 0).
    """
    return daily_from_rows(office_rows(readings, stations), windows)


def gauge_peak_intensity(readings: DataFrame) -> DataFrame:
    """Per gauge (NFC name) and date: total, largest 10-minute amount, largest 6-row sum, row count.

    Rows without a readable time are left out with their day; an earlier filter would parse each time twice.
    """
    names = readings.select("station").distinct().withColumn("station_nfc", nfc(F.col("station")))
    rows = readings.select(
        "file_name",
        "line_no",
        "station",
        reading_time(F.col("time")).alias("dt"),
        F.coalesce(reading_amount(F.col("rain10")), F.lit(0.0)).alias("rain10"),
    )
    rows = rows.join(broadcast_if_small(names), on="station", how="left").select(
        "file_name", "line_no", F.col("station_nfc").alias("station"), "dt", F.to_date("dt").alias("date"), "rain10"
    )
    names = {"rain_day": "total", "rain_max10": "max10", "rain_max60": "max60", "readings": "rows"}
    return day_peaks(rows, "station").withColumnsRenamed(names)


def reading_reject_report(readings: DataFrame) -> DataFrame:
    """Per file name as written: rows, unreadable times, unreadable amounts, time span."""
    dt = reading_time(F.col("time"))
    return readings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dt.isNull()).alias("bad_time"),
        F.count_if(reading_amount(F.col("rain10")).isNull()).alias("bad_amount"),
        F.min(dt).alias("first_dt"),
        F.max(dt).alias("last_dt"),
    )


def gauge_quality_summary(readings: DataFrame) -> DataFrame:
    """Per gauge (NFC): files, rows, times carried by several rows and times with conflicting amounts."""
    names = readings.select("station").distinct().withColumn("station_nfc", nfc(F.col("station")))
    rows = readings.select(
        "station",
        "file_name",
        reading_time(F.col("time")).alias("dt"),
        F.coalesce(reading_amount(F.col("rain10")), F.lit(0.0)).alias("amount"),
    ).where(F.col("dt").isNotNull())
    rows = rows.join(broadcast_if_small(names), on="station", how="left").select(
        F.col("station_nfc").alias("station"), "file_name", "dt", "amount"
    )
    # Rows of one time meet by sorting: nearly every row has a time of its own, so a table of times would
    # hold more than the readings. The last row of a time knows their number and has the largest amount.
    # The number of tasks follows from that of the rows, as the few bytes of a shuffled row say little about its memory.
    same_time = Window.partitionBy("dt", "station").orderBy("amount")
    per_time = rows.repartition(readings.count() // TASK_READINGS + 1, "dt", "station").select(
        "station", "dt", F.row_number().over(same_time).alias("n"),
        (F.first("amount").over(same_time) < F.col("amount")).alias("conflict"),
        F.lead("amount").over(same_time).isNull().alias("is_last"),
    ).where("is_last")
    times = per_time.groupBy("station").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated_times"),
        F.count_if("conflict").alias("conflicting_times"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    files = rows.groupBy("station").agg(F.count_distinct("file_name").alias("files"))
    out = times.join(files, on="station", how="inner")
    return out.select(
        "station",
        "files",
        F.col("rows").cast("bigint").alias("rows"),
        "repeated_times",
        "conflicting_times",
        "first_dt",
        "last_dt",
    )


def district_calendar_span(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district: first and last date with rows, calendar days, days with rows, days filled with 0."""
    rows = office_rows(readings, stations)
    days = rows.select("gu", "date").distinct()
    out = days.groupBy("gu").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_with_rows")
    )
    out = out.withColumn("days", (F.datediff("last_date", "first_date") + 1).cast("bigint"))
    return out.select(
        "gu", "first_date", "last_date", "days", "days_with_rows", (F.col("days") - F.col("days_with_rows")).alias("days_filled")
    )


def daily_rain_arrays(daily: DataFrame) -> DataFrame:
    """Per district, rain_day of every date in order as one array (the scorer's input shape)."""
    out = daily.groupBy("gu").agg(
        F.min("date").alias("start_date"),
        F.array_sort(F.collect_list(F.struct("date", "rain_day"))).alias("_s"),
    )
    return out.select(
        "gu", "start_date", F.size("_s").alias("n"), F.transform("_s", lambda s: s["rain_day"]).alias("series")
    )


def monthly_rain_summary(daily: DataFrame) -> DataFrame:
    """Per district, year and month: total, wettest day, rainy days (>= 1 mm), largest 60-minute sum, days."""
    return (
        daily.groupBy("gu", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            from_units(F.sum(to_units(F.col("rain_day")))).alias("total_mm"),
            F.max("rain_day").alias("max_day_mm"),
            F.count_if(F.col("rain_day") >= 1.0).alias("rainy_days"),
            F.max("rain_max60").alias("max60_mm"),
            F.count(F.lit(1)).alias("days"),
        )
        .select("gu", F.col("year").cast("int"), F.col("month").cast("int"), "total_mm", "max_day_mm", "rainy_days", "max60_mm", "days")
    )


def approx_gauge_daily_quantiles(peaks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per gauge: number of days and approximate 50th, 90th, 99th percentiles of daily totals.

    ``approx_percentile`` keeps a bounded sketch per gauge (relative rank error
    1/accuracy), so a gauge with years of days never gathers its values.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    out = peaks.groupBy("station").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return out.select("station", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def gauge_network_rollup(peaks: DataFrame, daily: DataFrame) -> DataFrame:
    """Per date in either table: reporting gauges, districts, mean/max district rain, wet districts."""
    g = peaks.groupBy("date").agg(F.count_distinct("station").alias("gauges"))
    d = daily.groupBy("date").agg(
        F.count_distinct("gu").alias("districts"),
        F.avg("rain_day").alias("mean_rain_day"),
        F.max("rain_day").alias("max_rain_day"),
        F.count_if(F.col("rain_day") >= 1.0).alias("wet_districts"),
    )
    out = g.join(d, on="date", how="full")
    return out.select(
        "date",
        F.coalesce("gauges", F.lit(0)).cast("bigint").alias("gauges"),
        F.coalesce("districts", F.lit(0)).cast("bigint").alias("districts"),
        "mean_rain_day",
        "max_rain_day",
        F.coalesce("wet_districts", F.lit(0)).cast("bigint").alias("wet_districts"),
    )
