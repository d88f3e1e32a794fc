"""Jobs over the gauge readings: typed rows, daily district rain and gauge profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodcast.operators import readings as rd
from floodcast.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "gauge_readings"), read_table(spark, data_dir, "gauge_stations")


def daily_rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-district daily rain table with peak intensities and trailing windows."""
    return rd.daily_rain_features(*_inputs(spark, data_dir))


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw gauge row typed: NFC station, district, parsed time, amount, office flag."""
    return rd.typed_readings(*_inputs(spark, data_dir))


def station_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of every gauge name seen in the readings."""
    return rd.station_group_map(*_inputs(spark, data_dir))


def reading_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows whose time or amount cannot be read."""
    return rd.reading_reject_report(read_table(spark, data_dir, "gauge_readings"))


def gauge_peak_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and date: total, peak 10-minute amount, peak 6-row sum."""
    return rd.gauge_peak_intensity(read_table(spark, data_dir, "gauge_readings"))


def gauge_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge: files, rows, repeated and conflicting times."""
    return rd.gauge_quality_summary(read_table(spark, data_dir, "gauge_readings"))


def district_calendar_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: span of the daily series and days filled with 0."""
    return rd.district_calendar_span(*_inputs(spark, data_dir))


def daily_rain_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: the dense daily series as one ordered array."""
    return rd.daily_rain_arrays(rd.daily_rain_features(*_inputs(spark, data_dir)))


def monthly_rain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and month: totals, wettest day, rainy days."""
    return rd.monthly_rain_summary(rd.daily_rain_features(*_inputs(spark, data_dir)))


def approx_gauge_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge: approximate median, 90th and 99th percentile of daily totals."""
    return rd.approx_gauge_daily_quantiles(rd.gauge_peak_intensity(read_table(spark, data_dir, "gauge_readings")))


def gauge_network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide daily monitoring: reporting gauges and district rain statistics per date."""
    readings, stations = _inputs(spark, data_dir)
    return rd.gauge_network_rollup(rd.gauge_peak_intensity(readings), rd.daily_rain_features(readings, stations))
