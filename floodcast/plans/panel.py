"""Jobs that build the risk panel and the per-zone tables derived from it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.operators import panel as pn
from floodcast.operators import readings as rd
from floodcast.operators import records as rc
from floodcast.operators import zones as zn
from floodcast.sources.tables import read_table


def daily_and_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily district rain table and the clean records, from the raw tables."""
    daily = rd.daily_rain_features(read_table(spark, data_dir, "gauge_readings"), read_table(spark, data_dir, "gauge_stations"))
    records = rc.clean_flood_records(read_table(spark, data_dir, "trace_records"))
    # Both are read several times by the panel; the daily table holds one row per
    # district and day and the records are the rare positives, so keeping them is cheap.
    return daily.persist(StorageLevel.MEMORY_AND_DISK), records.persist(StorageLevel.MEMORY_AND_DISK)


def panel_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with helper columns (same-day records, earlier rows, district prior)."""
    return pn.build_panel_full(*daily_and_records(spark, data_dir))


def build_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone x candidate-day panel with target, rain and leak-free history features."""
    return pn.build_panel(*daily_and_records(spark, data_dir))


def candidate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate (district, day) pairs: wet days plus recorded flood days."""
    return pn.candidate_days(*daily_and_records(spark, data_dir))


def zone_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 target and same-day record count of every panel row."""
    return panel_full(spark, data_dir).select("adm_cd", "date", "y", "records")


def prior_flood_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier records of the zone and days since the last one, per panel row."""
    return panel_full(spark, data_dir).select("adm_cd", "date", "hist_flood_cnt_prior", "days_since_last_flood")


def prior_flood_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier records per earlier panel row of the zone."""
    return panel_full(spark, data_dir).select("adm_cd", "date", "prior_rows", "hist_flood_rate_prior")


def neighbor_group_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier records of the rest of the zone's district, per zone of the district."""
    return panel_full(spark, data_dir).select("adm_cd", "date", "gu_prior", "neighbor_gu_flood_prior")


def prev_year_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone records in the same month of the previous year, per panel row."""
    return panel_full(spark, data_dir).select("adm_cd", "date", "prev_year_same_month_cnt")


def prev_year_same_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone records in the same ISO week of the previous ISO year, per panel row."""
    return panel_full(spark, data_dir).select("adm_cd", "date", "prev_year_same_week_cnt")


def history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest history features per zone (the scoring lookup)."""
    return pn.history_snapshot(build_risk_panel(spark, data_dir))


def zone_coverage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones the scorer covers, ordered by code, with labels and the total."""
    snap = history_snapshot(spark, data_dir)
    return coverage_list(snap)


def coverage_list(snapshot: DataFrame) -> DataFrame:
    """Ordinal by code, labels and total count of the covered zones.

    The ordinal is a global rank: ranges of codes are numbered by a range-partitioned
    sort plus per-partition offsets, never by a single-partition window.
    """
    from floodcast.operators.joins import with_one_row
    from floodcast.operators.ranking import global_row_number

    total = snapshot.agg(F.count(F.lit(1)).alias("total"))
    ranked = global_row_number(snapshot.select("adm_cd", "gu", "dong_label"), "adm_cd", "ordinal")
    return with_one_row(ranked, total).select(
        "adm_cd", F.col("ordinal").cast("int"), "gu", "dong_label", "total"
    )


def panel_rain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows without rain per district, and whether the daily table knows the district."""
    daily, records = daily_and_records(spark, data_dir)
    return pn.panel_rain_gaps(pn.build_panel(daily, records), daily)


def group_constancy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain constancy within (district code, date) and zones per district code."""
    return pn.group_constancy_check(build_risk_panel(spark, data_dir))


def panel_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel size per year: rows, zones, positives, rate."""
    return pn.panel_year_summary(build_risk_panel(spark, data_dir))


def zone_static_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: identity, building-type composition, dominant type, terrain placeholders."""
    return zn.zone_static_table(rc.clean_flood_records(read_table(spark, data_dir, "trace_records")))


def zone_adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of zones sharing a district name."""
    return zn.zone_adjacency_edges(rc.clean_flood_records(read_table(spark, data_dir, "trace_records")))


def terrain_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static zone identity with external terrain attributes; all-null metrics left out."""
    static = zone_static_table(spark, data_dir)
    return zn.terrain_merge(static, read_table(spark, data_dir, "zone_terrain"))
