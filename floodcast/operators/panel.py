"""The (zone, candidate day) panel with its 0/1 target and leak-free history features.

History features of a row at date t use only records dated strictly before t.
They are computed without any theta join: records are pre-aggregated to
(zone, date) counts, unioned with the panel keys, and read through range
frames that end one day before the row. Every window is partitioned by zone or
district and ordered by day, so a window partition holds at most one row per
calendar day whatever the record volume.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodcast.functions.parse import iso_week, iso_year
from floodcast.operators.joins import broadcast_if_small, with_one_row
from floodcast.operators.records import flood_zones

RAIN_COLUMNS = (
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

HISTORY_COLUMNS = (
    "hist_flood_cnt_prior",
    "days_since_last_flood",
    "prev_year_same_month_cnt",
    "prev_year_same_week_cnt",
    "hist_flood_rate_prior",
    "neighbor_gu_flood_prior",
)

PANEL_COLUMNS = (
    "adm_cd",
    "gu",
    "dong_label",
    "gu_code",
    "date",
    *RAIN_COLUMNS,
    "y",
    *HISTORY_COLUMNS,
)

# Days at or above this daily rain are candidate days of their district.
MIN_CANDIDATE_MM = 1.0


def candidate_days(
    daily: DataFrame, records: DataFrame, min_mm: float = MIN_CANDIDATE_MM, months: Iterable[int] | None = None
) -> DataFrame:
    """Distinct (gu, date): wet days of the daily table plus every record's (gu, date)."""
    wet = daily.where(F.col("rain_day") >= min_mm).select("gu", "date", F.lit(True).alias("wet"))
    rec = records.select("gu", "date").distinct().withColumn("recorded", F.lit(True))
    out = wet.join(rec, on=["gu", "date"], how="full")
    out = out.select(
        "gu", "date", F.coalesce("wet", F.lit(False)).alias("wet"), F.coalesce("recorded", F.lit(False)).alias("recorded")
    )
    if months is not None:
        out = out.where(F.month("date").isin([int(m) for m in months]))
    return out


def _day(col: str = "date"):
    return F.unix_date(F.col(col))


def district_prior(cand: DataFrame, records: DataFrame) -> DataFrame:
    """Per candidate (gu, date): records filed under that gu text dated strictly before the date."""
    rec = records.groupBy("gu", "date").agg(F.count(F.lit(1)).alias("_n"))
    keys = cand.select("gu", "date", F.lit(0).cast("bigint").alias("_n"), F.lit(1).alias("_is_key"))
    u = keys.unionByName(rec.withColumn("_is_key", F.lit(0)))
    w = Window.partitionBy("gu").orderBy(_day()).rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("gu_prior", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint"))
    return u.where(F.col("_is_key") == 1).select("gu", "date", "gu_prior")


def build_panel_full(
    daily: DataFrame,
    records: DataFrame,
    min_mm: float = MIN_CANDIDATE_MM,
    months: Iterable[int] | None = None,
    zones: DataFrame | None = None,
) -> DataFrame:
    """The panel with helper columns: records (same-day count), prior_rows, gu_prior, zones_in_gu.

    ``zones`` defaults to the zone table of ``records``; an incremental refresh
    passes the zone table of all records while ``records`` holds a subset.
    """
    zones = (zones if zones is not None else flood_zones(records)).select("adm_cd", "gu", "dong_label", "gu_code")
    cand = candidate_days(daily, records, min_mm, months).select("gu", "date")

    # District-level inputs stay at (gu, date) grain until the fan-out.
    rain = daily.select("gu", "date", *RAIN_COLUMNS)
    cand = cand.join(rain, on=["gu", "date"], how="left")
    cand = cand.join(district_prior(cand.select("gu", "date"), records), on=["gu", "date"], how="left")
    per_gu = zones.where(F.col("gu").isNotNull()).groupBy("gu").agg(F.count(F.lit(1)).alias("zones_in_gu"))
    zones = zones.join(per_gu, on="gu", how="left")

    # Fan-out: every zone x every candidate day of its district. The zone table is
    # broadcast only after its size is checked; the candidate side streams.
    panel = cand.join(broadcast_if_small(zones), on="gu", how="inner")

    # Zone-level history from one union of panel keys and per-day record counts.
    rec = records.groupBy("adm_cd", "date").agg(F.count(F.lit(1)).alias("_n"))
    rows = panel.withColumn("_n", F.lit(0).cast("bigint")).withColumn("_is_row", F.lit(1))
    u = rows.unionByName(rec.withColumn("_is_row", F.lit(0)), allowMissingColumns=True)
    by_zone = Window.partitionBy("adm_cd")
    w_day = by_zone.orderBy(_day())
    before = w_day.rangeBetween(Window.unboundedPreceding, -1)
    month_key = F.year("date") * 12 + F.month("date")
    week_key = iso_year(F.col("date")) * 100 + iso_week(F.col("date"))
    u = (
        u.withColumn("hist_flood_cnt_prior", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint"))
        .withColumn("_last", F.max(F.when(F.col("_n") > 0, F.col("date"))).over(before))
        .withColumn("records", F.coalesce(F.sum("_n").over(w_day.rangeBetween(0, 0)), F.lit(0)).cast("bigint"))
        .withColumn("prior_rows", F.coalesce(F.sum("_is_row").over(before), F.lit(0)).cast("bigint"))
        .withColumn(
            "prev_year_same_month_cnt",
            F.coalesce(F.sum("_n").over(by_zone.orderBy(month_key).rangeBetween(-12, -12)), F.lit(0)).cast("bigint"),
        )
        .withColumn(
            "prev_year_same_week_cnt",
            F.coalesce(F.sum("_n").over(by_zone.orderBy(week_key).rangeBetween(-100, -100)), F.lit(0)).cast("bigint"),
        )
    )
    p = u.where(F.col("_is_row") == 1)
    p = p.withColumns(
        {
            "y": (F.col("records") > 0).cast("int"),
            "days_since_last_flood": F.coalesce(F.datediff("date", "_last"), F.lit(-1)).cast("int"),
            "hist_flood_rate_prior": F.when(
                F.col("prior_rows") > 0, F.col("hist_flood_cnt_prior").cast("double") / F.col("prior_rows")
            ).otherwise(F.lit(0.0)),
            "neighbor_gu_flood_prior": (F.col("gu_prior") - F.col("hist_flood_cnt_prior")).cast("double")
            / F.col("zones_in_gu"),
        }
    )
    return p.select(*PANEL_COLUMNS, "records", "prior_rows", "gu_prior", "zones_in_gu")


def build_panel(
    daily: DataFrame, records: DataFrame, min_mm: float = MIN_CANDIDATE_MM, months: Iterable[int] | None = None
) -> DataFrame:
    """Zone x candidate-day panel: identity, rain features, target and leak-free history features."""
    return build_panel_full(daily, records, min_mm, months).select(*PANEL_COLUMNS)


def history_snapshot(panel: DataFrame) -> DataFrame:
    """Per zone, each identity and history column at its last non-null value in date order."""
    cols = ("gu", "dong_label", "gu_code", "hist_flood_cnt_prior", "hist_flood_rate_prior", "days_since_last_flood",
            "prev_year_same_month_cnt", "prev_year_same_week_cnt", "neighbor_gu_flood_prior")
    aggs = [F.expr(f"max_by({c}, date) FILTER (WHERE {c} IS NOT NULL)").alias(c) for c in cols]
    return panel.groupBy("adm_cd").agg(*aggs).select("adm_cd", *cols)


def panel_rain_gaps(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Per panel district: rows, rows without rain, whether the daily table knows it, positives without rain."""
    known = daily.select("gu").distinct().withColumn("in_daily", F.lit(True))
    per = panel.groupBy("gu").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rain_day").isNull()).alias("null_rain_rows"),
        F.count_if((F.col("y") == 1) & F.col("rain_day").isNull()).alias("positives_null_rain"),
    )
    out = per.join(known, on="gu", how="left")
    return out.select(
        "gu", "rows", "null_rain_rows", F.coalesce("in_daily", F.lit(False)).alias("in_daily"), "positives_null_rain"
    )


def group_constancy_check(panel: DataFrame) -> DataFrame:
    """Cells (gu_code, date) and those where rain_day is not constant; zones per district code."""
    cells = panel.groupBy("gu_code", "date").agg(F.count_distinct("rain_day").alias("_v"))
    c = cells.agg(F.count(F.lit(1)).alias("cells"), F.count_if(F.col("_v") > 1).alias("broken"))
    z = panel.groupBy("gu_code").agg(F.count_distinct("adm_cd").alias("_z")).agg(
        F.min("_z").alias("zones_min"), F.max("_z").alias("zones_max"), F.avg("_z").alias("zones_mean")
    )
    return with_one_row(c, z).select("cells", "broken", "zones_min", "zones_max", "zones_mean")


def panel_year_summary(panel: DataFrame) -> DataFrame:
    """Per year: rows, zones, positives, positive rate, date span."""
    return (
        panel.groupBy(F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("adm_cd").alias("zones"),
            F.sum("y").cast("bigint").alias("positives"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            F.col("year").cast("int"), "rows", "zones", "positives",
            (F.col("positives") / F.col("rows")).alias("rate"), "first_date", "last_date",
        )
    )
