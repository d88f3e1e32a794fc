"""The risk panel: brute-force SQL and the leak guard."""

import datetime as dt

from pyspark.sql import functions as F

from floodcast.operators import panel as pn
from floodcast.plans import panel, reference_sql
from oracle import assert_same, duckdb_result


def test_panel_matches_bruteforce_sql(spark, sf_small):
    got = panel.build_risk_panel(spark, sf_small)
    assert_same(got, duckdb_result(sf_small, reference_sql("build_risk_panel")), key=["adm_cd", "date"])


def _records(spark, rows):
    return spark.createDataFrame(
        rows,
        "trace_id bigint, adm_cd bigint, gu string, date date, depth_m double, elev_pt double, "
        "btype string, zone_text string, src_year int, dong_label string",
    )


def test_later_records_never_change_earlier_rows(spark):
    d = dt.date
    daily = spark.createDataFrame(
        [("A구", d(2023, 7, i), 5.0) for i in range(1, 11)], "gu string, date date, rain_day double"
    )
    for c in pn.RAIN_COLUMNS[1:]:
        daily = daily.withColumn(c, F.lit(1.0))
    base = [
        (1, 1100100100, "A구", d(2023, 7, 3), 0.1, None, "road", "x", 2023, "가동"),
        (2, 1100100100, "A구", d(2023, 7, 3), 0.2, None, "road", "x", 2023, "가동"),
        (3, 1100100200, "A구", d(2023, 7, 5), 0.1, None, "other", "y", 2023, None),
    ]
    extra = base + [
        (4, 1100100100, "A구", d(2023, 7, 6), 0.1, None, "road", "x", 2023, "가동"),
        (5, 1100100200, "A구", d(2023, 7, 6), 0.1, None, "road", "y", 2023, None),
    ]
    a = pn.build_panel(daily, _records(spark, base)).where(F.col("date") <= d(2023, 7, 6))
    b = pn.build_panel(daily, _records(spark, extra)).where(F.col("date") <= d(2023, 7, 6))
    cols = ["adm_cd", "date", "hist_flood_cnt_prior", "days_since_last_flood", "neighbor_gu_flood_prior"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())
    row = b.where((F.col("adm_cd") == 1100100100) & (F.col("date") == d(2023, 7, 6))).first()
    assert row["hist_flood_cnt_prior"] == 2 and row["days_since_last_flood"] == 3 and row["y"] == 1
