"""Zone tables, request checks, forecast days and statistics on small made-up tables with known results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodcast.functions.text import BUILDING_BUCKETS
from floodcast.operators import calibration, prep, quality, zones

A, B, C, D = 1111010100, 1111010200, 1114010100, 1111010300
FIRST, SECOND = sorted(BUILDING_BUCKETS)[:2]


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (1, A, None, FIRST, None), (2, A, "gu a", FIRST, "x동"), (3, A, "gu b", SECOND, "y동"), (4, B, "gu a", SECOND, None),
        (5, B, "gu a", FIRST, None), (6, C, None, SECOND, None), (7, D, "gu a", SECOND, None),
    ]
    return spark.createDataFrame(rows, "trace_id long, adm_cd long, gu string, btype string, dong_label string").withColumn("date", F.lit("2023-07-01").cast("date"))


def test_static_table_has_shares_and_the_dominant_type(records):
    found = {r["adm_cd"]: r for r in zones.zone_static_table(records).collect()}
    assert (found[A]["gu"], found[A]["dong_label"], found[A]["gu_code"]) == ("gu a", "x동", 11110)
    assert found[A][f"btype_frac_{FIRST}"] == pytest.approx(2 / 3) and found[A][f"btype_frac_{SECOND}"] == pytest.approx(1 / 3)
    assert {z: r["dominant_btype"] for z, r in found.items()} == {A: FIRST, B: FIRST, C: SECOND, D: SECOND}
    assert found[C]["gu"] is None and found[C]["elev_mean_m"] is None


def test_edges_join_zones_of_one_district_once(records):
    found = sorted((r["src_adm_cd"], r["dst_adm_cd"]) for r in zones.zone_adjacency_edges(records).collect())
    assert found == [(A, B), (A, D), (B, D)]


def test_terrain_metrics_without_a_value_are_left_out(spark, records):
    names = ", ".join(f"{c} {'string' if c == 'source' else 'double'}" for c in zones.TERRAIN_COLUMNS)
    empty = dict.fromkeys(zones.TERRAIN_COLUMNS)
    terrain = [{"adm_cd": A, **empty, "elev_mean_m": 5.0, "source": "map"}, {"adm_cd": 9, **empty, "slope_deg": 3.0}]
    merged = zones.terrain_merge(zones.zone_static_table(records), spark.createDataFrame(terrain, f"adm_cd long, {names}"))
    assert merged.columns == ["adm_cd", "gu", "dong_label", "gu_code", "elev_mean_m", "source"]
    assert {r["adm_cd"]: r["elev_mean_m"] for r in merged.collect()} == {A: 5.0, B: None, C: None, D: None}


def test_profile_and_lift_of_a_feature_with_a_null(spark):
    values = [(float(i), int(i in (0, 9))) for i in range(10)] + [(None, 0)]
    panel = spark.createDataFrame(values, "rain_day double, y int")
    profile = quality.feature_profile(panel, ["rain_day"]).first()
    assert (profile["n"], profile["non_null"], profile["distinct"]) == (11, 10, 10)
    assert profile["std"] == pytest.approx(np.std(range(10), ddof=1)) and profile["nonzero_share"] == pytest.approx(10 / 11)
    lift = quality.top_decile_lift(panel, ["rain_day"]).first()
    assert (lift["q90"], lift["top_rows"]) == (8.0, 2) and lift["lift"] == pytest.approx(0.5 / (2 / 11))


def test_folds_are_even_within_each_class(spark):
    rows = spark.range(30).select(F.col("id").alias("adm_cd"), F.lit("2023-07-01").cast("date").alias("date"), (F.col("id") < 7).cast("int").alias("y"))
    folds = lambda: sorted((r["adm_cd"], r["y"], r["fold"]) for r in prep.stratified_folds(rows, 5).collect())
    found = folds()
    for y, size in ((1, 7), (0, 23)):
        counts = np.bincount([f for _, label, f in found if label == y], minlength=5)
        assert counts.sum() == size and counts.max() - counts.min() <= 1 and len(counts) == 5
    assert folds() == found


def test_isotonic_fit_pools_what_falls(spark):
    rows = spark.createDataFrame([(1.0, 0), (1.0, 1), (2.0, 0), (3.0, 1), (4.0, 1)], "x double, y int")
    fitted = {r["x"]: r["fitted"] for r in calibration.fit_isotonic(rows, "x", "y")[2].collect()}
    assert fitted == pytest.approx({1.0: 1 / 3, 2.0: 1 / 3, 3.0: 1.0, 4.0: 1.0})


def test_percentiles_and_tiers_follow_the_grid(spark):
    values = np.random.default_rng(0).exponential(size=257)
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    grid = calibration.quantile_grid(table, "v")
    assert grid == pytest.approx(np.quantile(values, np.arange(101) / 100).tolist())
    ranked = table.select("v", calibration.percentile_rank(F.col("v"), grid).alias("p"), calibration.tier(F.col("v"), grid[85], grid[99]).alias("t")).collect()
    for r in ranked:
        assert r["p"] == min(100, sum(g <= r["v"] for g in grid))
        assert r["t"] == ("danger" if r["v"] >= grid[99] else "warning" if r["v"] >= grid[85] else "info")


def test_zone_pairs_of_a_large_district_are_made_in_blocks(spark):
    from itertools import combinations

    from floodcast.operators.zones import zone_adjacency_edges

    zones = [(i, i, "A" if i % 3 else "B", None) for i in range(60)] + [(99, 99, None, None)]
    records = spark.createDataFrame(zones, "trace_id long, adm_cd long, gu string, dong_label string").selectExpr("*", "date'2023-07-01' AS date")
    found = sorted((r[0], r[1]) for r in zone_adjacency_edges(records, block_zones=7).collect())
    assert found == [(a, b) for a, b in combinations(range(60), 2) if (a % 3 == 0) == (b % 3 == 0)]
