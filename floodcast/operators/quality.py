"""Panel diagnostics: feature profiles, target signal, extreme-rain coverage.

Per-feature statistics run on a long (feature, value, y) view of the panel, so
one partial-aggregating groupBy serves every feature. Exact quantiles hold a
bounded number of values at a time (``quantiles``); the approximate variants use
``percentile_approx`` sketches and read the rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodcast.operators.joins import broadcast_if_small
from floodcast.operators.metrics import rank_metrics
from floodcast.operators.quantiles import exact_quantiles

# The 15 continuous model features, in model order.
FEATURES: tuple[str, ...] = (
    "rain_day",
    "rain_1d",
    "rain_3d",
    "rain_7d",
    "rain_14d",
    "rain_30d",
    "rain_ante7",
    "rain_max10",
    "rain_max60",
    "hist_flood_cnt_prior",
    "hist_flood_rate_prior",
    "days_since_last_flood",
    "prev_year_same_month_cnt",
    "prev_year_same_week_cnt",
    "neighbor_gu_flood_prior",
)
RAIN_FEATURES: tuple[str, ...] = FEATURES[:9]


def to_long(panel: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("y",)) -> DataFrame:
    """One row per (panel row, feature): feature name, value as double, and the ``keep`` columns."""
    pairs = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in features)
    stacked = F.expr(f"stack({len(features)}, {pairs}) AS (feature, value)")
    return panel.select(*keep, stacked)


def feature_profile(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: rows, non-null rows, sample std, share of rows not 0 (nulls count), distinct values."""
    long = to_long(panel, features)
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("non_null"),
        F.stddev_samp("value").alias("std"),
        (F.count_if(F.col("value").isNull() | (F.col("value") != 0)) / F.count(F.lit(1))).alias("nonzero_share"),
        F.count_distinct("value").alias("distinct"),
    )


def feature_medians(long: DataFrame) -> DataFrame:
    """Exact median of the non-null values of each feature (mean of the middle two for even counts)."""
    names = long.select("feature").distinct()  # a feature without any value has a null median
    return names.join(exact_quantiles(long, "value", [0.5], "feature"), "feature", "left").select("feature", F.col("quantiles")[0].alias("median"))


def filled_long(panel: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("y",)) -> DataFrame:
    """Long view with x = value, or the feature's median when null."""
    long = to_long(panel, features, keep)
    med = broadcast_if_small(feature_medians(long))
    return long.join(med, on="feature", how="left").withColumn("x", F.coalesce("value", "median"))


def feature_target_correlation(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: median and Pearson correlation of the median-filled value with y (null if constant)."""
    long = filled_long(panel, features)
    return long.groupBy("feature").agg(
        F.first("median", ignorenulls=True).alias("median"),
        F.when(F.stddev_pop("x") > 0, F.corr("x", F.col("y").cast("double"))).alias("corr"),
    )


def _lift(long: DataFrame, q90: DataFrame) -> DataFrame:
    x = long.join(broadcast_if_small(q90), on="feature", how="left")
    top = F.col("x") >= F.col("q90")
    out = x.groupBy("feature").agg(
        F.first("q90", ignorenulls=True).alias("q90"),
        F.count_if(top).alias("top_rows"),
        F.avg(F.when(top, F.col("y"))).alias("_top_rate"),
        F.avg("y").alias("_rate"),
    )
    return out.select(
        "feature", "q90", "top_rows", F.when(F.col("_rate") > 0, F.col("_top_rate") / F.col("_rate")).alias("lift")
    )


def top_decile_lift(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: exact 0.9 quantile of the filled value, rows at or above it, their flood rate / overall."""
    long = filled_long(panel, features)
    q90 = exact_quantiles(long, "x", [0.9], "feature").select("feature", F.col("quantiles")[0].alias("q90"))
    return _lift(long, q90)


def approx_top_decile_lift(panel: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = 10_000) -> DataFrame:
    """As top_decile_lift with an approximate 0.9 quantile (rank error at most 1/accuracy of the rows)."""
    long = filled_long(panel, features)
    q90 = long.groupBy("feature").agg(F.percentile_approx("x", 0.9, accuracy).alias("q90"))
    return _lift(long, q90)


def event_rate_by_threshold(panel: DataFrame, thresholds: Sequence[float] = (80.0, 150.0)) -> DataFrame:
    """Per threshold: rows with rain_day at or above it, positives among them, rate."""
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col("rain_day") >= F.lit(float(t))
        aggs += [F.count_if(hit).alias(f"_n{i}"), F.count_if(hit & (F.col("y") == 1)).alias(f"_p{i}")]
    one = panel.agg(*aggs)
    pairs = ", ".join(f"CAST({float(t)} AS DOUBLE), _n{i}, _p{i}" for i, t in enumerate(thresholds))
    out = one.select(F.expr(f"stack({len(thresholds)}, {pairs}) AS (threshold_mm, n, positives)"))
    return out.select("threshold_mm", "n", "positives", F.when(F.col("n") > 0, F.col("positives") / F.col("n")).alias("rate"))


def extreme_rain_coverage(panel: DataFrame) -> DataFrame:
    """Largest daily rain and counts of rows above 200 and 300 mm (and positives above 200)."""
    return panel.agg(
        F.max("rain_day").alias("max_rain_day"),
        F.count_if(F.col("rain_day") > 200).alias("rows_over_200"),
        F.count_if(F.col("rain_day") > 300).alias("rows_over_300"),
        F.count_if((F.col("rain_day") > 200) & (F.col("y") == 1)).alias("positives_over_200"),
    )


def class_conditional_auc(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature over non-null rows (nulls if there are none): mean on negatives, mean on positives, single-feature AUC."""
    long = to_long(panel, features)
    means = long.groupBy("feature").agg(
        F.avg(F.when(F.col("y") == 0, F.col("value"))).alias("mean_neg"),
        F.avg(F.when(F.col("y") == 1, F.col("value"))).alias("mean_pos"),
    )
    auc = rank_metrics(long.where(F.col("value").isNotNull()), "y", "value", ["feature"]).select("feature", "roc_auc")
    out = means.join(auc, on="feature", how="left")
    return out.select("feature", "mean_neg", "mean_pos", F.col("roc_auc").alias("auc"))


def rain7d_baseline_auc(panel: DataFrame, year: int = 2024) -> DataFrame:
    """No-model baseline on one year: ROC AUC and average precision of rain_7d (null as 0)."""
    rows = panel.where(F.col("date").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))
    rows = rows.select("y", F.coalesce(F.col("rain_7d"), F.lit(0.0)).alias("score"))
    return rank_metrics(rows, "y", "score").select("n", "positives", "roc_auc", "pr_auc")


def average_precision_by_year(panel: DataFrame, features: Sequence[str] = RAIN_FEATURES) -> DataFrame:
    """Per rain feature (null as 0) and year: average precision and ROC AUC; null without both classes."""
    long = to_long(panel.withColumn("year", F.year("date").cast("int")), features, keep=("y", "year"))
    long = long.withColumn("value", F.coalesce("value", F.lit(0.0)))
    m = rank_metrics(long, "y", "value", ["feature", "year"])
    both = (F.col("positives") > 0) & (F.col("n") > F.col("positives"))
    return m.select("feature", "year", F.when(both, F.col("pr_auc")).alias("ap"), F.when(both, F.col("roc_auc")).alias("roc_auc"))


def recall_at_k_by_year(panel: DataFrame, score: str = "rain_7d", ks: Sequence[int] = (20, 50)) -> DataFrame:
    """Per year and k: positives among the k highest scores (ties by zone, date) / positives of the year."""
    from floodcast.operators.metrics import recall_at_k

    rows = panel.select(
        F.year("date").cast("int").alias("year"), "adm_cd", "date", "y", F.coalesce(F.col(score), F.lit(0.0)).alias("_score")
    )
    return recall_at_k(rows, "y", "_score", ["adm_cd", "date"], ks, ["year"]).select("year", "k", "hits", "positives", "recall")
