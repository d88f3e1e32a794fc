"""Isotonic calibration and quantile grids.

The isotonic fit runs on one row per distinct score (its row count as weight
and its positive share as label), which is the same least-squares problem as
fitting the raw rows and is solved by Spark ML's distributed pool-adjacent-
violators algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodcast.operators.quantiles import exact_quantiles


def isotonic_table(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row per distinct x: rows, positives, label = positive share."""
    return df.groupBy(F.col(x).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(y).cast("bigint")).alias("positives")
    ).withColumn("label", F.col("positives") / F.col("rows"))


def fit_isotonic(df: DataFrame, x: str, y: str) -> tuple[list[float], list[float], DataFrame]:
    """Non-decreasing least-squares fit of y on x.

    Returns the step-function points (boundaries, predictions) and the
    per-distinct-x table with its fitted value.
    """
    table = isotonic_table(df, x, y).persist()
    model = IsotonicRegression(featuresCol="x", labelCol="label", weightCol="rows", isotonic=True).fit(table)
    bx = [float(v) for v in model.boundaries.toArray()]
    by = [float(v) for v in model.predictions.toArray()]
    fitted = model.transform(table).select("x", "rows", "positives", F.col("prediction").alias("fitted"))
    return bx, by, fitted


def quantile_grid(df: DataFrame, col: str, points: int = 101) -> list[float]:
    """Exact quantiles q/(points-1) of ``col`` with linear interpolation (numpy's default)."""
    probs = [i / (points - 1) for i in range(points)]
    row = exact_quantiles(df.select(col, F.lit(0).alias("_all")), col, probs, "_all").first()
    return [float(v) for v in row["quantiles"]] if row else []


def approx_quantile_grid(df: DataFrame, col: str, points: int = 101, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantile grid with exact ends: rank error at most 1/accuracy of the rows."""
    probs = [i / (points - 1) for i in range(1, points - 1)]
    agg = df.agg(
        F.min(col).alias("lo"), F.max(col).alias("hi"), F.percentile_approx(col, probs, accuracy).alias("mid")
    )
    arr = F.concat(F.array(F.col("lo").cast("double")), F.col("mid").cast("array<double>"), F.array(F.col("hi").cast("double")))
    out = agg.select(F.posexplode(arr).alias("q", "value"))
    return out.select(F.col("q").cast("int"), "value")


def percentile_rank(col, grid: Sequence[float]):
    """Number of grid points <= value, capped at 100."""
    arr = F.array(*[F.lit(float(g)) for g in grid]).cast("array<double>")
    return F.least(F.lit(100), F.size(F.filter(arr, lambda g: g <= col.cast("double")))).cast("int")


def tier(col, warning: float, danger: float):
    """danger when >= danger cut, warning when >= warning cut, else info."""
    c = col.cast("double")
    return F.when(c >= F.lit(danger), "danger").when(c >= F.lit(warning), "warning").otherwise("info")
