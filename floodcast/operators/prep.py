"""Model inputs: train/test split, class weights, folds, imputation, scaling, one-hot.

Statistics are learned on the training year only and applied to every row.
Medians are exact; scaling uses the population standard
deviation with 1.0 for constant features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodcast.operators.joins import with_one_row
from floodcast.operators.quality import FEATURES
from floodcast.operators.ranking import prefix_sums

TRAIN_YEAR = 2023
TEST_YEAR = 2024
CATEGORY = "gu_code"


def year_rows(panel: DataFrame, year: int) -> DataFrame:
    """Rows dated in ``year``, as a date range so the filter reaches the scan."""
    lo = F.lit(f"{year}-01-01").cast("date")
    hi = F.lit(f"{year}-12-31").cast("date")
    return panel.where(F.col("date").between(lo, hi))


def class_balance_weight(train: DataFrame, label: str = "y") -> DataFrame:
    """Add weight = negatives / max(positives, 1) on positive rows, 1.0 on the others."""
    counts = train.agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    x = with_one_row(train, counts)
    w = F.when(F.col(label) == 1, F.col("_neg") / F.greatest(F.col("_pos"), F.lit(1))).otherwise(F.lit(1.0))
    return x.withColumn("weight", w.cast("double")).drop("_pos", "_neg")


def stratified_folds(
    train: DataFrame, k: int = 5, seed: int = 7, label: str = "y", keys: Sequence[str] = ("adm_cd", "date")
) -> DataFrame:
    """Add fold in 0..k-1: within each class rows are ranked by a seeded hash and dealt round-robin.

    Fold sizes inside a class differ by at most one. The rank is a bucketed
    prefix count per class, so the large class is never one window partition.
    """
    h = F.xxhash64(*[F.col(c) for c in keys], F.lit(seed))
    x = train.withColumn("_h", h).withColumn("_one", F.lit(1).cast("bigint"))
    x = prefix_sums(x, "_h", ["_one"], group_cols=[label], tie_cols=list(keys))
    return x.withColumn("fold", ((F.col("_one_cum") - 1) % k).cast("int")).drop("_h", "_one", "_one_cum")


@dataclass(frozen=True)
class FeaturePrep:
    """Per-feature median, mean and scale, and the pinned category list."""

    features: tuple[str, ...]
    medians: tuple[float, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    categories: tuple[int, ...]


def fit_feature_prep_df(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: position, exact median of non-null values, mean and population std after filling."""
    from floodcast.operators.quality import feature_medians, to_long

    long = to_long(train, features, keep=())
    med = feature_medians(long)
    filled = long.join(F.broadcast(med), on="feature").withColumn("x", F.coalesce("value", "median"))
    stats = filled.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("_std"))
    pos = F.create_map(*[item for i, f in enumerate(features) for item in (F.lit(f), F.lit(i))])
    out = med.join(stats, on="feature", how="left")
    return out.select(
        "feature",
        pos[F.col("feature")].cast("int").alias("position"),
        "median",
        "mean",
        F.when(F.col("_std") > 0, F.col("_std")).otherwise(F.lit(1.0)).alias("scale"),
    )


def fit_feature_prep(train: DataFrame, features: Sequence[str] = FEATURES) -> FeaturePrep:
    """Learn the preparation on training rows (the statistics are a handful of numbers)."""
    rows = {r["feature"]: r for r in fit_feature_prep_df(train, features).collect()}
    cats = [int(r[0]) for r in train.select(CATEGORY).where(F.col(CATEGORY).isNotNull()).distinct().orderBy(CATEGORY).collect()]
    return FeaturePrep(
        features=tuple(features),
        medians=tuple(float(rows[f]["median"]) if rows[f]["median"] is not None else 0.0 for f in features),
        means=tuple(float(rows[f]["mean"]) if rows[f]["mean"] is not None else 0.0 for f in features),
        scales=tuple(float(rows[f]["scale"]) if rows[f]["scale"] is not None else 1.0 for f in features),
        categories=tuple(cats),
    )


def feature_vector(prep: FeaturePrep) -> Column:
    """x = standardised features, null and NaN filled with the median, followed by the one-hot category block."""
    cont = [
        ((F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(m)) - F.lit(mu)) / F.lit(s))
        for f, m, mu, s in zip(prep.features, prep.medians, prep.means, prep.scales)
    ]
    onehot = [F.when(F.col(CATEGORY) == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in prep.categories]
    return F.array(*cont, *onehot)


def featurise(df: DataFrame, prep: FeaturePrep) -> DataFrame:
    """Add the model input vector ``x``."""
    return df.withColumn("x", feature_vector(prep))
