"""Jobs that train, calibrate, evaluate, export and audit the flood model.

One training run fits, in lockstep on a single pass per tree level, the five
cross-validation fold models, the final model on all training rows and the
three cross-fitting models. Out-of-fold scores of the fold models feed the
isotonic calibration; the final model plus that calibration is the deployed
scorer. A run is kept for the life of the Spark session per data folder and
settings, so the jobs below share it instead of refitting.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodcast.operators import prep as pp
from floodcast.operators.boosting import BoostParams, Forest, fit_forests, run_fits
from floodcast.operators.calibration import (
    approx_quantile_grid,
    fit_isotonic,
    percentile_rank,
    quantile_grid,
    tier,
)
from floodcast.operators.metrics import rank_metrics, recall_at_k
from floodcast.operators.model import Model, model_from_df, model_to_df, probability_udf
from floodcast.operators.quality import FEATURES, RAIN_FEATURES
from floodcast.plans.panel import build_risk_panel
from floodcast.session import checkpoint_dir, output_root
from floodcast.sources.tables import read_table

# Settings tried by the search that precedes every training.
TRIALS = 40
FOLDS = 5
CROSS_FOLDS = 3
SEED = 7
RISK_CUTS = (85, 99)


@dataclass
class Training:
    panel: DataFrame
    train: DataFrame
    test: DataFrame
    prep: pp.FeaturePrep
    params: BoostParams
    fold_forests: list[Forest]
    final: Forest
    cross_forests: list[Forest]
    oof: DataFrame
    iso_x: list[float]
    iso_y: list[float]
    cross_iso: list[tuple[list[float], list[float]]]
    model: Model


_RUNS: dict[tuple, Training] = {}


def monotone_vector(n_features: int) -> list[int]:
    """+1 on the 9 rain features (the first 9 inputs), 0 on the rest."""
    return [1] * len(RAIN_FEATURES) + [0] * (n_features - len(RAIN_FEATURES))


def input_files(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Files behind the panel: new data in the same folder means a new training."""
    return tuple(sorted(f for t in ("gauge_readings", "gauge_stations", "trace_records") for f in read_table(spark, data_dir, t).inputFiles()))


def prepared_sets(spark: SparkSession, data_dir: str, seed: int = SEED):
    """Panel, weighted train rows with 5- and 3-fold labels, test rows and the fitted preparation."""
    # The panel and the labelled training rows are written to the shared
    # checkpoint folder: that cuts their lineage (the fitting loop reads them
    # many times) and lets a lost executor's share be re-read, not recomputed.
    panel = build_risk_panel(spark, data_dir).checkpoint(eager=True)
    train = pp.year_rows(panel, pp.TRAIN_YEAR)
    test = pp.year_rows(panel, pp.TEST_YEAR)
    train = pp.class_balance_weight(train)
    train = pp.stratified_folds(train, FOLDS, seed).checkpoint(eager=True)
    train = pp.stratified_folds(train.withColumnRenamed("fold", "_fold5"), CROSS_FOLDS, seed + 1)
    train = train.withColumnRenamed("fold", "fold3").withColumnRenamed("_fold5", "fold").checkpoint(eager=True)
    prep = pp.fit_feature_prep(train)
    train = pp.featurise(train, prep).persist(StorageLevel.MEMORY_AND_DISK)
    test = pp.featurise(test, prep).persist(StorageLevel.MEMORY_AND_DISK)
    return panel, train, test, prep


def scores_by_fold(df: DataFrame, forests: list[Forest], fold_col: str, out: str) -> DataFrame:
    """Sigmoid of the margin of forests[fold] for each row (the model that did not see the row)."""

    @F.pandas_udf(T.DoubleType())
    def _score(x: pd.Series, fold: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        mat = np.vstack([np.asarray(v, dtype=float) for v in x])
        res = np.zeros(len(x))
        f = fold.to_numpy()
        for k, forest in enumerate(forests):
            sel = f == k
            if sel.any():
                res[sel] = 1.0 / (1.0 + np.exp(-forest.margin(mat[sel])))
        return pd.Series(res)

    return df.withColumn(out, _score(F.col("x"), F.col(fold_col)))


def raw_udf(forest: Forest):
    @F.pandas_udf(T.DoubleType())
    def _raw(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        mat = np.vstack([np.asarray(v, dtype=float) for v in x])
        return pd.Series(1.0 / (1.0 + np.exp(-forest.margin(mat))))

    return _raw


def train_run(spark: SparkSession, data_dir: str, params: BoostParams | None = None, seed: int = SEED) -> Training:
    """Fit (or reuse) the full training run for a data folder, with the best settings of a search unless given."""
    key = (spark.sparkContext.applicationId, data_dir, input_files(spark, data_dir), params, seed)
    if key in _RUNS:
        return _RUNS[key]
    checkpoint_dir(spark)
    panel, train, test, prep = prepared_sets(spark, data_dir, seed)
    n_features = len(FEATURES) + len(prep.categories)
    if params is None:
        found = search_settings(train, n_features, TRIALS, seed)
        params = found[best_trial(found)][0]
    masks = [F.col("fold") != k for k in range(FOLDS)] + [F.lit(True)] + [F.col("fold3") != k for k in range(CROSS_FOLDS)]
    forests = fit_forests(train, n_features, masks, params, monotone_vector(n_features))
    fold_forests, final, cross = forests[:FOLDS], forests[FOLDS], forests[FOLDS + 1:]

    oof = scores_by_fold(train, fold_forests, "fold", "score").persist(StorageLevel.MEMORY_AND_DISK)
    iso_x, iso_y, _ = fit_isotonic(oof, "score", "y")
    cross_iso = []
    for k in range(CROSS_FOLDS):
        held = train.where(F.col("fold3") == k).withColumn("raw", raw_udf(cross[k])(F.col("x")))
        bx, by, _ = fit_isotonic(held, "raw", "y")
        cross_iso.append((bx, by))
    model0 = Model(prep, final, iso_x, iso_y, [], 0.0, 0.0, monotone_vector(n_features))
    train_p = train.withColumn("p", probability_udf(model0)(F.col("x")))
    grid = quantile_grid(train_p, "p", 101)
    model = Model(prep, final, iso_x, iso_y, grid, grid[RISK_CUTS[0]], grid[RISK_CUTS[1]], monotone_vector(n_features))
    run = Training(panel, train, test, prep, params, fold_forests, final, cross, oof, iso_x, iso_y, cross_iso, model)
    _RUNS[key] = run
    return run


def score_with(model: Model, df: DataFrame, out: str = "probability") -> DataFrame:
    """Calibrated probability, percentile and level of each row with a feature vector ``x``."""
    p = probability_udf(model)(F.col("x"))
    return (
        df.withColumn(out, p)
        .withColumn("percentile", percentile_rank(F.col(out), model.grid))
        .withColumn("level", tier(F.col(out), model.warning, model.danger))
    )


# ---------------------------------------------------------------- queries


def class_balance_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight per train row: negatives/positives on positives, 1 elsewhere."""
    train = pp.year_rows(build_risk_panel(spark, data_dir), pp.TRAIN_YEAR)
    return pp.class_balance_weight(train).select("adm_cd", "date", "y", "weight")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds per class for the training rows, sizes within one of each other."""
    train = pp.year_rows(build_risk_panel(spark, data_dir), pp.TRAIN_YEAR)
    return pp.stratified_folds(train, FOLDS, SEED).select("adm_cd", "date", "y", "fold")


def fit_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians, means and scales of the 15 continuous features on the training year."""
    train = pp.year_rows(build_risk_panel(spark, data_dir), pp.TRAIN_YEAR)
    return pp.fit_feature_prep_df(train)


def featurise_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vector of every panel row (train statistics, pinned categories)."""
    panel = build_risk_panel(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    prep = pp.fit_feature_prep(pp.year_rows(panel, pp.TRAIN_YEAR))
    return pp.featurise(panel, prep).select("adm_cd", "date", "x")


def monotone_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw probability of the final monotone boosted trees on every test row."""
    run = train_run(spark, data_dir)
    return run.test.select("adm_cd", "date", "y", raw_udf(run.final)(F.col("x")).alias("score"))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row scored by the fold model that did not see it."""
    run = train_run(spark, data_dir)
    return run.oof.select("adm_cd", "date", "y", "fold", "score")


def cross_fitted_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the mean of three cross-fitted, isotonic-calibrated models."""
    run = train_run(spark, data_dir)
    return cross_fitted_scores(run).select("adm_cd", "date", "y", "score")


def cross_fitted_scores(run: Training) -> DataFrame:
    forests, isos = run.cross_forests, run.cross_iso

    @F.pandas_udf(T.DoubleType())
    def _score(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        mat = np.vstack([np.asarray(v, dtype=float) for v in x])
        acc = np.zeros(len(x))
        for forest, (bx, by) in zip(forests, isos):
            raw = 1.0 / (1.0 + np.exp(-forest.margin(mat)))
            acc += np.interp(raw, np.asarray(bx), np.asarray(by)) if bx else raw
        return pd.Series(acc / len(forests))

    return run.test.withColumn("score", _score(F.col("x")))


def isotonic_rain_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic fit of the target on seven-day rain over the training year, per distinct value."""
    train = pp.year_rows(build_risk_panel(spark, data_dir), pp.TRAIN_YEAR)
    train = train.select(F.coalesce(F.col("rain_7d"), F.lit(0.0)).alias("x"), "y")
    _, _, fitted = fit_isotonic(train, "x", "y")
    return fitted.select("x", "rows", "positives", F.least(F.greatest("fitted", F.lit(0.0)), F.lit(1.0)).alias("fitted"))


def _metrics_row(df: DataFrame, name: str, score: str, with_recall: bool) -> DataFrame:
    m = rank_metrics(df.select("y", F.col(score).alias("_s")), "y", "_s")
    m = m.select(F.lit(name).alias("set"), "n", "positives", "pr_auc", "roc_auc")
    if with_recall:
        r = recall_at_k(df.select("adm_cd", "date", "y", F.col(score).alias("_s")), "y", "_s", ["adm_cd", "date"], (20, 50))
        wide = r.agg(
            F.max(F.when(F.col("k") == 20, F.col("recall"))).alias("recall_at_20"),
            F.max(F.when(F.col("k") == 50, F.col("recall"))).alias("recall_at_50"),
        )
        from floodcast.operators.joins import with_one_row

        return with_one_row(m, wide)
    return m.select("*", F.lit(None).cast("double").alias("recall_at_20"), F.lit(None).cast("double").alias("recall_at_50"))


def evaluation(run: Training) -> DataFrame:
    """Metrics rows: train and test of the deployed scorer, mean cross-validation, rain_7d baseline."""
    model = run.model
    tr = score_with(model, run.train)
    te = score_with(model, run.test)
    rows = [_metrics_row(tr, "train", "probability", True), _metrics_row(te, "test", "probability", True)]
    per_fold = rank_metrics(run.oof.select("fold", "y", "score"), "y", "score", ["fold"])
    totals = run.oof.agg(F.count(F.lit(1)).alias("n"), F.sum("y").cast("bigint").alias("positives"))
    cv = per_fold.agg(F.avg("pr_auc").alias("pr_auc"), F.avg("roc_auc").alias("roc_auc"))
    from floodcast.operators.joins import with_one_row

    cv = with_one_row(totals, cv).select(
        F.lit("cv").alias("set"), "n", "positives", "pr_auc", "roc_auc",
        F.lit(None).cast("double").alias("recall_at_20"), F.lit(None).cast("double").alias("recall_at_50"),
    )
    base = run.test.withColumn("_b", F.coalesce(F.col("rain_7d"), F.lit(0.0)))
    rows += [cv, _metrics_row(base, "baseline_rain_7d", "_b", False)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("set", F.col("n").cast("bigint"), F.col("positives").cast("bigint"), "pr_auc", "roc_auc", "recall_at_20", "recall_at_50")


def train_flood_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, calibrate and evaluate the deployed model; write its arrays, risk grid and metrics.

    ``out_dir`` must not hold the output of an earlier run.
    Returns the metrics rows (train, test, cv, baseline_rain_7d).
    """
    run = train_run(spark, data_dir)
    out = out_dir or output_root(spark, "model")
    metrics = evaluation(run).persist(StorageLevel.MEMORY_AND_DISK)
    model_to_df(spark, run.model).coalesce(1).write.json(f"{out}/model")
    grid = spark.createDataFrame([(i, float(v)) for i, v in enumerate(run.model.grid)], "q int, value double")
    grid = grid.withColumn("warning", F.lit(run.model.warning)).withColumn("danger", F.lit(run.model.danger))
    grid.coalesce(1).write.json(f"{out}/risk_grid")
    metrics.coalesce(1).write.json(f"{out}/metrics")
    return metrics


def model_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model as arrays to a new folder and read it back: returns the read-back one-row model table."""
    run = train_run(spark, data_dir)
    out = out_dir or output_root(spark, "model_export")
    model_to_df(spark, run.model).coalesce(1).write.json(out)
    from floodcast.operators.model import MODEL_SCHEMA

    return spark.read.schema(MODEL_SCHEMA).json(out)


def scorer_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest difference between the fitted model and the model read back from its written arrays."""
    run = train_run(spark, data_dir)
    return largest_difference(run.test, run.model, model_from_df(model_export(spark, data_dir)))


def largest_difference(rows: DataFrame, fitted: Model, back: Model) -> DataFrame:
    """Number of ``rows`` (with features ``x``) and the largest difference between the models' probabilities."""
    scored = rows.select(probability_udf(fitted)(F.col("x")).alias("a"), probability_udf(back)(F.col("x")).alias("b"))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("max_abs_diff"))


def forest_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw margin of the deployed forest for every panel row."""
    run = train_run(spark, data_dir)
    from floodcast.operators.model import margin_udf

    rows = run.train.select("adm_cd", "date", "x").unionByName(run.test.select("adm_cd", "date", "x"))
    return rows.select("adm_cd", "date", margin_udf(run.model.forest)(F.col("x")).alias("margin"))


def score_panel_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row scored by the deployed model: probability, percentile, level."""
    run = train_run(spark, data_dir)
    rows = pp.featurise(run.panel, run.prep)
    return score_with(run.model, rows).select("adm_cd", "date", "y", "probability", "percentile", "level")


def rain_quantile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows placed on the training-year percentile grid of seven-day rain."""
    panel = build_risk_panel(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    x = F.coalesce(F.col("rain_7d"), F.lit(0.0))
    train = pp.year_rows(panel, pp.TRAIN_YEAR).select(x.alias("x"))
    grid = quantile_grid(train, "x", 101)
    test = pp.year_rows(panel, pp.TEST_YEAR).select("adm_cd", "date", x.alias("x"))
    return test.select(
        "adm_cd", "date", "x", percentile_rank(F.col("x"), grid).alias("percentile"),
        tier(F.col("x"), grid[RISK_CUTS[0]], grid[RISK_CUTS[1]]).alias("tier"),
    )


def approx_rain_quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 101-point grid of seven-day rain over the training year (exact ends)."""
    train = pp.year_rows(build_risk_panel(spark, data_dir), pp.TRAIN_YEAR)
    return approx_quantile_grid(train.select(F.coalesce(F.col("rain_7d"), F.lit(0.0)).alias("x")), "x")


def tier_quality_on_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class of the test year: rows above the lowest tier and their share."""
    run = train_run(spark, data_dir)
    scored = score_with(run.model, run.test)
    counts = scored.groupBy(F.col("y").cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") != "info").alias("above_info")
    )
    both = spark.createDataFrame([(0,), (1,)], "y int").join(counts, "y", "left").fillna(0, ["n", "above_info"])
    return both.withColumn("share", F.try_divide("above_info", "n"))


def output_level_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct calibrated output levels (4 places) and their range."""
    run = train_run(spark, data_dir)
    pts = spark.createDataFrame([(float(v),) for v in run.model.iso_y] or [(None,)], "p double")
    return pts.agg(
        F.count_distinct(F.round("p", 4)).alias("levels"), F.min("p").alias("min_p"), F.max("p").alias("max_p")
    )


# ---------------------------------------------------------------- search

SEARCH_SPACE = {
    "max_depth": (2, 5),
    "learning_rate": (0.01, 0.2),
    "max_iter": (100, 500),
    "l2": (0.001, 10.0),
    "min_samples_leaf": (10, 60),
    "max_leaf_nodes": (7, 31),
}


def sample_params(rng: random.Random) -> BoostParams:
    """One seeded draw from the search space (log scale for rate and l2)."""
    def log_uniform(lo, hi):
        return math.exp(rng.uniform(math.log(lo), math.log(hi)))

    return BoostParams(
        max_depth=rng.randint(*SEARCH_SPACE["max_depth"]),
        learning_rate=log_uniform(*SEARCH_SPACE["learning_rate"]),
        max_iter=rng.randint(*SEARCH_SPACE["max_iter"]),
        l2=log_uniform(*SEARCH_SPACE["l2"]),
        min_samples_leaf=rng.randint(*SEARCH_SPACE["min_samples_leaf"]),
        max_leaf_nodes=rng.randint(*SEARCH_SPACE["max_leaf_nodes"]),
    )


def search_settings(train: DataFrame, n_features: int, trials: int, seed: int) -> list[tuple[BoostParams, float]]:
    """Seeded random search: settings and mean average precision on the held-out folds, one task per trial and fold."""
    rng = random.Random(seed)
    settings = [sample_params(rng) for _ in range(trials)]
    masks = [F.col("fold") != k for k in range(FOLDS)]
    fits = [(k, p) for p in settings for k in range(FOLDS)]
    found = run_fits(train, n_features, masks, fits, monotone_vector(n_features), keep_trees=False)
    return [(p, sum(quality for quality, _ in found[i * FOLDS : (i + 1) * FOLDS]) / FOLDS) for i, p in enumerate(settings)]


def best_trial(found: list[tuple[BoostParams, float]]) -> int:
    """The trial of the largest mean average precision, the earliest on ties."""
    return max(range(len(found)), key=lambda i: (found[i][1], -i))


def hyperparameter_search(spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = SEED) -> DataFrame:
    """One row per trial of the search with its settings and mean cross-validated average precision."""
    _, train, _, prep = prepared_sets(spark, data_dir, seed)
    found = search_settings(train, len(FEATURES) + len(prep.categories), trials, seed)
    best = best_trial(found) if found else -1
    rows = [
        (i + 1, p.max_depth, p.learning_rate, p.max_iter, p.l2, p.min_samples_leaf, p.max_leaf_nodes, min(max(ap, 0.0), 1.0), i == best)
        for i, (p, ap) in enumerate(found)
    ]
    schema = ("trial int, max_depth int, learning_rate double, max_iter int, l2 double, "
              "min_samples_leaf int, max_leaf_nodes int, cv_ap double, best boolean")
    return spark.createDataFrame(rows, schema)
