"""Monotone boosted trees on a small built table: constraint, joint fits, round trip."""

import numpy as np
from pyspark.sql import functions as F

from floodcast.operators import boosting
from floodcast.operators.boosting import BoostParams, fit_forests
from floodcast.operators.model import Model, model_from_df, model_to_df
from floodcast.operators.prep import FeaturePrep


def _data(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    x0 = rng.random(n) * 100  # constrained: risk rises with it
    x1 = rng.random(n)        # unconstrained, a noisy non-monotone effect
    p = 1 / (1 + np.exp(-(0.05 * x0 - 3 + np.sin(6 * x1))))
    y = (rng.random(n) < p).astype(int)
    fold = np.arange(n) % 2
    rows = [([float(a), float(b)], int(c), 1.0, int(f)) for a, b, c, f in zip(x0, x1, y, fold)]
    return spark.createDataFrame(rows, "x array<double>, y int, weight double, fold int"), x0, x1


def test_constrained_feature_never_lowers_margin(spark):
    df, x0, x1 = _data(spark)
    params = BoostParams(max_depth=3, max_iter=8, min_samples_leaf=10, learning_rate=0.3)
    forest = fit_forests(df, 2, [F.lit(True)], params, [1, 0])[0]
    grid = np.linspace(-10, 110, 61)
    for b in np.linspace(0, 1, 11):
        m = forest.margin(np.column_stack([grid, np.full_like(grid, b)]))
        assert np.all(np.diff(m) >= -1e-12)


def test_fits_side_by_side_equal_separate_fits(spark):
    df, _, _ = _data(spark)
    params = BoostParams(max_depth=2, max_iter=4, min_samples_leaf=10)
    both = fit_forests(df, 2, [F.col("fold") != 0, F.col("fold") != 1], params, [1, 0])
    edges_df = df  # same binning rows as the joint fit
    from floodcast.operators.boosting import bin_edges

    edges = bin_edges(edges_df, 2, params.max_bins)
    alone = fit_forests(df, 2, [F.col("fold") != 1], params, [1, 0], edges=edges)[0]
    x = np.random.default_rng(1).random((50, 2)) * [100, 1]
    assert np.allclose(both[1].margin(x), alone.margin(x))


def test_model_round_trip(spark):
    df, _, _ = _data(spark)
    forest = fit_forests(df, 2, [F.lit(True)], BoostParams(max_depth=2, max_iter=3, min_samples_leaf=10), [1, 0])[0]
    prep = FeaturePrep(("a", "b"), (1.0, 2.0), (0.0, 0.0), (1.0, 1.0), (11001,))
    model = Model(prep, forest, [0.1, 0.9], [0.0, 0.5], [i / 100 for i in range(101)], 0.85, 0.99, [1, 0])
    back = model_from_df(model_to_df(spark, model))
    x = np.random.default_rng(2).random((20, 2)) * [100, 1]
    assert np.array_equal(model.probability(x), back.probability(x))


def test_sql_margin_equals_arrow_margin(spark):
    from floodcast.operators.model import margin_expression, margin_udf

    df, _, _ = _data(spark, n=200)
    forest = fit_forests(df, 2, [F.lit(True)], BoostParams(max_depth=2, max_iter=3, min_samples_leaf=10), [1, 0])[0]
    rows = df.select(margin_expression(forest, F.col("x")).alias("a"), margin_udf(forest)(F.col("x")).alias("b")).collect()
    assert max(abs(r["a"] - r["b"]) for r in rows) < 1e-12


def test_search_is_reproducible_and_validates_on_unseen_rows(spark):
    import random

    from floodcast.operators.boosting import average_precision, run_fits
    from floodcast.plans.model import SEARCH_SPACE, best_trial, sample_params

    settings = [sample_params(random.Random(s)) for s in range(30)]
    for name, (low, high) in SEARCH_SPACE.items():
        assert all(low <= getattr(p, name) <= high for p in settings)
    assert best_trial([(None, 0.2), (None, 0.5), (None, 0.5)]) == 1
    df, _, _ = _data(spark)
    fits = [(m, BoostParams(max_depth=2, max_iter=5, min_samples_leaf=10)) for m in (0, 1)]
    masks = [F.col("fold") != 0, F.col("fold") != 1]
    first, again = (run_fits(df, 2, masks, fits, [1, 0]) for _ in range(2))
    assert first == again
    rows = df.toPandas()
    for k, (quality, forest) in enumerate(first):
        unseen = rows[rows.fold == k]
        score = forest.margin(np.vstack(unseen.x))
        assert abs(quality - average_precision(unseen.y.to_numpy(float), score, np.ones(len(unseen)))) < 1e-9


def test_trees_split_the_leaf_that_gains_most_next():
    from floodcast.operators.boosting import BinnedRows, fit_forest

    rng = np.random.default_rng(3)
    bins = rng.integers(0, 6, (300, 3)).astype(np.int32)
    y = (rng.random(300) < 0.1 + 0.12 * bins[:, 0] + 0.1 * (bins[:, 1] == 2)).astype(float)
    member, ones, lam = np.arange(300) % 4 > 0, np.ones(300), 0.5
    rows = BinnedRows(bins, y, ones, ones, member[:, None], [[0.0, 1.0, 2.0, 3.0, 4.0]] * 3)
    params = BoostParams(max_depth=5, max_iter=1, min_samples_leaf=5, max_leaf_nodes=6, l2=lam, learning_rate=1.0)
    forest, _ = fit_forest(rows, member, params, [0, 0, 0])

    rate = y[member].mean()
    score = lambda part: (rate - y[part]).sum() ** 2 / (len(part) * rate * (1 - rate) + lam)

    def best(part):
        cuts = [(part[bins[part, j] <= b], part[bins[part, j] > b], j, b) for j in range(3) for b in range(5)]
        cuts = [c for c in cuts if min(len(c[0]), len(c[1])) >= 5]
        return max(((score(a) + score(b) - score(part), j, k) for a, b, j, k in cuts), default=(0, None, None))

    leaves, splits = {0: np.flatnonzero(member)}, {}
    while len(leaves) < 6:
        (_, j, b), at = max((best(part), at) for at, part in leaves.items())
        part = leaves.pop(at)
        splits[at] = (j, float(b))
        leaves |= {2 * at + 1: part[bins[part, j] <= b], 2 * at + 2: part[bins[part, j] > b]}
    found = {at: (j, forest.thresholds[0][at]) for at, j in enumerate(forest.features[0]) if j >= 0}
    assert found == splits


def test_rows_drawn_for_a_fit_stand_for_all_rows(spark, monkeypatch):
    from floodcast.operators import boosting

    monkeypatch.setattr(boosting, "FIT_ROWS", 400)
    # 2000 different rows and one that 6000 rows share.
    df = spark.range(8000).selectExpr("array(double(if(id < 2000, id, -1))) AS x", "0 AS y", "1.0D AS weight")
    rows = boosting.binned_rows(df, 1, [F.lit(True)], 4000, edges=[[float(i) for i in range(-1, 2000)]])
    assert len(rows.y) < 400 and rows.count.max() == 6000
    assert abs(rows.count.sum() - 8000) < 1500


def test_categories_counted_together_give_the_same_trees(monkeypatch):
    rng = np.random.default_rng(3)
    group = rng.integers(0, 6, 3000)
    bins = np.column_stack([rng.integers(0, 8, 3000), *(group == c for c in range(6))]).astype(np.int32)
    assert boosting.exclusive_features(bins).tolist() == [1, 2, 3, 4, 5, 6]
    y = (rng.random(3000) < (bins[:, 0] + group) / 14).astype(float)
    one, everyone = np.ones(3000), np.ones(3000, bool)
    rows = boosting.BinnedRows(bins, y, one, one, everyone[:, None], [[float(i) for i in range(7)], *[[0.0]] * 6])
    together, _ = boosting.fit_forest(rows, everyone, boosting.BoostParams(max_iter=8), [1])
    monkeypatch.setattr(boosting, "exclusive_features", lambda bins: np.array([], dtype=int))
    apart, _ = boosting.fit_forest(rows, everyone, boosting.BoostParams(max_iter=8), [1])
    assert together.features == apart.features and np.allclose(together.values, apart.values)


def test_features_that_depend_on_each_other_are_counted_at_once():
    rng = np.random.default_rng(4)
    day, other = rng.integers(0, 500, 20_000), rng.integers(0, 30, 20_000)
    columns = [*(rng.integers(0, 30, 500)[day] for _ in range(6)), other]
    groups = boosting.counted_together(columns)
    assert sorted(len(group) for group, _, _ in groups) == [1, 6]
    for group, number, numbers in groups:
        assert all(np.array_equal(numbers[i][number], columns[j]) for i, j in enumerate(group))


def test_equal_rows_of_different_folds_are_one_row_of_a_fit(spark):
    from floodcast.operators import boosting

    df = spark.range(60).selectExpr("array(double(id % 2)) AS x", "0 AS y", "2.0D AS weight", "id % 3 AS fold")
    rows = boosting.binned_rows(df, 1, [F.col("fold") != k for k in range(3)], 4)
    assert rows.count.tolist() == [30, 30] and rows.weight.tolist() == [60, 60] and rows.member.tolist() == [[20, 20, 20]] * 2


def test_sums_of_gradients_do_not_depend_on_their_order():
    from floodcast.operators.boosting import exact_in_sums

    values = np.random.default_rng(5).normal(size=5000) * 3
    exact = exact_in_sums(values)
    assert np.abs(exact - values).max() < 1e-11
    assert len({sum(exact[order].tolist()) for order in (np.argsort(values), np.argsort(-values), np.arange(5000))}) == 1


def test_rows_per_bin_are_counted_once_for_all_trees(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 6, (300, 3)).astype(np.int32)
    y, one, member = (bins[:, 0] > 3).astype(float), np.ones(300), (np.arange(300) % 4 > 0).astype(float)
    rows = boosting.BinnedRows(bins, y, one, one, member[:, None], [[0.0, 1.0, 2.0, 3.0, 4.0]] * 3)
    counted, bincount = [], np.bincount

    def noted(x, weights, minlength):
        counted.append(np.array_equal(weights, member))
        return bincount(x, weights=weights, minlength=minlength)

    monkeypatch.setattr(np, "bincount", noted)
    boosting.fit_forest(rows, member, BoostParams(max_iter=5), [0, 0, 0])
    assert sum(counted) == 1


def test_fits_of_different_length_keep_their_order(spark):
    df, _, _ = _data(spark)
    fits = [(0, BoostParams(max_depth=2, max_iter=n, min_samples_leaf=10)) for n in (2, 6, 4)]
    found = boosting.run_fits(df, 2, [F.lit(True)], fits, [1, 0])
    assert [len(forest.features) for _, forest in found] == [2, 6, 4]
