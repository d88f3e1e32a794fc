"""Weighted, monotone-constrained gradient-boosted trees on Spark DataFrames.

Training is histogram based, and trees grow by their best leaf. Each feature is cut once into at
most ``max_bins`` bins (approximate quantiles of the training rows). Spark merges
the rows that are equal in bins, label and weight, which changes no sum of a fit, and counts
how many of them each fit may train on. Each fit (of a fold, of a trial of a search, of the final model)
runs whole inside one task on that small table. So many fits run side by side, with one Spark job for all.

The merged table is bounded by ``FIT_ROWS``. Beyond it, merged rows are drawn within each class,
with a chance that grows with the number of rows they stand for, and weigh accordingly more.

Monotone constraints (+1 on a feature) follow the bound-propagation scheme:
a split on a constrained feature is kept only when the left value does not
exceed the right one, and the children inherit value bounds split at their
midpoint, so every leaf right of the split is at least every leaf left of it.

Trees use heap numbering (children of node i are 2i+1 and 2i+2); rows go left
when ``x[feature] <= threshold``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostParams:
    """Settings of one boosted-tree fit."""

    max_depth: int = 3
    learning_rate: float = 0.1
    max_iter: int = 100
    l2: float = 1.0
    min_samples_leaf: int = 20
    max_leaf_nodes: int = 31
    max_bins: int = 32
    min_gain: float = 1e-12


@dataclass
class Forest:
    """A fitted ensemble: baseline margin plus trees as flat heap arrays."""

    baseline: float
    depth: int
    features: list[list[int]] = field(default_factory=list)
    thresholds: list[list[float]] = field(default_factory=list)
    values: list[list[float]] = field(default_factory=list)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Raw margin of rows ``x`` (n x d): baseline plus the leaf value of every tree."""
        x = np.asarray(x, dtype=float)
        out = np.full(x.shape[0], self.baseline, dtype=float)
        rows = np.arange(x.shape[0])
        for feat, thr, val in zip(self.features, self.thresholds, self.values):
            f = np.asarray(feat)
            t = np.asarray(thr, dtype=float)
            node = np.zeros(x.shape[0], dtype=int)
            for _ in range(self.depth):
                fn = f[node]
                split = fn >= 0
                xv = x[rows, np.where(split, fn, 0)]
                left = xv <= t[node]
                node = np.where(split, np.where(left, 2 * node + 1, 2 * node + 2), node)
            out += np.asarray(val, dtype=float)[node]
        return out


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def n_nodes(depth: int) -> int:
    return 2 ** (depth + 1) - 1


def bin_edges(train: DataFrame, n_features: int, max_bins: int, x_col: str = "x") -> list[list[float]]:
    """Cut points per feature: distinct approximate quantiles of the training values (at most max_bins - 1)."""
    probs = [i / max_bins for i in range(1, max_bins)]
    long = train.select(F.posexplode(F.col(x_col)).alias("j", "v"))
    rows = long.groupBy("j").agg(F.percentile_approx("v", probs, 10_000).alias("q")).collect()
    edges: list[list[float]] = [[] for _ in range(n_features)]
    for r in rows:
        vals = sorted({float(v) for v in (r["q"] or []) if v is not None and not math.isnan(v)})
        edges[int(r["j"])] = vals
    return edges


def bins_column(edges: Sequence[Sequence[float]], x_col: str = "x") -> Column:
    """bin of feature j = number of cut points strictly below x[j] (so bin <= b  <=>  x <= edges[b])."""
    def below(xj: Column):
        return lambda c: c < xj

    parts = []
    for j, e in enumerate(edges):
        arr = F.array(*[F.lit(float(v)) for v in e]).cast("array<double>")
        parts.append(F.size(F.filter(arr, below(F.col(x_col)[j]))).cast("int"))
    return F.array(*parts)


# Combinations of bins that are counted at once; their sums stay in the processor's cache.
COMBINATIONS = 4096
# Merged training rows that one fit reads at most.
FIT_ROWS = 400_000
FOREST = (
    "fit int, quality double, baseline double, "
    "features array<array<int>>, thresholds array<array<double>>, values array<array<double>>"
)


@dataclass
class BinnedRows:
    """Merged training rows: bins, label, weight and number of each, and how many of these each fit may train on."""

    bins: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    count: np.ndarray
    member: np.ndarray
    edges: list[list[float]]


def binned_rows(data: DataFrame, n_features: int, masks: Sequence[Column], max_bins: int, edges=None) -> BinnedRows:
    """The rows of ``data`` (x, y, weight) merged by bins; ``member[:, m]`` counts those for which ``masks[m]`` holds."""
    if edges is None:
        edges = bin_edges(data, n_features, max_bins)
    merged = (
        data.select(
            bins_column(edges).alias("b"), F.col("y").cast("int").alias("y"), F.col("weight").cast("double").alias("w"),
            *[m.cast("boolean").alias(f"m{i}") for i, m in enumerate(masks)],
        )
        .groupBy("b", "y", "w").agg(F.count("*").alias("n"), F.array(*[F.count_if(f"m{i}") for i in range(len(masks))]).alias("m")).checkpoint()
    )
    # A merged row that stands for n rows stays with the chance min(1, n * rate) and then counts for n / chance.
    sizes = merged.groupBy("y").agg(F.count("*").alias("merged"), F.sum("n").alias("total")).collect()
    rate = {r["y"]: FIT_ROWS / len(sizes) / r["total"] if r["merged"] > FIT_ROWS / len(sizes) else 1.0 for r in sizes}
    per_class = F.lit(1.0)
    for y, part in rate.items():
        per_class = F.when(F.col("y") == y, F.lit(part)).otherwise(per_class)
    merged = merged.withColumn("chance", F.least(F.lit(1.0), F.col("n") * per_class))
    kept = F.pmod(F.xxhash64("b", "w"), F.lit(1_000_000)) < F.col("chance") * 1_000_000
    rows = merged.where(kept).toPandas()
    bins = np.array(rows["b"].tolist(), dtype=np.int32).reshape(len(rows), n_features)
    chance = rows["chance"].to_numpy(dtype=float)
    member = np.array(rows["m"].tolist(), dtype=float).reshape(len(rows), len(masks)) / chance[:, None]
    y = rows["y"].to_numpy(dtype=float)
    order = np.lexsort((*bins.T, rows["w"], y))  # the same sums in every run
    count = rows["n"].to_numpy(dtype=float) / chance
    return BinnedRows(bins[order], y[order], (rows["w"].to_numpy() * count)[order], count[order], member[order], edges)


def average_precision(y: np.ndarray, score: np.ndarray, count: np.ndarray) -> float:
    """Area under the precision-recall steps; rows with equal scores enter together, 0 without positives."""
    _, level = np.unique(-score, return_inverse=True)
    positives = np.bincount(level, weights=count * y)
    precision = np.cumsum(positives) / np.maximum(np.cumsum(np.bincount(level, weights=count)), 1e-300)
    return float((positives * precision).sum() / positives.sum()) if positives.sum() > 0 else 0.0


def best_splits(hists: np.ndarray, low: np.ndarray, high: np.ndarray, rising: np.ndarray, params: BoostParams) -> list[tuple]:
    """(gain, feature, bin, left value, right value) of the best split of each node.

    ``hists`` holds gradient, curvature and row count per node, feature and bin; values stay
    between the node's ``low`` and ``high``, and on rising features the left one is never the larger.
    """
    (gl, hl, cl), lam = np.cumsum(hists, axis=3).swapaxes(0, 1), params.l2
    total_g, total_h, total_c = gl[:, :, -1:], hl[:, :, -1:], cl[:, :, -1:]
    lo, hi = low[:, None, None], high[:, None, None]
    value = lambda g, h: np.clip(-g / (h + lam), lo, hi)
    loss = lambda g, h, w: g * w + 0.5 * (h + lam) * w * w
    wl, wr, own = value(gl, hl), value(total_g - gl, total_h - hl), value(total_g, total_h)
    gain = loss(total_g, total_h, own) - loss(gl, hl, wl) - loss(total_g - gl, total_h - hl, wr)
    valid = (cl >= params.min_samples_leaf) & (total_c - cl >= params.min_samples_leaf) & (~rising | (wl <= wr))
    gain = np.where(valid, gain, -np.inf).reshape(len(hists), -1)
    best = gain.argmax(axis=1)
    return [(gain[i, k], *divmod(int(k), hists.shape[3]), wl[i].flat[k], wr[i].flat[k]) for i, k in enumerate(best)]


def exclusive_features(bins: np.ndarray) -> np.ndarray:
    """Features of two bins of which no row is in the upper one of more than one, such as the categories of one column."""
    taken, found = np.zeros(len(bins), bool), []
    for j in np.flatnonzero(bins.max(axis=0, initial=0) <= 1)[::-1]:
        upper = bins[:, j] == 1
        if not (taken & upper).any():
            taken |= upper
            found.append(j)
    return np.array(found[::-1], dtype=int)


def exact_in_sums(values: np.ndarray) -> np.ndarray:
    """``values`` rounded to a common unit, so fine that it hardly matters and so coarse that no sum of them is rounded.

    So splits that part the rows alike gain exactly the same, however rows are merged and features counted.
    """
    unit = 2.0 ** (math.frexp(float(np.abs(values).sum()))[1] - 52)
    return np.rint(values / unit) * unit


def counted_together(columns: Sequence[np.ndarray]) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """``columns`` of small numbers in groups of few combinations, so that one count of those serves a whole group.

    Returns for each group its columns, the combination of each row and the numbers (column by column) that each
    combination stands for. Only combinations that occur count, so columns that depend on each other, such as the
    rain of a day over several windows, share a group.
    """
    widths = [int(c.max(initial=0)) + 1 for c in columns]
    left, groups = sorted(range(len(columns)), key=lambda j: -widths[j]), []
    while left:
        group = [left.pop(0)]
        number = np.unique(columns[group[0]], return_inverse=True)[1]
        while left:
            pairs = {j: np.zeros((int(number.max(initial=0)) + 1) * widths[j], bool) for j in left}
            for j, found in pairs.items():
                found[number * widths[j] + columns[j]] = True
            few = [j for j in left if pairs[j].sum() <= COMBINATIONS]
            if not few:
                break
            nearest = min(few, key=lambda j: pairs[j].sum() / widths[j])
            left.remove(nearest)
            group.append(nearest)
            number = (np.cumsum(pairs[nearest]) - 1)[number * widths[nearest] + columns[nearest]]
        member = np.zeros(int(number.max(initial=-1)) + 1, np.intp)
        member[number] = np.arange(len(number))  # any row of each combination
        groups.append((group, number, np.stack([columns[j][member] for j in group])))
    return groups


def fit_forest(rows: BinnedRows, member: np.ndarray, params: BoostParams, monotone: Sequence[int]) -> tuple[Forest, np.ndarray]:
    """A forest fitted to as many of each merged row as ``member`` says, and its margin on all rows.

    A tree always splits the leaf that gains most next, until it has ``max_leaf_nodes`` leaves.
    Only the smaller child of a split is counted; the other is what remains of its parent.
    Features whose bins have few combinations are counted together. Rows that aren't trained on go
    through the splits with the others, without weight.
    """
    n, d = rows.bins.shape
    depth, nodes = params.max_depth, n_nodes(params.max_depth)
    width = max((len(e) for e in rows.edges), default=0) + 1
    bins = np.asfortranarray(rows.bins, dtype=np.min_scalar_type(width))  # small numbers are read faster
    single = exclusive_features(bins)
    others = np.setdiff1d(np.arange(d), single)
    category = (bins[:, single] * np.arange(1, len(single) + 1)).sum(axis=1, dtype=np.intp)
    # Sums are kept in a table of all bins, feature by feature, and behind them the categories.
    first, places = np.append(others, d) * width, d * width + len(single) + 1
    columns = [
        (number, first[group][:, None] + numbers)
        for group, number, numbers in counted_together([*bins[:, others].T.astype(np.intp), category])
    ]
    rising = np.asarray([*monotone, *[0] * d][:d])[:, None] > 0
    weight, count = rows.weight / rows.count * member, member.astype(float)
    rate = min(max(float((weight * rows.y).sum() / weight.sum()) if weight.sum() > 0 else 0.5, 1e-12), 1 - 1e-12)
    forest = Forest(baseline=math.log(rate / (1 - rate)), depth=depth)
    margin, everything = np.full(n, forest.baseline), np.arange(n)
    all_counts = None  # rows per bin of all rows, the same for every tree
    for _ in range(params.max_iter):
        p = sigmoid(margin)
        g, h = exact_in_sums(weight * (p - rows.y)), exact_in_sums(weight * p * (1 - p))
        feature, cut, threshold, value = np.full(nodes, -1), np.zeros(nodes, int), np.zeros(nodes), np.zeros(nodes)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        value[0] = -g.sum() / (h.sum() + params.l2)
        queue: list[tuple] = []  # leaves that can be split, best gain first

        def histogram(which: np.ndarray) -> np.ndarray:
            nonlocal all_counts
            at_all = which is everything
            values = [g, h, count] if at_all else [v[which] for v in (g, h, count)]
            if at_all and all_counts is not None:
                values.pop()
            table = np.zeros((3, places))
            for number, where in columns:
                at = number if at_all else number[which]
                few = len(at) < where.shape[1]  # then rows are counted directly, without their combinations
                cells = (where[:, at] if few else where).ravel()
                for k, v in enumerate(values):
                    sums = v if few else np.bincount(at, weights=v, minlength=where.shape[1])
                    table[k] += np.bincount(cells, weights=np.broadcast_to(sums, (len(where), len(sums))).ravel(), minlength=places)
            hist, categories = table[:, : d * width].reshape(3, d, width), table[:, d * width :]
            if len(single):
                hist[:, single, 0] = categories.sum(axis=1, keepdims=True) - categories[:, 1:]
                if width > 1:
                    hist[:, single, 1] = categories[:, 1:]
                hist[1:, single, 0] = np.maximum(hist[1:, single, 0], 0.0)
            if at_all and all_counts is not None:
                hist[2] = all_counts
            if at_all:
                all_counts = hist[2].copy()
            return hist

        def offer(leaves: list[int], groups: Sequence[np.ndarray], hists: Sequence[np.ndarray]) -> None:
            splits = best_splits(np.stack(hists), low[leaves], high[leaves], rising, params)
            for at, group, hist, (gain, *split) in zip(leaves, groups, hists, splits):
                if gain > params.min_gain:
                    heapq.heappush(queue, (-gain, at, group, hist, split))

        if depth:
            offer([0], [everything], [histogram(everything)])
        grown, leaves = 1, {0: everything}
        while queue and grown < params.max_leaf_nodes:
            _, at, group, hist, (j, b, left_value, right_value) = heapq.heappop(queue)
            left, right = 2 * at + 1, 2 * at + 2
            feature[at], cut[at], threshold[at] = j, b, rows.edges[j][b]
            value[left], value[right] = left_value, right_value
            low[left] = low[right] = low[at]
            high[left] = high[right] = high[at]
            if rising[j, 0]:
                high[left] = low[right] = 0.5 * (left_value + right_value)
            grown += 1
            goes_left = bins[:, j][group] <= b
            del leaves[at]
            leaves[left], leaves[right] = groups = group[goes_left], group[~goes_left]
            if right < 2**depth - 1:  # else the children are as deep as leaves may be
                smaller = int(len(groups[1]) < len(groups[0]))
                counted = histogram(groups[smaller])
                rest = hist - counted
                rest[1:] = np.maximum(rest[1:], 0.0)
                offer([left, right], groups, (rest, counted) if smaller else (counted, rest))
        # A leaf's value stays within the bounds of its node, so leaves to the right are never lower.
        value = params.learning_rate * np.where(feature < 0, np.clip(value, low, high), 0.0)
        for at, group in leaves.items():
            margin[group] += value[at]
        forest.features.append(feature.tolist())
        forest.thresholds.append(threshold.tolist())
        forest.values.append(value.tolist())
    return forest, margin


def run_fits(
    data: DataFrame, n_features: int, masks: Sequence[Column], fits: Sequence[tuple[int, BoostParams]], monotone: Sequence[int],
    keep_trees: bool = True, edges: list[list[float]] | None = None,
) -> list[tuple[float, Forest]]:
    """Fit all of ``fits`` = (mask, settings) at once, each in a task of its own.

    Returns for each the average precision on the rows outside its mask and its forest, which
    has no trees unless ``keep_trees``. ``data`` holds ``x`` (array<double> of ``n_features``), ``y`` (0/1) and ``weight``.
    """
    spark = data.sparkSession
    # The longest fits start first, so that none of them runs on alone at the end.
    order = sorted(range(len(fits)), key=lambda i: -fits[i][1].max_iter * min(fits[i][1].max_leaf_nodes, 2 ** fits[i][1].max_depth))
    rows = spark.sparkContext.broadcast(binned_rows(data, n_features, masks, max(p.max_bins for _, p in fits), edges))

    def fit(batches):
        for batch in batches:
            for i in map(order.__getitem__, batch["id"]):
                mask, params = fits[i]
                member = rows.value.member[:, mask]
                forest, margin = fit_forest(rows.value, member, params, monotone)
                outside = rows.value.count - member
                held = outside > 0
                quality = average_precision(rows.value.y[held], margin[held], outside[held])
                trees = (forest.features, forest.thresholds, forest.values) if keep_trees else ([], [], [])
                yield pd.DataFrame([(i, quality, forest.baseline, *trees)], columns=["fit", "quality", "baseline", "features", "thresholds", "values"])

    tasks = spark.range(0, len(fits), 1, len(fits)).mapInPandas(fit, FOREST)
    found = sorted(tasks.collect(), key=lambda r: r["fit"])
    rows.unpersist()
    return [
        (r["quality"], Forest(r["baseline"], fits[r["fit"]][1].max_depth, *([list(t) for t in r[k]] for k in ("features", "thresholds", "values"))))
        for r in found
    ]


def fit_forests(
    data: DataFrame, n_features: int, masks: Sequence[Column], params: BoostParams, monotone: Sequence[int],
    edges: list[list[float]] | None = None,
) -> list[Forest]:
    """One forest per mask, a boolean column: the rows that the model trains on."""
    return [forest for _, forest in run_fits(data, n_features, masks, [(m, params) for m in range(len(masks))], monotone, edges=edges)]
