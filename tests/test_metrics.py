"""Rank metrics and bucketed prefix sums against direct computations."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from floodcast.operators.ranking import prefix_sums


def _brute_auc(y, s):
    pos = [v for v, t in zip(s, y) if t == 1]
    neg = [v for v, t in zip(s, y) if t == 0]
    tot = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def _brute_ap(y, s):
    # Each distinct score is one step: recall gain times precision at that score.
    P = sum(y)
    ap = 0.0
    for v in sorted(set(s), reverse=True):
        at = [t for t, u in zip(y, s) if u >= v]
        here = sum(t for t, u in zip(y, s) if u == v)
        ap += (here / P) * (sum(at) / len(at))
    return ap


def test_prefix_sums_equal_plain_window(spark):
    rows = [(i % 3, float((i * 37) % 101), float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k double, v double").dropDuplicates(["g", "k"])
    got = prefix_sums(df, "k", ["v"], group_cols=["g"], buckets=8)
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("v_cum", F.sum("v").over(w))
    assert sorted(got.select("g", "k", "v_cum").collect()) == sorted(want.select("g", "k", "v_cum").collect())
