"""Validation jobs and comparisons against direct computations. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from floodcast.operators.boosting import BoostParams
from floodcast.operators.comparison import caught_within_budget, distribution_distance
from floodcast.operators.quality import FEATURES

SETTINGS = BoostParams(max_depth=2, max_iter=10, min_samples_leaf=5)


@pytest.fixture(scope="module")
def panel(spark):
    """Both years of 11 zones in 2 districts; floods follow the rain."""
    rng = np.random.default_rng(5)
    rows = []
    for zone in range(11):
        for day in range(80):
            rain = float(rng.integers(0, 100))
            date = dt.date(2023 + day % 2, 7, 1) + dt.timedelta(days=day // 2)
            rows.append((zone, 100 + zone % 2, date, int(rain + rng.normal() * 10 > 75), *[rain + i if i < 9 else float(i) for i in range(len(FEATURES))]))
    schema = "adm_cd long, gu_code long, date date, y int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema).cache()


def test_distance_of_distributions_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    values = {("a", "old"): rng.integers(0, 50, 300) / 7, ("a", "new"): rng.integers(10, 60, 200) / 7, ("b", "old"): np.ones(3)}
    rows = [(g, s, float(v)) for (g, s), part in values.items() for v in part] + [("a", "old", None), ("a", "new", float("nan")), ("c", "new", None)]
    found = {r["feature"]: r for r in distribution_distance(spark.createDataFrame(rows, "feature string, side string, value double"), "feature", "side", ("old", "new")).collect()}
    old, new = values["a", "old"], values["a", "new"]
    apart = max(abs((old <= v).mean() - (new <= v).mean()) for v in np.concatenate([old, new]))
    assert found["a"]["ks"] == pytest.approx(apart, abs=1e-12) and found["a"]["mean_b"] == pytest.approx(new.mean())
    assert (found["b"]["n_a"], found["b"]["n_b"], found["b"]["mean_b"], found["b"]["ks"]) == (3, 0, None, None) and "c" not in found


def test_ties_share_the_last_places_of_a_budget(spark):
    rows = [(1, 0.9, 0), (1, 0.5, 1), (1, 0.5, 0), (1, 0.5, 0), (1, None, 1), (2, 0.1, 1)]
    found = caught_within_budget(spark.createDataFrame(rows, "day int, score double, y int"), "day", "score", "y", [1, 2, 5])
    assert {r["budget"]: (r["warnings"], pytest.approx(r["caught"])) for r in found.collect()} == {1: (2, 1.0), 2: (3, 4 / 3), 5: (6, 3.0)}
