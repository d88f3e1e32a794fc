"""Selected quantiles equal those of a plain sort, also when few values fit into memory. All rows are made up for the tests."""

import numpy as np
import pytest

from floodcast.operators import quantiles
from floodcast.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]


@pytest.mark.parametrize("most, cell", [(10**6, 1000), (50, 20), (50, 1)])
def test_quantiles_equal_a_plain_sort(spark, monkeypatch, most, cell):
    monkeypatch.setattr(quantiles, "DISTINCT_VALUES", most)
    monkeypatch.setattr(quantiles, "CELL_VALUES", cell)
    rng = np.random.default_rng(1)
    values = {"a": rng.normal(size=3000), "b": np.repeat([1.0, 2.0, 7.5], [500, 1, 400]), "c": np.array([4.0]), None: rng.exponential(size=1501) * 1e9}
    rows = [(g, float(v)) for g, part in values.items() for v in part] + [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "name string, x double").repartition(5)
    found = {r["name"]: r["quantiles"] for r in exact_quantiles(df, "x", PROBS, "name").collect()}
    assert found.keys() == values.keys()
    for name, part in values.items():
        assert found[name] == pytest.approx(np.quantile(part, PROBS), rel=1e-12)
