"""The deployable model: preparation, forest, isotonic points and risk block, as plain arrays.

Scoring runs in Arrow batches: a pandas UDF stacks the feature vectors of a
batch into a matrix and walks every tree for all rows at once, level by level.
The model travels to the executors inside the UDF closure (a few hundred KB).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodcast.operators.boosting import Forest
from floodcast.operators.prep import FeaturePrep


@dataclass
class Model:
    """Everything scoring needs, as numbers and arrays."""

    prep: FeaturePrep
    forest: Forest
    iso_x: list[float]
    iso_y: list[float]
    grid: list[float]
    warning: float
    danger: float
    monotone: list[int]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability: isotonic map of the sigmoid of the forest margin."""
        raw = 1.0 / (1.0 + np.exp(-self.forest.margin(x)))
        if not self.iso_x:
            return raw
        cal = np.interp(raw, np.asarray(self.iso_x), np.asarray(self.iso_y))
        return np.clip(cal, 0.0, 1.0)

    def to_dict(self) -> dict:
        d = {
            "features": list(self.prep.features),
            "medians": list(self.prep.medians),
            "means": list(self.prep.means),
            "scales": list(self.prep.scales),
            "categories": [int(c) for c in self.prep.categories],
            "baseline": float(self.forest.baseline),
            "depth": int(self.forest.depth),
            "trees": [
                {"feature": [int(v) for v in f], "threshold": [float(v) for v in t], "value": [float(v) for v in v_]}
                for f, t, v_ in zip(self.forest.features, self.forest.thresholds, self.forest.values)
            ],
            "iso_x": list(self.iso_x),
            "iso_y": list(self.iso_y),
            "grid": list(self.grid),
            "warning": float(self.warning),
            "danger": float(self.danger),
            "monotone": [int(v) for v in self.monotone],
        }
        return d

    @staticmethod
    def from_dict(d: dict) -> "Model":
        prep = FeaturePrep(
            features=tuple(d["features"]),
            medians=tuple(float(v) for v in d["medians"]),
            means=tuple(float(v) for v in d["means"]),
            scales=tuple(float(v) for v in d["scales"]),
            categories=tuple(int(v) for v in d["categories"]),
        )
        forest = Forest(baseline=float(d["baseline"]), depth=int(d["depth"]))
        for t in d["trees"]:
            forest.features.append([int(v) for v in t["feature"]])
            forest.thresholds.append([float(v) for v in t["threshold"]])
            forest.values.append([float(v) for v in t["value"]])
        return Model(prep, forest, [float(v) for v in d["iso_x"]], [float(v) for v in d["iso_y"]],
                     [float(v) for v in d["grid"]], float(d["warning"]), float(d["danger"]),
                     [int(v) for v in d["monotone"]])


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("medians", T.ArrayType(T.DoubleType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("scales", T.ArrayType(T.DoubleType())),
        T.StructField("categories", T.ArrayType(T.LongType())),
        T.StructField("baseline", T.DoubleType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField(
            "trees",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("feature", T.ArrayType(T.IntegerType())),
                        T.StructField("threshold", T.ArrayType(T.DoubleType())),
                        T.StructField("value", T.ArrayType(T.DoubleType())),
                    ]
                )
            ),
        ),
        T.StructField("iso_x", T.ArrayType(T.DoubleType())),
        T.StructField("iso_y", T.ArrayType(T.DoubleType())),
        T.StructField("grid", T.ArrayType(T.DoubleType())),
        T.StructField("warning", T.DoubleType()),
        T.StructField("danger", T.DoubleType()),
        T.StructField("monotone", T.ArrayType(T.IntegerType())),
    ]
)


def model_to_df(spark: SparkSession, model: Model) -> DataFrame:
    """The model as one row of arrays."""
    return spark.createDataFrame([model.to_dict()], schema=MODEL_SCHEMA)


def model_from_df(df: DataFrame) -> Model:
    """Read a model back from its one-row array form."""
    row = df.first().asDict(recursive=True)
    return Model.from_dict(row)


def _matrix(s: pd.Series) -> np.ndarray:
    if len(s) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=float) for v in s])


def margin_udf(forest: Forest):
    """Arrow UDF: raw forest margin of each feature vector."""

    @F.pandas_udf(T.DoubleType())
    def _margin(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(forest.margin(_matrix(x)))

    return _margin


def probability_udf(model: Model):
    """Arrow UDF: calibrated probability of each feature vector."""

    @F.pandas_udf(T.DoubleType())
    def _prob(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(model.probability(_matrix(x)))

    return _prob


def margin_expression(forest: Forest, x: Column) -> Column:
    """The forest margin as a SQL expression (a JVM-side scorer for small forests; large ones exceed codegen limits)."""
    total = F.lit(float(forest.baseline))
    for feat, thr, val in zip(forest.features, forest.thresholds, forest.values):
        f_arr = F.array(*[F.lit(int(v)) for v in feat])
        t_arr = F.array(*[F.lit(float(v)) for v in thr])
        v_arr = F.array(*[F.lit(float(v)) for v in val])
        node = F.lit(0)
        for _ in range(forest.depth):
            f = F.element_at(f_arr, node + 1)
            go_left = F.element_at(x, f + 1) <= F.element_at(t_arr, node + 1)
            node = F.when(f >= 0, F.when(go_left, node * 2 + 1).otherwise(node * 2 + 2)).otherwise(node)
        total = total + F.element_at(v_arr, node + 1)
    return total
