"""Number, code and payload parsing at the edges. The values are made up for the tests."""

from pyspark.sql import functions as F

from floodcast.functions.parse import digits_code
from floodcast.functions.text import finite_number
from floodcast.operators.quality import class_conditional_auc
from floodcast.operators.records import _prefix


def column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_numbers_beyond_a_double_are_unreadable(spark):
    assert column(spark, ["1e999", "-1e999", "1e13", "NaN", "7.5"], finite_number) == [None, None, 1e13, None, 7.5]


def test_every_code_that_fits_a_bigint_is_kept(spark):
    codes = ["9223372036854775807", "9223372036854775808", "999999999999999999", "12a", ""]
    assert column(spark, codes, digits_code) == [2**63 - 1, None, 999999999999999999, None, None]
    assert column(spark, codes[2:3], lambda c: _prefix(c.cast("bigint"))) == [9999999999999]


def test_a_feature_without_values_keeps_its_row(spark):
    panel = spark.createDataFrame([(0, 1.0, None), (1, 2.0, None)], "y int, a double, b double")
    rows = {r["feature"]: (r["mean_neg"], r["mean_pos"], r["auc"]) for r in class_conditional_auc(panel, ["a", "b"]).collect()}
    assert rows == {"a": (1.0, 2.0, 1.0), "b": (None, None, None)}
