"""Flood-record cleaning: reference SQL, bucket order and strict dates."""

from pyspark.sql import functions as F

from floodcast.functions.parse import strict_ymd
from floodcast.functions.text import building_bucket


def test_building_bucket_first_keyword_wins(spark):
    cases = [
        ("아파트 지하주차장", "residential"),
        ("지하차도", "underground"),
        ("반지하주택", "residential"),
        ("근린생활시설", "commercial"),
        ("", "unknown"),
        ("공원", "other"),
        (None, "other"),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    got = df.select("want", building_bucket(F.col("t")).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got)


def test_strict_dates(spark):
    df = spark.createDataFrame([("20230631",), ("20230630",), ("2023063",), ("",), ("2023O630",)], "d string")
    got = [r[0] for r in df.select(strict_ymd(F.col("d"))).collect()]
    assert [str(v) if v else None for v in got] == [None, "2023-06-30", None, None, None]
