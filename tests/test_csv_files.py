"""CSV tables read back unchanged, and a failed write leaves the earlier table. All rows are made up for the tests."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from floodcast.sources.csv_files import read_csv, write_csv

TEXTS = ['a "quoted" one', "a,b", "two\nlines", "\r\n", "", None, "  blanks  ", "\\", '\\"', "삼성동", "'", '"']


def table(spark, texts=TEXTS):
    rows = [(i, t, 0.1 + i * 1e-9, 10**17 + i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "n int, text string, share double, code long")


def test_all_values_read_back(spark, scratch):
    folder = write_csv(table(spark).repartition(3), f"{scratch}/t")
    back = read_csv(spark, f"{scratch}/t")
    assert back.columns == ["n", "text", "share", "code"]
    found = {int(r["n"]): (r["text"], float(r["share"]), int(r["code"])) for r in back.collect()}
    assert found == {r["n"]: (r["text"], r["share"], r["code"]) for r in table(spark).collect()}
    files = glob.glob(f"{folder}/*.csv")
    assert len(files) == 3
    for name in files:  # any other program sees the mark, the header and the same cells
        with open(name, encoding="utf-8", newline="") as f:
            head, *rows = csv.reader(f)
        assert head == ["﻿n", "text", "share", "code"] and all(r[1] == (TEXTS[int(r[0])] or "") for r in rows)


def test_an_empty_table_has_its_header(spark, scratch):
    write_csv(table(spark).where("false"), f"{scratch}/t")
    back = read_csv(spark, f"{scratch}/t")
    assert back.columns == ["n", "text", "share", "code"] and back.count() == 0


def test_a_rerun_replaces_the_table_and_a_failed_one_does_not(spark, scratch):
    write_csv(table(spark), f"{scratch}/t")
    write_csv(table(spark, ["x"]), f"{scratch}/t")
    assert read_csv(spark, f"{scratch}/t").count() == 1
    failing = table(spark).withColumn("text", F.when(F.col("n") == 5, F.raise_error(F.lit("made up"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="made up"):
        write_csv(failing, f"{scratch}/t")
    assert [r["text"] for r in read_csv(spark, f"{scratch}/t").collect()] == ["x"]
