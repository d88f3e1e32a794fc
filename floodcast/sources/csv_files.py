"""CSV output for programs without Parquet.

Every part file is UTF-8 text that starts with a byte order mark and the header line.
Each write goes to a fresh folder and is committed at its end, so readers see the whole new
table or, if the write failed, the whole earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.sources.versioned import commit_version, latest_version, new_version

#: Stands for an empty text while reading, since Spark takes an empty one for null.
EMPTY = "\x01"
MARK = "﻿"
#: Quotes are doubled inside quoted cells, and no blank is cut off.
FORMAT = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the current CSV table of ``table_dir`` and return the folder of its files.

    Null is an empty cell, an empty text a quoted one. The first column name carries the
    byte order mark, which puts it before the header line of every file.
    """
    folder = new_version(table_dir)
    first, *others = df.columns
    df.toDF(MARK + first, *others).write.options(**FORMAT, emptyValue='""').csv(folder)
    commit_version(df.sparkSession, table_dir, folder)
    return folder


def read_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current CSV table of ``table_dir`` as text columns; an empty text comes back as such, not as null."""
    folder = latest_version(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"no CSV table in {table_dir}")
    df = spark.read.options(**FORMAT, emptyValue=EMPTY, multiLine=True).csv(folder)
    df = df.toDF(*[c.removeprefix(MARK) for c in df.columns])
    return df.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in df.columns])
