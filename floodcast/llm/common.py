"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The white space that separates words and surrounds lines: blank, tab, line feed,
# vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor sees.

    This is the session's checkpoint folder. A local session without one gets a
    temporary folder; a cluster without one is an error, since a folder of one
    machine would not be seen by the others.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = context.getConf().get("spark.checkpoint.dir")
        if not configured and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="corpus-"))
    return str(context.getCheckpointDir()).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared folder; columns of few values take little room there."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def uniform(seed: int, *columns: str) -> Column:
    """A number in (0, 1) that depends on the seed and the columns only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)
