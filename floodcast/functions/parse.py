"""Parsing expressions for times, dates, codes and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodcast.functions.text import finite_number, trim_blanks

# Reading times come as 'yyyy-MM-dd HH:mm' or 'yyyy-MM-dd HH:mm:ss'.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-5][0-9])?$"


def reading_time(c: Column) -> Column:
    """Parse a reading time with or without seconds; impossible or other text -> null.

    The pattern lets only this layout pass, so a plain cast reads it (null for dates like Feb 30
    or hour 24), which is much cheaper per row than pattern-based parsing.
    """
    return F.when(c.rlike(READING_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def reading_amount(c: Column) -> Column:
    """Rain amount: the trimmed text as a finite number, null when unreadable.

    Most readings are dry, and their plain zero needs no parsing.
    """
    return F.when(c == "0.0", F.lit(0.0)).otherwise(finite_number(trim_blanks(c)))


def strict_ymd(c: Column) -> Column:
    """A real calendar date written as exactly eight digits yyyyMMdd, else null."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def digits_code(c: Column) -> Column:
    """A code made only of digits as a bigint, else null (empty, words, mixed, too large for a bigint)."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number of a date."""
    return F.weekofyear(d).cast("int")
