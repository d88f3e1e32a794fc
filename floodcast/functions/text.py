"""Text expressions: Unicode normalisation, trimming, keyword buckets, number parsing."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Gating casts on this pattern keeps 'NaN', 'Infinity' and Java suffixes like '1d' out.
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading/trailing blanks removed by ``trim_blanks``: ASCII space, tab, CR, LF and no-break space.
_BLANKS = " \t\r\n 　"


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def trim_blanks(c: Column) -> Column:
    """Strip blanks (spaces, tabs, newlines, no-break spaces) at both ends."""
    return F.btrim(c, F.lit(_BLANKS))


def clean_text(c: Column) -> Column:
    """NFC-normalised and trimmed text."""
    return trim_blanks(nfc(c))


def finite_number(c: Column) -> Column:
    """The text as a finite double when it is a plain decimal number, else null (so is ``1e999``)."""
    value = F.when(c.rlike(FINITE_NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def keyword_bucket(c: Column, ordered: Sequence[tuple[str, str]], empty: str, none: str) -> Column:
    """First matching keyword wins, in list order.

    ``ordered`` holds (keyword, bucket) pairs. Empty text gives ``empty``; text
    with no keyword (or null) gives ``none``.
    """
    expr = F.when(c == "", F.lit(empty))
    for keyword, bucket in ordered:
        expr = expr.when(F.instr(c, keyword) > 0, F.lit(bucket))
    return expr.otherwise(F.lit(none))


# Building-type keywords of the flood-trace records, in priority order, with their bucket:
# 주택 (house), 아파트 (apartment), 빌라 (villa) -> residential; 상가 (shops), 건물 (building),
# 시설 (facility) -> commercial; 공장 (factory) -> industrial; 도로 (road) -> road;
# 지하 (underground) -> underground.
BUILDING_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("주택", "residential"),
    ("아파트", "residential"),
    ("빌라", "residential"),
    ("상가", "commercial"),
    ("건물", "commercial"),
    ("시설", "commercial"),
    ("공장", "industrial"),
    ("도로", "road"),
    ("지하", "underground"),
)

# The seven buckets in the order the static table lists them.
BUILDING_BUCKETS: tuple[str, ...] = (
    "residential",
    "commercial",
    "industrial",
    "road",
    "underground",
    "other",
    "unknown",
)


def building_bucket(c: Column) -> Column:
    """Bucket a building-type text: first keyword wins; empty -> unknown; no match -> other."""
    return keyword_bucket(c, BUILDING_KEYWORDS, empty="unknown", none="other")


# A dong label inside an address: Hangul syllables, an optional digit, then 동.
DONG_LABEL_PATTERN = "([가-힣]+[0-9]?동)"


def dong_label(c: Column) -> Column:
    """First dong label in the text, or null."""
    return F.nullif(F.regexp_extract(c, DONG_LABEL_PATTERN, 1), F.lit(""))
