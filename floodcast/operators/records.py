"""Flood-trace records: typing, validation, code repair, zones and record profiles.

Records arrive as decoded text. Cleaning keeps one row per usable record
(repeats stay: several records can describe the same zone and day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.functions.parse import digits_code, strict_ymd
from floodcast.functions.text import building_bucket, clean_text, dong_label, finite_number
from floodcast.operators.joins import broadcast_if_small

# Records outside this year range are dropped.
FIRST_YEAR, LAST_YEAR = 2023, 2024
# A well-formed zone code starts with this two-digit region prefix.
REGION_PREFIX = 11
# Zone code = district prefix * 100000 + local part.
LOCAL_DIGITS = 100000

CLEAN_COLUMNS = (
    "trace_id",
    "adm_cd",
    "gu",
    "date",
    "depth_m",
    "elev_pt",
    "btype",
    "zone_text",
    "src_year",
    "dong_label",
)


def typed_records(raw: DataFrame) -> DataFrame:
    """Every record typed, none dropped (texts NFC and trimmed)."""
    code_txt = clean_text(F.col("adm_cd"))
    date_txt = clean_text(F.col("f_sat_ymd"))
    date = strict_ymd(date_txt)
    zone_txt = clean_text(F.col("f_zone_nm"))
    return raw.select(
        F.col("trace_id").cast("bigint").alias("trace_id"),
        F.col("src_year").cast("int").alias("src_year"),
        digits_code(code_txt).alias("adm_cd_raw"),
        clean_text(F.col("gu_nam")).alias("gu"),
        date.alias("date"),
        F.year(date).alias("year"),
        finite_number(clean_text(F.col("f_shim"))).alias("depth_m"),
        finite_number(clean_text(F.col("f_avr_hgt"))).alias("elev_pt"),
        building_bucket(clean_text(F.col("type"))).alias("btype"),
        zone_txt.alias("zone_text"),
        dong_label(zone_txt).alias("dong_label"),
        code_txt.alias("raw_code"),
        date_txt.alias("raw_date"),
    )


def _reject_reason() -> Column:
    return (
        F.when(F.col("adm_cd_raw").isNull(), F.lit("bad_code"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~F.col("year").between(FIRST_YEAR, LAST_YEAR), F.lit("out_of_range"))
    )


def record_quarantine(raw: DataFrame) -> DataFrame:
    """Records cleaning drops, each with the first reason: bad_code, bad_date, out_of_range."""
    t = typed_records(raw).withColumn("reason", _reject_reason())
    return t.where(F.col("reason").isNotNull()).select("trace_id", "reason", "raw_code", "raw_date")


def valid_records(raw: DataFrame) -> DataFrame:
    """Typed records with a code, a real date and a year in range (before code repair)."""
    t = typed_records(raw)
    return t.where(_reject_reason().isNull())


def _prefix(code: Column) -> Column:
    return F.call_function("div", code, F.lit(LOCAL_DIGITS))


def prefix_counts(valid: DataFrame) -> DataFrame:
    """Per district text and well-formed code prefix: number of records."""
    v = valid.select("gu", _prefix(F.col("adm_cd_raw")).alias("prefix"))
    well = F.floor(F.col("prefix") / 1000) == REGION_PREFIX
    return v.where(well & F.col("gu").isNotNull()).groupBy("gu", "prefix").agg(F.count(F.lit(1)).alias("records"))


def modal_prefixes(counts: DataFrame) -> DataFrame:
    """Per district text of ``prefix_counts``: most frequent prefix (ties to the smallest) and records."""
    return counts.groupBy("gu").agg(
        F.max_by(F.col("prefix"), F.struct(F.col("records"), -F.col("prefix"))).alias("canonical_prefix"),
        F.sum("records").alias("well_formed"),
    )


def canonical_prefixes(valid: DataFrame) -> DataFrame:
    """Per district text: most frequent well-formed code prefix (ties to the smallest), counts."""
    best = modal_prefixes(prefix_counts(valid))
    sizes = valid.groupBy("gu").agg(F.count(F.lit(1)).alias("records"))
    return sizes.join(best, on="gu", how="left").select(
        "gu", "canonical_prefix", "records", F.coalesce("well_formed", F.lit(0)).cast("bigint").alias("well_formed")
    )


def with_prefixes(valid: DataFrame, canonical: DataFrame) -> DataFrame:
    """Rebuild codes with the canonical prefix of their district; codes of unknown districts stay."""
    joined = valid.join(canonical.select("gu", "canonical_prefix"), on="gu", how="left")
    rebuilt = F.col("canonical_prefix") * LOCAL_DIGITS + F.pmod(F.col("adm_cd_raw"), F.lit(LOCAL_DIGITS))
    return joined.withColumn("adm_cd", F.coalesce(rebuilt, F.col("adm_cd_raw")).cast("bigint"))


def repair_codes(valid: DataFrame) -> DataFrame:
    """Rebuild codes with the canonical prefix learned from the same records."""
    return with_prefixes(valid, broadcast_if_small(canonical_prefixes(valid).select("gu", "canonical_prefix")))


def clean_flood_records(raw: DataFrame) -> DataFrame:
    """One clean row per usable record: valid code and date, year in range, repaired code, bucket, label."""
    return repair_codes(valid_records(raw)).select(*CLEAN_COLUMNS)


def adm_code_repair_map(raw: DataFrame) -> DataFrame:
    """Per district text: canonical prefix, group size, well-formed codes and codes it changes."""
    valid = valid_records(raw)
    canon = canonical_prefixes(valid)
    repaired = repair_codes(valid).groupBy("gu").agg(
        F.count_if(F.col("adm_cd") != F.col("adm_cd_raw")).alias("repaired")
    )
    return canon.join(repaired, on="gu", how="left").select(
        "gu", "canonical_prefix", "records", "well_formed", F.coalesce("repaired", F.lit(0)).cast("bigint").alias("repaired")
    )


def repair_count(raw: DataFrame) -> DataFrame:
    """Number of codes changed by the repair, and rows dropped per reason."""
    dropped = record_quarantine(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    repaired = repair_codes(valid_records(raw)).agg(
        F.lit("repaired").alias("reason"), F.count_if(F.col("adm_cd") != F.col("adm_cd_raw")).alias("rows")
    )
    return dropped.unionByName(repaired)


def first_non_null(col: str, order: str = "trace_id") -> Column:
    """Value of ``col`` on the row with the smallest ``order`` among rows where it is not null."""
    return F.expr(f"min_by({col}, {order}) FILTER (WHERE {col} IS NOT NULL)")


def flood_zones(records: DataFrame) -> DataFrame:
    """Zone universe: every zone with records, its district and label (first non-null by record id)."""
    out = records.groupBy("adm_cd").agg(
        first_non_null("gu").alias("gu"),
        first_non_null("dong_label").alias("dong_label"),
        F.count(F.lit(1)).alias("records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return out.select(
        "adm_cd", "gu", "dong_label", _prefix(F.col("adm_cd")).alias("gu_code"), "records", "first_date", "last_date"
    )


def zone_day_events(records: DataFrame) -> DataFrame:
    """Positive zone-days: record count, deepest depth and sorted distinct buckets."""
    return records.groupBy("adm_cd", "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("depth_m").alias("max_depth_m"),
        F.array_sort(F.collect_set("btype")).alias("btypes"),
    )


def district_zone_counts(records: DataFrame) -> DataFrame:
    """Per zone district: zones, records filed under that exact name, distinct district codes."""
    zones = flood_zones(records).where(F.col("gu").isNotNull())
    z = zones.groupBy("gu").agg(
        F.count_distinct("adm_cd").alias("zones"), F.count_distinct("gu_code").alias("gu_codes")
    )
    r = records.groupBy("gu").agg(F.count(F.lit(1)).alias("records"))
    out = z.join(r, on="gu", how="left")
    return out.select("gu", "zones", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "gu_codes")


def record_run_summary(records: DataFrame) -> DataFrame:
    """Per folder year: records, zones, districts, date span, records dated in another year."""
    return records.groupBy("src_year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("adm_cd").alias("zones"),
        F.count_distinct("gu").alias("districts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.year("date") != F.col("src_year")).alias("other_year"),
    )


def btype_composition_long(records: DataFrame) -> DataFrame:
    """Per zone and bucket: records, share of the zone's records, rank (count desc, name asc)."""
    counts = records.groupBy("adm_cd", "btype").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("adm_cd")
    ranked = counts.withColumn("share", F.col("records") / F.sum("records").over(w)).withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("records").desc(), F.col("btype").asc()))
    )
    return ranked.select("adm_cd", "btype", "records", "share", F.col("rank").cast("int"))


def label_substrings(labels: DataFrame, label_col: str = "dong_label") -> DataFrame:
    """Every substring of every label: (label, piece). Labels are short, so this stays small."""
    n = F.length(F.col(label_col))
    starts = F.sequence(F.lit(1), n)
    exploded = labels.select(label_col, F.explode(starts).alias("_s"))
    exploded = exploded.select(label_col, "_s", F.explode(F.sequence(F.lit(1), n - F.col("_s") + 1)).alias("_l"))
    return exploded.select(label_col, F.substring(F.col(label_col), F.col("_s"), F.col("_l")).alias("piece")).distinct()


def record_label_coverage(records: DataFrame) -> DataFrame:
    """Per distinct label: zones carrying it, smallest and largest code, other labels containing it.

    Containment is an equi join of each label with the substrings of all labels,
    never a pairwise comparison.
    """
    zones = flood_zones(records).where(F.col("dong_label").isNotNull())
    per_label = zones.groupBy("dong_label").agg(
        F.count_distinct("adm_cd").alias("zones"),
        F.min("adm_cd").alias("min_adm_cd"),
        F.max("adm_cd").alias("max_adm_cd"),
    )
    labels = per_label.select("dong_label")
    pieces = label_substrings(labels.withColumnRenamed("dong_label", "container"), "container")
    contained = (
        pieces.join(labels, pieces["piece"] == labels["dong_label"], "inner")
        .where(F.col("container") != F.col("dong_label"))
        .groupBy("dong_label")
        .agg(F.count_distinct("container").alias("contained_in"))
    )
    out = per_label.join(contained, on="dong_label", how="left")
    return out.select(
        "dong_label", "zones", "min_adm_cd", "max_adm_cd", F.coalesce("contained_in", F.lit(0)).cast("bigint").alias("contained_in")
    )
