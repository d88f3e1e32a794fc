"""Per-zone tables: static composition, same-district edges and external terrain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodcast.functions.text import BUILDING_BUCKETS
from floodcast.operators.records import flood_zones

# Terrain placeholders of the static table (filled by an external source when available).
TERRAIN_PLACEHOLDERS = ("elev_mean_m", "dist_to_river_m", "drainage_density")

# Columns taken from the external terrain table, and the metrics among them
# that are left out when they carry no value at all.
TERRAIN_COLUMNS = (
    "elev_mean_m",
    "slope_deg",
    "dist_to_river_m",
    "drainage_density",
    "lowland_frac",
    "semibasement_density",
    "source",
)
TERRAIN_METRICS = TERRAIN_COLUMNS[:-1]

#: Zones of a district that are paired with as many others in one task.
BLOCK_ZONES = 5_000


def zone_static_table(records: DataFrame) -> DataFrame:
    """Per zone: identity, share of records per building bucket, dominant bucket, null terrain placeholders."""
    zones = flood_zones(records).select("adm_cd", "gu", "dong_label", "gu_code")
    counts = records.groupBy("adm_cd", "btype").agg(F.count(F.lit(1)).alias("n"))
    wide = counts.groupBy("adm_cd").pivot("btype", list(BUILDING_BUCKETS)).agg(F.first("n"))
    totals = counts.groupBy("adm_cd").agg(
        F.sum("n").alias("_total"),
        F.min_by(F.col("btype"), F.struct(-F.col("n"), F.col("btype"))).alias("dominant_btype"),
    )
    out = zones.join(wide, on="adm_cd", how="left").join(totals, on="adm_cd", how="left")
    fracs = [
        (F.coalesce(F.col(f"`{b}`"), F.lit(0)) / F.col("_total")).cast("double").alias(f"btype_frac_{b}")
        for b in BUILDING_BUCKETS
    ]
    return out.select(
        "adm_cd", "gu", "dong_label", "gu_code", *fracs, "dominant_btype",
        *[F.lit(None).cast("double").alias(c) for c in TERRAIN_PLACEHOLDERS],
    )


def zone_adjacency_edges(records: DataFrame, block_zones: int = BLOCK_ZONES) -> DataFrame:
    """Every pair of distinct zones sharing a district name, smaller code first, type 'same_gu'.

    The output is quadratic in a district's zone count by definition. A district with more than
    ``block_zones`` zones is cut into blocks, and every two blocks meet under a key of their own,
    so that no task gets all pairs of a district.
    """
    zones = flood_zones(records).where(F.col("gu").isNotNull()).select("adm_cd", "gu")
    blocks = zones.groupBy("gu").agg(F.ceil(F.count(F.lit(1)) / block_zones).alias("_n"))
    zones = zones.join(blocks, "gu").withColumn("_own", F.pmod(F.xxhash64("adm_cd"), F.col("_n")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1))
    a = zones.select("gu", F.col("_own").alias("_a"), others.alias("_b"), F.col("adm_cd").alias("src_adm_cd"))
    b = zones.select("gu", others.alias("_a"), F.col("_own").alias("_b"), F.col("adm_cd").alias("dst_adm_cd"))
    pairs = a.join(b, ["gu", "_a", "_b"]).where(F.col("src_adm_cd") < F.col("dst_adm_cd"))
    return pairs.select("src_adm_cd", "dst_adm_cd", F.lit("same_gu").alias("edge_type"))


def terrain_merge(static: DataFrame, terrain: DataFrame) -> DataFrame:
    """Static identity left-joined to terrain rows; metric columns with no value at all are left out.

    Which columns carry a value is decided from one aggregate row over the joined
    result (a count per column), so the output schema follows the data.
    """
    ident = static.select("adm_cd", "gu", "dong_label", "gu_code")
    t = terrain.select("adm_cd", *TERRAIN_COLUMNS)
    joined = ident.join(t, on="adm_cd", how="left")
    counts = joined.agg(*[F.count(F.col(c)).alias(c) for c in TERRAIN_METRICS]).first()
    keep = [c for c in TERRAIN_COLUMNS if c not in TERRAIN_METRICS or counts[c] > 0]
    return joined.select("adm_cd", "gu", "dong_label", "gu_code", *keep)
