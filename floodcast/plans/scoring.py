"""Scoring jobs: requests, forecast weeks, probes and audits with the deployed model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.operators import payloads as pl
from floodcast.operators import records as rc
from floodcast.operators import scoring as sc
from floodcast.operators.model import Model
from floodcast.operators.panel import history_snapshot as snapshot_of
from floodcast.plans.model import train_run
from floodcast.plans.payloads import latest_fetch
from floodcast.sources.tables import read_table

# Fixed probe series, oldest first (the last value is "today").
TODAY_PROBES_MM = (0, 30, 80, 200, 400, 600)
LADDER_PROBES = (
    (5, 10, 20, 30),
    (10, 20, 40, 60),
    (50, 80, 120, 180),
    (100, 150, 200, 300),
    (200, 300, 400, 500),
)
STORM_PROBE = (10, 30, 80, 180, 381)
CALM_PROBE = (0, 0, 0, 5)

AUDIT_ZONES = 8
AUDIT_CASES = 40
AUDIT_MAX_MM = 200
AUDIT_BUMP = (5, 150)
AUDIT_TOLERANCE = 1e-9


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def snapshot_and_model(spark: SparkSession, data_dir: str):
    run = train_run(spark, data_dir)
    return snapshot_of(run.panel), run.model


def array_rain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain windows of each valid request's series, as the scorer computes them."""
    return sc.array_rain_windows(_requests(spark, data_dir))


def growing_prefix_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain windows of every prefix of each valid request's series."""
    return sc.growing_prefix_windows(_requests(spark, data_dir))


def address_to_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone of each non-empty address by the first known dong label it contains."""
    zones = rc.flood_zones(rc.clean_flood_records(read_table(spark, data_dir, "trace_records")))
    return sc.resolve_zone(_requests(spark, data_dir), sc.label_table(zones))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected requests, one reason per rejected request."""
    from floodcast.plans.panel import build_risk_panel

    snapshot = snapshot_of(build_risk_panel(spark, data_dir))
    v = sc.validate_requests(_requests(spark, data_dir), snapshot)
    return v.select("request_id", F.col("zone").alias("adm_cd"), "reason", F.col("reason").isNull().alias("valid"))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored or rejected with a reason."""
    snapshot, model = snapshot_and_model(spark, data_dir)
    return sc.score_requests(_requests(spark, data_dir), snapshot, model)


def write_scored_requests(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write scored rows, rejected rows and counts per reject reason to new folders in ``out_dir``; returns the counts."""
    out = score_request_batch(spark, data_dir).persist()
    out.where(F.col("reject_reason").isNull()).write.parquet(f"{out_dir}/scored")
    out.where(F.col("reject_reason").isNotNull()).write.parquet(f"{out_dir}/rejected")
    counts = out.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("requests"))
    counts.write.parquet(f"{out_dir}/reject_counts")
    return spark.read.parquet(f"{out_dir}/reject_counts")


def absolute_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute band of each accepted request's probability."""
    scored = score_request_batch(spark, data_dir).where(F.col("reject_reason").isNull())
    return scored.select("request_id", "flood_probability", sc.absolute_band(F.col("flood_probability")).alias("band"))


def grid_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast grid cell of every zone, with the default cell where its district has none."""
    zones = rc.flood_zones(rc.clean_flood_records(read_table(spark, data_dir, "trace_records")))
    return sc.zone_cells(zones, read_table(spark, data_dir, "district_grid"))


def score_forecast_week(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Each covered zone scored on every day of its cell's latest forecast, with the peak day flagged."""
    snapshot, model = snapshot_and_model(spark, data_dir)
    payloads = read_table(spark, data_dir, "forecast_payloads")
    t = as_of or latest_fetch(payloads)
    horizon = pl.forecast_horizon(pl.forecast_daily_rain(payloads), payloads, F.lit(t).cast("timestamp_ntz"), days)
    cells = sc.zone_cells(snapshot.select("adm_cd", "gu_code"), read_table(spark, data_dir, "district_grid"))
    return sc.score_week(horizon, cells, snapshot, model)


def _probe_table() -> list[tuple[str, list[float]]]:
    probes = [(f"today_{mm}", [0.0, 0.0, 0.0, float(mm)]) for mm in TODAY_PROBES_MM]
    probes += [(f"ladder_{i + 1}", [float(v) for v in s]) for i, s in enumerate(LADDER_PROBES)]
    probes += [("storm", [float(v) for v in STORM_PROBE]), ("calm", [float(v) for v in CALM_PROBE])]
    return probes


def sensitivity_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed probe series scored for every covered zone."""
    snapshot, model = snapshot_and_model(spark, data_dir)
    probes = F.array(
        *[F.struct(F.lit(name).alias("probe"), F.array(*[F.lit(v) for v in s]).alias("series")) for name, s in _probe_table()]
    )
    rows = snapshot.select(F.col("adm_cd").alias("zone"), F.inline(probes))
    scored = sc.score_features(sc.assemble_features(rows, snapshot, F.col("series")), model)
    return scored.select(F.col("zone").alias("adm_cd"), "probe", F.col("flood_probability").alias("probability"))


def monotonicity_audit(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Random sorted series per audited zone, one day raised; flags any probability that falls."""
    return audit_monotonicity(*snapshot_and_model(spark, data_dir), seed)


def audit_monotonicity(snapshot: DataFrame, model: Model, seed: int = 0) -> DataFrame:
    """The monotonicity audit of a model with its lookup table."""
    from floodcast.operators.scoring import assemble_features

    zones = snapshot.select("adm_cd").orderBy("adm_cd").limit(AUDIT_ZONES)
    cases = zones.select("adm_cd", F.explode(F.sequence(F.lit(1), F.lit(AUDIT_CASES))).alias("case_no"))

    def draw(tag: str, i: int, modulo: int):
        return F.pmod(F.xxhash64("adm_cd", "case_no", F.lit(tag), F.lit(i), F.lit(seed)), F.lit(modulo))

    base = F.array_sort(F.array(*[draw("v", i, AUDIT_MAX_MM + 1).cast("double") for i in range(4)]))
    cases = cases.withColumn("base", base)
    pos = draw("pos", 0, 4)
    bump = (draw("bump", 0, AUDIT_BUMP[1] - AUDIT_BUMP[0] + 1) + AUDIT_BUMP[0]).cast("double")
    cases = cases.withColumn(
        "bumped", F.array_sort(F.transform("base", lambda v, i: F.when(i == pos, v + bump).otherwise(v)))
    )
    from floodcast.operators.model import probability_udf
    from floodcast.operators.prep import featurise

    def prob(series_col: str, out: str, df: DataFrame) -> DataFrame:
        feats = assemble_features(df.withColumn("zone", F.col("adm_cd")), snapshot, F.col(series_col))
        x = featurise(feats, model.prep).withColumn(out, probability_udf(model)(F.col("x")))
        return x.select("adm_cd", "case_no", "base", "bumped", out)

    a = prob("base", "p_base", cases)
    b = prob("bumped", "p_bumped", cases).select("adm_cd", "case_no", "p_bumped")
    out = a.join(b, on=["adm_cd", "case_no"])
    return out.select(
        "adm_cd", F.col("case_no").cast("int"), "base", "bumped", "p_base", "p_bumped",
        (F.col("p_bumped") < F.col("p_base") - AUDIT_TOLERANCE).alias("violation"),
    )
