"""Structured Streaming versions of the daily table, forecast folding and request scoring.

Every stream writes through ``foreachBatch``, and a batch that is replayed after a stop (Spark
re-runs the last uncommitted batch from the checkpoint) counts once. The daily table knows the
batches it has committed. The other streams write each micro-batch to a folder named by its
batch id in overwrite mode, so a replayed one replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodcast.operators import payloads as pl
from floodcast.operators import readings as rd
from floodcast.operators.model import Model
from floodcast.operators.scoring import score_requests
from floodcast.sources.parts import PartStore
from floodcast.streaming.incremental import DISTRICT_PARTS, district_part, parts_of

ROWS = "file_name string, line_no bigint, gu string, dt timestamp_ntz, date date, rain10 double"
DAYS = "gu string, date date, readings bigint, " + ", ".join(f"{c} double" for c in rd.DAILY_COLUMNS[2:])


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    """Run ``handler(batch_df, batch_id)`` over the stream until the available input is done."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def month_part() -> Column:
    """Landed rows are kept by month."""
    return F.year("date") * 12 + F.month("date")


def days_to_refresh(days: DataFrame, reach: int = 5) -> DataFrame:
    """Days whose peaks new rows can change, and the days whose rows that takes.

    ``days`` holds (gu, date, readings, is_new): the number of rows of every day that has any, and
    whether some are new. A row's intensity spans the ``reach`` rows before it, so new rows also
    change later days that begin fewer than ``reach`` rows after theirs end. Returns gu, date and
    changed; days that aren't changed only lend rows to the intensities of later ones.
    """
    by_date = Window.partitionBy("gu").orderBy("date")
    x = days.withColumn("_end", F.sum("readings").over(by_date)).withColumn("_start", F.col("_end") - F.col("readings"))
    # Every day here has rows, so no more than ``reach`` neighbours matter.
    x = x.withColumn("_before", F.collect_list(F.struct("is_new", "_end")).over(by_date.rowsBetween(-reach, -1)))
    near_new = F.exists("_before", lambda d: d["is_new"] & (F.col("_start") - d["_end"] < reach))
    x = x.withColumn("changed", F.col("is_new") | near_new)
    x = x.withColumn("_after", F.collect_list(F.struct("changed", "_start")).over(by_date.rowsBetween(1, reach)))
    lends = F.exists("_after", lambda d: d["changed"] & (d["_start"] - F.col("_end") < reach))
    return x.where(F.col("changed") | lends).select("gu", "date", "changed")


def add_readings(store: PartStore, rows: DataFrame, label: str) -> None:
    """Add typed office rows to the store's landed rows and bring its daily table up to date.

    Only days near new rows are computed from rows again, and only parts (a year of some
    districts) in which a day differs are written. A label that is already committed is skipped.
    """
    if store.has(label):
        return
    rows = rows.select(*[F.col(c).cast(t) for c, t in (field.split() for field in ROWS.split(", "))]).persist()
    districts = parts_of(rows, district_part())
    if districts:
        known = store.read("daily", DAYS, (F.col("part") % DISTRICT_PARTS).isin(districts)).persist()
        new = rows.groupBy("gu", "date").agg(F.count(F.lit(1)).alias("_new"))
        days = known.where("readings > 0").select("gu", "date", "readings").join(new, on=["gu", "date"], how="full")
        days = days.select(
            "gu", "date", (F.coalesce("readings", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("readings"),
            F.col("_new").isNotNull().alias("is_new"),
        )
        refresh = days_to_refresh(days).persist()
        months = parts_of(refresh, month_part())
        near = store.read("rows", ROWS, F.col("part").isin(months)).unionByName(rows)
        peaks = rd.day_peaks(near.join(refresh, on=["gu", "date"], how="left_semi"))
        fresh = peaks.join(refresh.where("changed"), on=["gu", "date"], how="left_semi").persist()
        base = known.select(*fresh.columns).join(fresh, on=["gu", "date"], how="left_anti").unionByName(fresh)
        dense = rd.densify_days(base, "gu", ["rain_day", "rain_max10", "rain_max60", "readings"])
        daily = rd.trailing_day_sums(dense, "gu", "rain_day").withColumn("readings", F.col("readings").cast("bigint"))
        daily = daily.select(*known.columns).persist()
        part = F.year("date") * DISTRICT_PARTS + district_part()
        parts = parts_of(daily.exceptAll(known), part)
        store.change(label, rows=(rows, month_part(), []), daily=(daily.where(part.isin(parts)), part, parts))
        for df in (known, refresh, fresh, daily):
            df.unpersist()
    rows.unpersist()


def stream_daily_rain(
    spark: SparkSession, readings_stream: DataFrame, stations: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Keep the daily district table current while readings arrive in any order.

    Late rows update earlier days, the intensities of the rows after them and the trailing
    windows. A micro-batch and the days it changes are committed together under the batch's
    number, so a batch that is replayed after a stop counts once; ``out_dir`` and ``checkpoint``
    therefore belong together. Returns the daily table.
    """
    store = PartStore(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_readings(store, rd.office_rows(batch, stations), f"batch {batch_id}")

    run_stream(readings_stream, handle, checkpoint)
    return store.read("daily", DAYS).select(*rd.DAILY_COLUMNS)


def stream_forecast_daily(spark: SparkSession, payload_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Fold forecast payloads arriving as a stream; failed payloads land apart. Returns the daily rows."""
    good = f"{out_dir}/daily"
    bad = f"{out_dir}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pl.forecast_daily_rain(batch).write.mode("overwrite").parquet(_batch_path(good, batch_id))
        pl.rejected_forecast_payloads(batch).write.mode("overwrite").parquet(_batch_path(bad, batch_id))
        batch.unpersist()

    run_stream(payload_stream, handle, checkpoint)
    return spark.read.parquet(good).drop("batch_id")


def stream_score_requests(
    spark: SparkSession, request_stream: DataFrame, snapshot: DataFrame, model: Model, out_dir: str, checkpoint: str
) -> DataFrame:
    """Score requests as they arrive with a fixed model and snapshot; rejected requests land apart."""
    scored_path = f"{out_dir}/scored"
    rejected_path = f"{out_dir}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = score_requests(batch, snapshot, model).persist()
        out.where(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(_batch_path(scored_path, batch_id))
        out.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(_batch_path(rejected_path, batch_id))
        out.unpersist()

    run_stream(request_stream, handle, checkpoint)
    cols = ["request_id", "adm_cd", "gu", "dong", "flood_probability", "risk_percentile", "risk_level", "reject_reason"]
    return spark.read.parquet(scored_path).select(*cols).unionByName(spark.read.parquet(rejected_path).select(*cols))
