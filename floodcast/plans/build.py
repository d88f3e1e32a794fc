"""The batch build: daily table, clean records, panel, zones, static table and edges in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.operators import panel as pn
from floodcast.operators import readings as rd
from floodcast.operators import records as rc
from floodcast.operators import zones as zn
from floodcast.plans.panel import daily_and_records
from floodcast.session import output_root
from floodcast.sources.csv_files import read_csv, write_csv
from floodcast.sources.tables import read_table
from floodcast.sources.versioned import commit_version, new_version

TABLES = ("daily", "records", "panel", "zones", "static", "edges")


def write_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write all six tables as a new committed version below ``out_dir``; returns its folder.

    Readers take the latest committed version, so a run that fails before its
    commit leaves the previous output in place, and a rerun writes the same tables to another folder.
    """
    daily, records = daily_and_records(spark, data_dir)
    panel = pn.build_panel(daily, records)
    root = new_version(out_dir)
    def with_year(df: DataFrame) -> DataFrame:
        return df.withColumn("year", F.year("date"))

    with_year(daily).write.partitionBy("year").parquet(f"{root}/daily")
    records.write.parquet(f"{root}/records")
    with_year(panel).write.partitionBy("year").parquet(f"{root}/panel")
    rc.flood_zones(records).select("adm_cd", "gu", "dong_label", "gu_code").write.parquet(f"{root}/zones")
    zn.zone_static_table(records).write.parquet(f"{root}/static")
    zn.zone_adjacency_edges(records).write.parquet(f"{root}/edges")
    # Reports of the run: rows dropped for unreadable times, records set aside
    # per reason and codes repaired, quarantined records, panel size per year.
    readings = read_table(spark, data_dir, "gauge_readings")
    stations = read_table(spark, data_dir, "gauge_stations")
    raw = read_table(spark, data_dir, "trace_records")
    rd.dropped_for_bad_time(readings, stations).write.parquet(f"{root}/reports/bad_time")
    rc.repair_count(raw).write.parquet(f"{root}/reports/record_counts")
    rc.record_quarantine(raw).write.parquet(f"{root}/quarantine")
    pn.panel_year_summary(spark.read.parquet(f"{root}/panel")).write.parquet(f"{root}/reports/panel_years")
    pn.history_snapshot(spark.read.parquet(f"{root}/panel")).write.parquet(f"{root}/snapshot")
    commit_version(spark, out_dir, root)
    return root


def summarise(spark: SparkSession, root: str) -> DataFrame:
    """Rows, zones, positives and date span of each written table."""
    def one(name: str) -> DataFrame:
        df = spark.read.parquet(f"{root}/{name}")
        zones = (
            F.lit(None).cast("bigint") if name == "daily"
            else F.count_distinct("src_adm_cd") if name == "edges" else F.count_distinct("adm_cd")
        )
        positives = F.sum("y").cast("bigint") if name == "panel" else F.lit(None).cast("bigint")
        has_date = "date" in df.columns
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            zones.alias("zones"),
            positives.alias("positives"),
            (F.min("date") if has_date else F.lit(None).cast("date")).alias("first_date"),
            (F.max("date") if has_date else F.lit(None).cast("date")).alias("last_date"),
        )

    out = one(TABLES[0])
    for name in TABLES[1:]:
        out = out.unionByName(one(name))
    return out


def publish_dataset_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish panel, zone static table and edge list as CSV below ``out_dir``; returns what the files hold.

    Per table: its header, its rows and how many of their cells are empty.
    """
    daily, records = daily_and_records(spark, data_dir)
    tables = {
        "samples": pn.build_panel(daily, records), "dong_static": zn.zone_static_table(records), "edges": zn.zone_adjacency_edges(records)
    }
    root = out_dir or output_root(spark, "csv")
    found = []
    for name, df in tables.items():
        write_csv(df, f"{root}/{name}")
        written = read_csv(spark, f"{root}/{name}")
        empty = sum((F.when(F.col(c).isNull() | (F.col(c) == ""), 1).otherwise(0) for c in written.columns), F.lit(0))
        cells = F.coalesce(F.sum(empty), F.lit(0)).cast("bigint").alias("empty_cells")
        found.append(written.agg(F.count("*").alias("rows"), cells).select(
            F.lit(name).alias("file"), F.lit(",".join(written.columns)).alias("header"), "rows", "empty_cells"
        ))
    return reduce(DataFrame.unionByName, found)


def dataset_build_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch build, write the six tables atomically and return their sizes."""
    root = write_dataset(spark, data_dir, out_dir or output_root(spark, "dataset"))
    return summarise(spark, root)
