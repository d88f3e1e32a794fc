"""Streaming and incremental jobs reproduce the batch results."""

import os

from pyspark.sql import functions as F
from floodcast.streaming import streams as st


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def _raw_records(spark, rows):
    """Made-up records for the tests: id, code, district and date."""
    cols = "trace_id long, adm_cd string, gu_nam string, f_sat_ymd string"
    more = {c: F.lit("0.5") for c in ("f_shim", "f_avr_hgt", "type", "f_zone_nm")}
    return spark.createDataFrame(rows, cols).withColumns({"src_year": F.lit(2023), **more})


def _close_rows(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-9:
                    return False
            elif u != v:
                return False
    return True


def test_reading_stream_in_shuffled_files_equals_batch(spark, sf_small, scratch):
    from floodcast.operators import readings as rd

    readings = spark.read.parquet(f"{sf_small}/gauge_readings.parquet")
    stations = spark.read.parquet(f"{sf_small}/gauge_stations.parquet")
    src = os.path.join(scratch, "src")
    # Rows spread over files in hash order, so late rows of a gauge arrive after its later times.
    readings.repartition(5, F.xxhash64("file_name", "line_no")).write.parquet(src)
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 2).parquet(src)
    got = st.stream_daily_rain(spark, stream, stations, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert _close_rows(_rows(got.select(*rd.DAILY_COLUMNS)), _rows(rd.daily_rain_features(readings, stations)))
