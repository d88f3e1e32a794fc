"""floodcast: rainfall and flood-record risk panels on Spark.

The library turns raw gauge readings and flood-trace records into a leak-free
(zone, day) panel, trains and calibrates a monotone boosted-tree classifier on
it, and scores request tables and forecast tables with probabilities,
percentiles and tiers. Every operator takes and returns DataFrames.

Layout:
  sources/    table readers and decoders (parquet tables, fixed-width files)
  functions/  column expressions (parsing, text normalisation, windows)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs of (spark, data_dir) that read the raw tables
  streaming/  incremental and streaming variants of the batch jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
