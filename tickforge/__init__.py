"""tickforge: per-symbol daily bars, technical indicators and price forecasts on Spark.

The library works on whole tables of symbols at once. Raw vendor bars and tick
trades are validated and de-duplicated into clean daily bars; indicator sets are
computed with window functions over each symbol's series; samples are scaled and
cut into look-back windows; and recurrent networks are fitted, scored and used
for recursive multi-day forecasts inside grouped pandas jobs, one model per
symbol and look-back, on the executors.

Subpackages:

- ``sources``: fixed schemas, table readers, partitioned stores.
- ``functions``: column-level helpers (date parsing, decayed sums, text parsing).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and serving jobs.
"""

__version__ = "0.1.0"
