"""wattgrid: home and wearable telemetry analytics on Spark.

The package turns raw sensor tables (smart-plug power readings, wearable
activity samples, climate and motion readings, the radio device registry)
into derived tables: daily power profiles with exact nearest-index
percentiles, power and activity aligned on a one-minute timeline, data
quality reports, and incrementally refreshed copies of those tables.

Layout:

* ``functions`` - column expressions (time buckets, NaN-aware extremes).
* ``operators`` - reusable DataFrame operators (profiles, downsampling,
  series alignment, de-duplication, checks).
* ``sources``   - reading and publishing tables by key across storage roots.
* ``plans``     - the derived tables, as functions of input DataFrames.
* ``streaming`` - Structured Streaming jobs that keep derived tables current.
* ``runs``      - ready-to-run jobs over a folder of source tables, also
  available from the command line as ``python -m wattgrid <job> <folder>``.
"""

__version__ = "0.1.0"
