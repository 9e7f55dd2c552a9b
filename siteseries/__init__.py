"""Hourly site time-series preparation on Spark.

The package turns raw inputs of an hourly site workload (stored listing pages of
energy projects, per-site weather downloads, logged weather API responses, grid
power readings and hand-typed time corrections) into clean, aligned tables:
a site catalog, repaired hourly power on a fixed UTC-5 clock, a wide weather
table with one column group per site, training and holdout tables, audits of
gaps and duplicates, and sampled trend series.

Layout:

* ``functions`` -- column expressions (clocks, text cleanup, parsing).
* ``operators`` -- DataFrame -> DataFrame building blocks (audits, repairs,
  alignment, ordered positions and sampling).
* ``sources``   -- table readers and writers, HTML and JSON extraction.
* ``plans``     -- end-to-end jobs ``job(spark, data_dir)`` that read the raw
  tables from a folder and return (and, where the job owns a table, write) a
  result.
* ``streaming`` -- Structured Streaming jobs over power readings.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
