"""Population trends from repeated field surveys, built on Spark DataFrames.

The library turns Darwin Core visit (event) and taxon record (occurrence)
tables into survey rows, yearly abundance indices with lineage back to the
raw visits, gap-filled and rebased series, and publication tables.  Every
step is a DataFrame transformation, so Catalyst plans the joins, shuffles
and scans and the same code runs on a laptop or a large cluster.

Packages:

* :mod:`avitrend.sources` - readers and writers for the delivered tables.
* :mod:`avitrend.functions` - Column expressions (date parts, effort, keys).
* :mod:`avitrend.operators` - DataFrame operators (current versions, survey,
  trend, coverage, series and panel, quality checks, publication tables).
* :mod:`avitrend.plans` - whole jobs over a folder of tables, including the
  restartable file-to-file publication run.
* :mod:`avitrend.streaming` - Structured Streaming jobs that keep the survey
  and trend tables current while deliveries arrive.
"""

__version__ = "0.1.0"
