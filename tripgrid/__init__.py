"""tripgrid: trip analytics on Spark.

Loads and cleans raw taxi trip records, places both ends of each trip on a
configurable square grid, stores them as partitioned Parquet, and ranks the
most frequent cell-to-cell routes and the most profitable pickup cells, either
for one time window or for a recurring weekday and time of day.

Layout:

* ``tripgrid.functions``: Column expressions (grid cells, clock windows,
  weights, request parsing).
* ``tripgrid.sources``: schemas, readers, the raw-line parser and sinks.
* ``tripgrid.operators``: DataFrame-to-DataFrame building blocks.
* ``tripgrid.plans``: end-to-end jobs that take a session and a folder of
  tables and return a DataFrame.
* ``tripgrid.streaming``: Structured Streaming versions of the ingest and
  ranking jobs.
"""

__version__ = "0.1.0"
