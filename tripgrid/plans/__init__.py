"""End-to-end jobs.

Every public job takes ``(spark, tables_dir, **parameters)``, reads the tables
it needs from ``tables_dir`` (one ``<name>.parquet`` per table) and returns a
DataFrame. Parameters default to the values of the original analyses.
"""
