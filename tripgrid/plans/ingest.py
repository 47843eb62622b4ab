"""Ingest, quarantine, cleaning checks and exports of raw trips.

Reference SQL constants here state, in plain SQL over the raw tables, what
the jobs compute; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.operators.prepare import (
    cleaning_counts,
    prepare_plain_trips,
    prepare_trips,
    rejected_lines,
    rejected_trips,
)
from tripgrid.sources.lines import parse_trip_lines
from tripgrid.sources.readers import read_fare_trips, read_trip_lines
from tripgrid.sources.schemas import FARE_TRIP_COLUMNS, PREPARED_FARE_SCHEMA, PREPARED_PLAIN_SCHEMA
from tripgrid.sources.writers import (
    export_csv,
    list_folders,
    make_folder,
    publish,
    read_exported_csv,
    remove_folder,
    use_micros_timestamps,
    write_prepared,
    write_table,
)

# Cleaned fare trips with cells, weekday and pickup date, as the first CTE of
# every reference query over prepared trips. Times are read as UTC wall clock.
PREPARED_FARE_TRIPS_SQL = """
WITH raw AS (
  SELECT medallion, hack_license,
         timezone('UTC', pickup_datetime) AS pickup_datetime,
         timezone('UTC', dropoff_datetime) AS dropoff_datetime,
         trip_time_in_secs, trip_distance,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
  FROM fare_trips
),
gridded AS (
  SELECT *,
    CAST(floor(abs(-74.916578e0 - CAST(pickup_longitude AS DOUBLE)) / 0.005986e0) + 1 AS BIGINT) AS pickup_x,
    CAST(floor((41.477182778e0 - CAST(pickup_latitude AS DOUBLE)) / 0.004491556e0) + 1 AS BIGINT) AS pickup_y,
    CAST(floor(abs(-74.916578e0 - CAST(dropoff_longitude AS DOUBLE)) / 0.005986e0) + 1 AS BIGINT) AS dropoff_x,
    CAST(floor((41.477182778e0 - CAST(dropoff_latitude AS DOUBLE)) / 0.004491556e0) + 1 AS BIGINT) AS dropoff_y,
    CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS day_of_week,
    CAST(pickup_datetime AS DATE) AS pickup_date
  FROM raw
),
prepared AS (
  SELECT medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type,
         fare_amount, tip_amount, total_amount, pickup_x, pickup_y, dropoff_x, dropoff_y,
         day_of_week, pickup_date
  FROM gridded
  WHERE medallion IS NOT NULL AND medallion <> ''
    AND hack_license IS NOT NULL AND hack_license <> ''
    AND pickup_datetime <> dropoff_datetime
    AND trip_time_in_secs > 0
    AND total_amount > 0
    AND pickup_longitude <> dropoff_longitude
    AND pickup_latitude <> dropoff_latitude
    AND payment_type IN ('CSH', 'CRD')
    AND pickup_longitude BETWEEN -74.916578 AND -73.120778
    AND dropoff_longitude BETWEEN -74.916578 AND -73.120778
    AND pickup_latitude BETWEEN 40.129715978 AND 41.477182778
    AND dropoff_latitude BETWEEN 40.129715978 AND 41.477182778
)
"""

INGEST_FARE_TRIPS_SQL = PREPARED_FARE_TRIPS_SQL + "SELECT * FROM prepared"

PREPARE_TRIPS_UNCLEANED_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
SELECT medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type,
       fare_amount, tip_amount, total_amount, pickup_x, pickup_y, dropoff_x, dropoff_y,
       day_of_week, pickup_date
FROM gridded
"""
)

_RULES_SQL = """
  list_filter([
    CASE WHEN coalesce(medallion IS NOT NULL AND medallion <> '', false) THEN NULL ELSE 'medallion' END,
    CASE WHEN coalesce(hack_license IS NOT NULL AND hack_license <> '', false) THEN NULL ELSE 'hack_license' END,
    CASE WHEN coalesce(pickup_datetime <> dropoff_datetime, false) THEN NULL ELSE 'same_time' END,
    CASE WHEN coalesce(trip_time_in_secs > 0, false) THEN NULL ELSE 'duration' END,
    CASE WHEN coalesce(total_amount > 0, false) THEN NULL ELSE 'total' END,
    CASE WHEN coalesce(pickup_longitude <> dropoff_longitude, false) THEN NULL ELSE 'same_longitude' END,
    CASE WHEN coalesce(pickup_latitude <> dropoff_latitude, false) THEN NULL ELSE 'same_latitude' END,
    CASE WHEN coalesce(payment_type IN ('CSH', 'CRD'), false) THEN NULL ELSE 'payment' END,
    CASE WHEN coalesce(pickup_longitude BETWEEN -74.916578 AND -73.120778
                       AND dropoff_longitude BETWEEN -74.916578 AND -73.120778
                       AND pickup_latitude BETWEEN 40.129715978 AND 41.477182778
                       AND dropoff_latitude BETWEEN 40.129715978 AND 41.477182778, false)
         THEN NULL ELSE 'outside_grid' END
  ], lambda x: x IS NOT NULL)
"""

REJECTED_FARE_TRIPS_SQL = f"""
WITH raw AS (
  SELECT medallion, hack_license,
         timezone('UTC', pickup_datetime) AS pickup_datetime,
         timezone('UTC', dropoff_datetime) AS dropoff_datetime,
         trip_time_in_secs, trip_distance,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
  FROM fare_trips
),
judged AS (SELECT *, {_RULES_SQL} AS failed_rules FROM raw)
SELECT * FROM judged WHERE len(failed_rules) > 0
"""

CLEANING_SUMMARY_SQL = f"""
WITH judged AS (
  SELECT {_RULES_SQL} AS failed_rules FROM fare_trips
),
totals AS (
  SELECT count(*) AS raw_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS prepared_rows FROM judged
),
per_rule AS (
  SELECT r AS measure, count(*) AS n FROM judged, unnest(failed_rules) AS t(r) GROUP BY r
),
names AS (
  SELECT * FROM (VALUES ('medallion'), ('hack_license'), ('same_time'), ('duration'), ('total'),
                        ('same_longitude'), ('same_latitude'), ('payment'), ('outside_grid')) AS v(measure)
)
SELECT 'raw_rows' AS measure, CAST(raw_rows AS BIGINT) AS rows FROM totals
UNION ALL SELECT 'prepared_rows', CAST(prepared_rows AS BIGINT) FROM totals
UNION ALL SELECT 'rejected_rows', CAST(raw_rows - prepared_rows AS BIGINT) FROM totals
UNION ALL SELECT names.measure, CAST(coalesce(per_rule.n, 0) AS BIGINT) FROM names LEFT JOIN per_rule USING (measure)
"""

REPEATED_TRIP_ROWS_SQL = """
SELECT medallion, hack_license,
       timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropoff_datetime) AS dropoff_datetime,
       trip_time_in_secs, trip_distance,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount,
       CAST(count(*) AS BIGINT) AS copies
FROM fare_trips
GROUP BY ALL
HAVING count(*) > 1
"""


def ingest_fare_trips(
    spark: SparkSession,
    sources: str | list[str],
    out: str,
    mode: str = "error",
    format: str = "parquet",
    grid: Grid = NYC_GRID,
) -> DataFrame:
    """Clean, grid and store raw fare trips as prepared trips; return the table.

    Reads the sources with the fixed 17-column schema (Parquet or headerless
    CSV), writes Snappy Parquet partitioned by ``pickup_date`` and refuses an
    existing ``out`` unless ``mode`` says otherwise.
    """
    prepared = prepare_trips(read_fare_trips(spark, sources, format=format), grid)
    write_prepared(prepared, out, mode)
    return spark.read.schema(PREPARED_FARE_SCHEMA).parquet(out)


def prepare_uncleaned(raw: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Cells and weekday for every raw row, no row dropped, no clamping."""
    return prepare_trips(raw, grid, clean=False)


def ingest_trip_lines(
    spark: SparkSession, lines_path: str, out: str, mode: str = "error", grid: Grid = NYC_GRID
) -> DataFrame:
    """Parse, clean, grid and store raw trip lines of all files in one job."""
    prepared = prepare_plain_trips(parse_trip_lines(read_trip_lines(spark, lines_path)), grid)
    write_prepared(prepared, out, mode)
    return spark.read.schema(PREPARED_PLAIN_SCHEMA).parquet(out)


def quarantine_fare_trips(raw: DataFrame, out: str, mode: str = "error", grid: Grid = NYC_GRID) -> DataFrame:
    """Write the raw rows that cleaning removes, with their broken rules; return them."""
    rejected = rejected_trips(raw, grid)
    write_table(rejected, out, mode)
    return raw.sparkSession.read.schema(rejected.schema).parquet(out).select(*FARE_TRIP_COLUMNS, "failed_rules")


def quarantine_trip_lines(lines: DataFrame, out: str, mode: str = "error", grid: Grid = NYC_GRID) -> DataFrame:
    """Write the raw lines that parsing or cleaning removes, with reasons; return them."""
    rejected = rejected_lines(parse_trip_lines(lines, keep_flags=True), grid)
    write_table(rejected, out, mode)
    return lines.sparkSession.read.schema(rejected.schema).parquet(out).select("source_file", "line_no", "failed_rules")


def cleaning_summary(raw: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Raw, prepared and rejected counts and the rows breaking each rule."""
    return cleaning_counts(raw, grid)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once (equal in all 17 columns, nulls equal).

    Nearly all rows are unique, so a 64-bit hash of each row is counted first;
    only rows whose hash repeats are then grouped in full. Both counts are
    pre-aggregated: many identical rows cost one partial row per task.
    """
    hashed = raw.withColumn("_hash", F.xxhash64(*FARE_TRIP_COLUMNS))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*FARE_TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def export_prepared_csv(prepared: DataFrame, out: str) -> DataFrame:
    """Write prepared trips as headerless CSV and return the files read back."""
    export_csv(prepared, out)
    return read_exported_csv(prepared.sparkSession, out, PREPARED_FARE_SCHEMA)


def ingest_trip_lines_resumable(
    spark: SparkSession, lines: DataFrame, out: str, grid: Grid = NYC_GRID, staging_id: str | None = None
) -> DataFrame:
    """Ingest raw trip lines so that a stop and a rerun equal one clean run.

    Layout under ``out``::

        files/source_file=<name>/pickup_date=<date>/part-*.parquet   published
        done/source_file=<name>                                      finished
        _staging/<run id>/source_file=<name>/...                      in progress

    A source file reaches ``files`` by one rename of a fully written folder, so
    readers of ``files`` never see part of a file. Then a small record under
    ``done`` says that it is fully stored, even if no line of it was kept. Each
    run lists these records and the stored files, prepares only the lines of the other files in one job, writes them
    to its own staging folder and publishes file by file. A run stopped at
    any point leaves only whole published files (and an unused staging
    folder that readers never see); the next run resumes with the rest.
    Returns the stored table with the columns of the plain-trip ingest.
    """
    files_root = f"{out.rstrip('/')}/files"
    done_root = f"{out.rstrip('/')}/done"
    folders = {*list_folders(spark, files_root), *list_folders(spark, done_root)}
    stored = sorted(unquote(name.split("=", 1)[1]) for name in folders if name.startswith("source_file="))
    todo = lines.where(~F.col("source_file").isin(stored)) if stored else lines
    names = [r[0] for r in todo.where("source_file is not null").select("source_file").distinct().collect()]
    prepared = prepare_plain_trips(parse_trip_lines(todo), grid)
    run_id = staging_id or uuid.uuid4().hex
    staging = f"{out.rstrip('/')}/_staging/{run_id}"
    write_by_file(prepared, staging)
    for name in list_folders(spark, staging):
        if name.startswith("source_file="):
            publish(spark, f"{staging}/{name}", f"{files_root}/{name}")
    for name in names:
        make_folder(spark, f"{done_root}/source_file={quote(name, safe='')}")
    remove_folder(spark, staging)
    make_folder(spark, files_root)
    stored = spark.read.schema(PREPARED_PLAIN_SCHEMA).option("basePath", files_root).parquet(files_root)
    return stored.select(*PREPARED_PLAIN_SCHEMA.fieldNames())


def write_by_file(prepared: DataFrame, path: str) -> None:
    """Store prepared lines in a folder per source file, and inside it per pickup date."""
    spark = prepared.sparkSession
    use_micros_timestamps(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = prepared.repartitionByRange(n, "source_file", "pickup_date", "line_no").sortWithinPartitions(
        "source_file", "pickup_date", "line_no"
    )
    ordered.write.mode("error").partitionBy("source_file", "pickup_date").parquet(path)


def ingest_files(
    spark: SparkSession, paths: list[str], out: str, mode: str = "error", header: bool = False, grid: Grid = NYC_GRID
) -> DataFrame:
    """Ingest many raw 17-column CSV files in one job (one scan over all paths)."""
    prepared = prepare_trips(read_fare_trips(spark, paths, format="csv", header=header), grid)
    write_prepared(prepared, out, mode)
    return spark.read.schema(PREPARED_FARE_SCHEMA).parquet(out)


# Each taxi's prepared trips numbered from its latest pickup backwards.
TAXI_TIMELINE_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
SELECT medallion,
       CAST(row_number() OVER (PARTITION BY medallion ORDER BY pickup_datetime DESC, dropoff_datetime DESC,
                               pickup_x, pickup_y, dropoff_x, dropoff_y) AS INTEGER) AS seq,
       pickup_datetime, dropoff_datetime, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM prepared
"""
)


# Raw trip lines parsed strictly: text fields empty -> null; datetimes only as
# yyyy-MM-dd HH:mm:ss; integers as plain digits; decimals in BigDecimal syntax.
_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') " \
      "THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END"
_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DEC = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') " \
       "THEN TRY_CAST({c} AS DECIMAL({p},{s})) END"

PARSED_TRIP_LINES_SQL = f"""
WITH parsed AS (
  SELECT source_file, line_no,
    nullif(medallion, '') AS medallion, nullif(hack_license, '') AS hack_license,
    nullif(vendor_id, '') AS vendor_id, nullif(rate_code, '') AS rate_code,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    {_TS.format(c="pickup_datetime")} AS pickup_datetime,
    {_TS.format(c="dropoff_datetime")} AS dropoff_datetime,
    {_INT.format(c="trip_time_in_secs")} AS trip_time_in_secs,
    {_DEC.format(c="trip_distance", p=10, s=2)} AS trip_distance,
    {_DEC.format(c="pickup_longitude", p=18, s=14)} AS pickup_longitude,
    {_DEC.format(c="pickup_latitude", p=18, s=14)} AS pickup_latitude,
    {_DEC.format(c="dropoff_longitude", p=18, s=14)} AS dropoff_longitude,
    {_DEC.format(c="dropoff_latitude", p=18, s=14)} AS dropoff_latitude
  FROM plain_trip_lines
),
gridded AS (
  SELECT *,
    CAST(floor(abs(-74.916578e0 - CAST(pickup_longitude AS DOUBLE)) / 0.005986e0) + 1 AS BIGINT) AS pickup_x,
    CAST(floor((41.477182778e0 - CAST(pickup_latitude AS DOUBLE)) / 0.004491556e0) + 1 AS BIGINT) AS pickup_y,
    CAST(floor(abs(-74.916578e0 - CAST(dropoff_longitude AS DOUBLE)) / 0.005986e0) + 1 AS BIGINT) AS dropoff_x,
    CAST(floor((41.477182778e0 - CAST(dropoff_latitude AS DOUBLE)) / 0.004491556e0) + 1 AS BIGINT) AS dropoff_y,
    CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS day_of_week,
    CAST(pickup_datetime AS DATE) AS pickup_date
  FROM parsed
),
prepared AS (
  SELECT * FROM gridded
  WHERE medallion IS NOT NULL AND medallion <> ''
    AND hack_license IS NOT NULL AND hack_license <> ''
    AND pickup_datetime <> dropoff_datetime
    AND trip_time_in_secs > 0
    AND pickup_longitude <> dropoff_longitude
    AND pickup_latitude <> dropoff_latitude
    AND pickup_longitude BETWEEN -74.916578 AND -73.120778
    AND dropoff_longitude BETWEEN -74.916578 AND -73.120778
    AND pickup_latitude BETWEEN 40.129715978 AND 41.477182778
    AND dropoff_latitude BETWEEN 40.129715978 AND 41.477182778
)
"""

INGEST_PLAIN_TRIP_LINES_SQL = PARSED_TRIP_LINES_SQL + "SELECT * FROM prepared"

STREAM_INGEST_TRIP_LINES_SQL = PARSED_TRIP_LINES_SQL + """
SELECT source_file, line_no, medallion, hack_license, pickup_datetime, dropoff_datetime,
       pickup_x, pickup_y, dropoff_x, dropoff_y, day_of_week, pickup_date
FROM prepared
"""

# Rule counts per pickup hour over the raw fare trips.
STREAM_REJECTED_TRIP_COUNTS_SQL = f"""
WITH raw AS (
  SELECT * REPLACE (timezone('UTC', pickup_datetime) AS pickup_datetime,
                    timezone('UTC', dropoff_datetime) AS dropoff_datetime)
  FROM fare_trips
),
judged AS (SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, {_RULES_SQL} AS failed_rules FROM raw)
SELECT pickup_hour, rule, CAST(count(*) AS BIGINT) AS rows
FROM judged, unnest(failed_rules) AS t(rule)
GROUP BY ALL
"""

# Final state of the taxi status table: latest drop-off (ties by cell) and pickup per taxi.
STREAM_TAXI_STATUS_UPSERT_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, drops AS (
  SELECT medallion, dropoff_datetime, dropoff_x, dropoff_y,
         row_number() OVER (PARTITION BY medallion ORDER BY dropoff_datetime DESC, dropoff_x, dropoff_y) AS rn
  FROM prepared
)
, picks AS (SELECT medallion, max(pickup_datetime) AS last_pickup FROM prepared GROUP BY medallion)
SELECT d.medallion, d.dropoff_datetime AS last_dropoff, d.dropoff_x, d.dropoff_y, p.last_pickup,
       coalesce(p.last_pickup > d.dropoff_datetime, false) AS occupied
FROM drops d JOIN picks p USING (medallion)
WHERE d.rn = 1
"""
)


_LINE_FIELDS = (
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag", "pickup_datetime",
    "dropoff_datetime", "trip_time_in_secs", "trip_distance", "pickup_longitude", "pickup_latitude",
    "dropoff_longitude", "dropoff_latitude",
)
_TYPED_LINE_FIELDS = _LINE_FIELDS[5:]

# Dropped lines with their reasons: header and unparseable flags first, then
# every plain cleaning rule broken by the parsed values.
REJECTED_TRIP_LINES_SQL = PARSED_TRIP_LINES_SQL + f"""
, flags AS (
  SELECT l.source_file, l.line_no,
    {" AND ".join(f"coalesce(l.{c} = '{c}', false)" for c in _LINE_FIELDS)} AS is_header,
    {" OR ".join(f"(l.{c} IS NOT NULL AND l.{c} <> '' AND g.{c} IS NULL)" for c in _TYPED_LINE_FIELDS)}
      AS unparseable,
    list_filter([
      CASE WHEN coalesce(g.medallion IS NOT NULL AND g.medallion <> '', false) THEN NULL ELSE 'medallion' END,
      CASE WHEN coalesce(g.hack_license IS NOT NULL AND g.hack_license <> '', false) THEN NULL ELSE 'hack_license' END,
      CASE WHEN coalesce(g.pickup_datetime <> g.dropoff_datetime, false) THEN NULL ELSE 'same_time' END,
      CASE WHEN coalesce(g.trip_time_in_secs > 0, false) THEN NULL ELSE 'duration' END,
      CASE WHEN coalesce(g.pickup_longitude <> g.dropoff_longitude, false) THEN NULL ELSE 'same_longitude' END,
      CASE WHEN coalesce(g.pickup_latitude <> g.dropoff_latitude, false) THEN NULL ELSE 'same_latitude' END,
      CASE WHEN coalesce(g.pickup_longitude BETWEEN -74.916578 AND -73.120778
                         AND g.dropoff_longitude BETWEEN -74.916578 AND -73.120778
                         AND g.pickup_latitude BETWEEN 40.129715978 AND 41.477182778
                         AND g.dropoff_latitude BETWEEN 40.129715978 AND 41.477182778, false)
           THEN NULL ELSE 'outside_grid' END
    ], lambda x: x IS NOT NULL) AS broken
  FROM plain_trip_lines l JOIN gridded g USING (source_file, line_no)
)
SELECT source_file, line_no,
       list_concat(list_filter([CASE WHEN is_header THEN 'header' END, CASE WHEN unparseable THEN 'unparseable' END],
                               lambda x: x IS NOT NULL), broken) AS failed_rules
FROM flags
WHERE len(broken) > 0
"""


# Seconds of disagreement between the meter's duration and the trip's own
# times above which a prepared trip is reported.
DURATION_TOLERANCE_SECS = 60


def meter_duration_mismatch(prepared: DataFrame, tolerance_secs: int = DURATION_TOLERANCE_SECS) -> DataFrame:
    """Prepared trips whose meter duration disagrees with drop-off minus pickup.

    Cleaning keeps drop-offs before pickups and meters that ran for days, so
    this lists them for inspection: clock_secs is drop-off minus pickup in
    whole seconds and gap_secs its difference from trip_time_in_secs. A
    narrow filter, no shuffle. Seconds are truncated toward zero.
    """
    clock = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / F.lit(1_000_000)
    return (
        prepared.select(
            "medallion", "pickup_datetime", "dropoff_datetime", "trip_time_in_secs",
            clock.cast("bigint").alias("clock_secs"),
        )
        .withColumn("gap_secs", F.col("clock_secs") - F.col("trip_time_in_secs"))
        .where(F.abs(F.col("gap_secs")) > F.lit(tolerance_secs))
    )


METER_DURATION_MISMATCH_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, clocked AS (
  SELECT medallion, pickup_datetime, dropoff_datetime, trip_time_in_secs,
         CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000.0) AS BIGINT) AS clock_secs
  FROM prepared
)
SELECT *, clock_secs - trip_time_in_secs AS gap_secs FROM clocked WHERE abs(clock_secs - trip_time_in_secs) > 60
"""
)
