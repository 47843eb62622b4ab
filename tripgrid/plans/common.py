"""Shared pieces of the jobs: defaults, session settings, inputs and work folders."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tripgrid.functions.clock import instant
from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.operators.prepare import prepare_plain_trips, prepare_trips
from tripgrid.sources.lines import parse_trip_lines
from tripgrid.sources.readers import read_fare_trips, read_table, read_trip_lines, table_path

# Default anchors of the original analyses.
DEFAULT_AT = "2013-01-01 09:45:00"
DEFAULT_MONTH_AT = "2013-01-01 11:00:00"
DEFAULT_SEASONAL_AT = "2013-01-22 09:45:00"
DEFAULT_WEEKDAY = 1
DEFAULT_FIRST_ANCHOR = "2013-01-01 00:30:00"
DEFAULT_LAST_ANCHOR = "2013-04-01 00:00:00"
HALF_HOUR = timedelta(minutes=30)
QUARTER_HOUR = timedelta(minutes=15)
TOP_K = 10


def as_instant(at: str | datetime | Column) -> Column:
    """Anchor as a timestamp Column (text and datetimes are wall-clock)."""
    return at if isinstance(at, Column) else instant(at)


def use_wall_clock(spark: SparkSession) -> None:
    """Pin the session to UTC so stored wall-clock times read unshifted.

    Trip times carry no zone; dates, weekdays and printed times are only
    right when the session reads timestamps in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def fare_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fare trips of a tables folder, with the fixed 17-column schema."""
    use_wall_clock(spark)
    return read_fare_trips(spark, table_path(tables_dir, "fare_trips"))


def prepared_fare_trips(spark: SparkSession, tables_dir: str, grid: Grid = NYC_GRID) -> DataFrame:
    """Prepared fare trips derived on the fly from the raw table."""
    return prepare_trips(fare_trips(spark, tables_dir), grid)


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw 13-field trip lines of a tables folder."""
    use_wall_clock(spark)
    return read_trip_lines(spark, table_path(tables_dir, "plain_trip_lines"))


def prepared_plain_trips(spark: SparkSession, tables_dir: str, grid: Grid = NYC_GRID) -> DataFrame:
    """Prepared plain trips derived on the fly from the raw lines."""
    return prepare_plain_trips(parse_trip_lines(trip_lines(spark, tables_dir)), grid)


def request_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A request table (route_requests or seasonal_requests)."""
    use_wall_clock(spark)
    return read_table(spark, tables_dir, name)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/tripgrid/{purpose}-{uuid.uuid4().hex}"


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that several branches share one computation."""
    spark = df.sparkSession
    path = new_output_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the shared folder when none is set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/tripgrid-checkpoints")
