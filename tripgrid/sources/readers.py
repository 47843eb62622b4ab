"""Typed scans of raw and prepared trips."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.sources.schemas import (
    FARE_TRIP_SCHEMA,
    PLAIN_TRIP_SCHEMA,
    PREPARED_FARE_SCHEMA,
    TRIP_LINE_SCHEMA,
    canonical_columns,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder, schema from its footers."""
    return spark.read.parquet(table_path(tables_dir, name))


def _csv(spark: SparkSession, schema, header: bool):
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
    )


def read_fare_trips(
    spark: SparkSession, paths: str | list[str], format: str = "parquet", header: bool = False
) -> DataFrame:
    """Typed scan of raw trips with fares (17 columns).

    ``format='csv'`` reads headerless positional CSV with the fixed schema; in
    the permissive mode a field that does not parse becomes null. Parquet
    input is read with the same fixed schema, so a file with extra or
    reordered columns still yields the 17 canonical ones.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if format == "csv":
        return _csv(spark, FARE_TRIP_SCHEMA, header).csv(paths)
    return spark.read.schema(FARE_TRIP_SCHEMA).parquet(*paths)


def read_plain_trips(spark: SparkSession, paths: str | list[str], header: bool = False) -> DataFrame:
    """Typed scan of 13-column trip CSV files, all files in one scan.

    Without ``header`` a header line loads as an all-null row of typed fields,
    exactly like any other line that does not parse.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return _csv(spark, PLAIN_TRIP_SCHEMA, header).csv(paths)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a table of raw trip lines: file name, line number and 13 text fields."""
    return spark.read.schema(TRIP_LINE_SCHEMA).parquet(path)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Scan one prepared-trips dataset, accepting legacy column names.

    A dataset that no trip survived has no files to take columns from; it
    reads as an empty table of prepared fare trips.
    """
    try:
        return canonical_columns(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], PREPARED_FARE_SCHEMA)


def read_prepared_many(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """Scan several prepared datasets as one table, keeping duplicate rows.

    ``datasets`` gives the folder of each by name; column ``dataset`` holds the name.

    Datasets are unioned by name, so separately written roots with different
    partition layouts or column orders still combine.
    """
    frames = [read_prepared(spark, path).withColumn("dataset", F.lit(name)) for name, path in datasets.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def query_trips_sql(trips: DataFrame, sql: str, name: str = "trips") -> DataFrame:
    """Run Spark SQL over trips registered as temporary view ``name``."""
    trips.createOrReplaceTempView(name)
    return trips.sparkSession.sql(sql)
