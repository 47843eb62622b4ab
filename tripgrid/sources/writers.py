"""Sinks: prepared-trip tables, quarantine tables, CSV exports, text reports,
and atomic publication of finished folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tripgrid.sources.readers import TIMESTAMP_FORMAT


def use_micros_timestamps(spark: SparkSession) -> None:
    """Write timestamps as microsecond Parquet timestamps."""
    # INT96 timestamps carry no min/max statistics, so time filters could not
    # skip row groups; microsecond timestamps do.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_prepared(trips: DataFrame, path: str, mode: str = "error", partitions: int | None = None) -> None:
    """Store prepared trips as Snappy Parquet partitioned by ``pickup_date``.

    Rows are range-partitioned on (pickup_date, pickup_datetime) so every task
    writes a contiguous slice of time: files are sorted by time (tight row
    group statistics for window filters) and a busy date is spread over many
    tasks instead of one. ``mode='error'`` refuses an existing ``path``.
    """
    spark = trips.sparkSession
    use_micros_timestamps(spark)
    keys = ("pickup_date", "pickup_datetime")
    # Without an explicit count, adaptive execution sizes the write tasks to
    # the data (up to spark.sql.shuffle.partitions ranges).
    ranged = trips.repartitionByRange(partitions, *keys) if partitions else trips.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    ordered.write.mode(mode).option("compression", "snappy").partitionBy("pickup_date").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Store any result as Snappy Parquet (used for quarantine tables)."""
    use_micros_timestamps(df.sparkSession)
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def _as_text(df: DataFrame) -> DataFrame:
    """Decimals as plain text with full scale (never exponent notation)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DecimalType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Headerless CSV copy: times as ``yyyy-MM-dd HH:mm:ss``, nulls as empty fields.

    Blanks around text are kept (the writer trims them by default), so text
    such as a medallion with a trailing blank survives the round trip.
    """
    (
        _as_text(df)
        .write.mode(mode)
        .option("header", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headerless CSV export back with the given schema."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def append_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Append one text line per row to a text output folder."""
    lines.select(column).write.mode("append").text(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isFile()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Atomically move a finished folder into place by a rename.

    Readers of the parent folder see either nothing or the whole folder.
    Returns False when ``final`` already exists (someone published first).
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))



def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders the calling run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
