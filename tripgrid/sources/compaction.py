"""Merge the many small files of a live trips table into few large ones.

New files are written aside, checked against the old ones and moved into the
table under names that readers leave out. One rename then adds an entry to the
table's journal, which names the files that came and those that went: from that
moment on, ``read_live`` reads the new files instead of the old. A stop before
it changes nothing, a stop after it leaves old files behind that no longer
count. The next run puts both kinds of leftovers away. Files that no longer
belong to the table are moved to its ``_replaced`` folder and never deleted.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripgrid.sources.schemas import PREPARED_FARE_SCHEMA
from tripgrid.sources.writers import list_folders, publish, use_micros_timestamps

TARGET_BYTES = 128 << 20
MERGED = "merged-"
JOURNAL = "_compaction/journal"


def _relative(file: str) -> str:
    """A data file's place in the table: its date folder and name."""
    return "/".join(file.rsplit("/", 2)[1:])


def _journal(spark: SparkSession, path: str) -> tuple[set[str], set[str]]:
    """Files that compactions added, and files that they replaced."""
    if not list_folders(spark, f"{path}/{JOURNAL}"):
        return set(), set()
    rows = spark.read.schema("file string, added boolean").parquet(f"{path}/{JOURNAL}").collect()
    return {r.file for r in rows if r.added}, {r.file for r in rows if not r.added}


def _files(spark: SparkSession, path: str, schema: StructType) -> tuple[list[str], list[str]]:
    """Files that make up the table, and leftovers of stopped runs, by their place in the table.

    A stream's own log says which of its files are complete; a table without one is listed.
    """
    added, replaced = _journal(spark, path)
    logged = {_relative(f) for f in spark.read.schema(schema).parquet(path).inputFiles()}
    there = {_relative(f) for f in spark.read.schema(schema).parquet(f"{path}/pickup_date=*").inputFiles()} if list_folders(spark, path) else set()
    live = {f for f in logged if f"/{MERGED}" not in f} | added
    lost = {f for f in there if f"/{MERGED}" in f and f not in added}
    return sorted(live - replaced), sorted(lost | (there & replaced))


def _read(spark: SparkSession, path: str, schema: StructType, files: list[str]) -> DataFrame:
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*[f"{path}/{f}" for f in files]) if files else spark.createDataFrame([], schema)


def read_live(spark: SparkSession, path: str, schema: StructType = PREPARED_FARE_SCHEMA) -> DataFrame:
    """The rows of a table stored by ``pickup_date``, whether or not it was compacted.

    Each row is read once, also after a compaction that stopped part way.
    """
    return _read(spark, path, schema, _files(spark, path, schema)[0])


def _file_sizes(trips: DataFrame) -> DataFrame:
    """One row for each data file of a date, if it has rows: ``pickup_date``, ``file``, ``size``, ``rows``."""
    dated = trips.where("pickup_date IS NOT NULL")
    return dated.groupBy("pickup_date", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _digest(trips: DataFrame) -> dict:
    """Rows of each date and a sum of their hashes, which does not depend on their order."""
    total = F.sum(F.xxhash64(*[c for c in trips.columns if c != "pickup_date"]).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in trips.groupBy("pickup_date").agg(F.count(F.lit(1)), total).collect()}


def _merge(trips: DataFrame, slots: dict[date, int], out: str) -> None:
    """Write the rows of small files to as many files a date as ``slots`` says."""
    # One row a date, with the number of its first file.
    places = zip(slots, slots.values(), accumulate(slots.values(), initial=0))
    dates = trips.sparkSession.createDataFrame([*places], "pickup_date date, slots int, first int")
    # A row keeps its place in its file, so tasks that run again deal it the same way.
    rows = trips.select("*", F.col("_metadata.file_name").alias("small_file"), F.col("_metadata.row_index").alias("row_index"))
    slot = F.col("first") + F.pmod(F.xxhash64("small_file", "row_index"), "slots").cast("int")
    dealt = rows.join(F.broadcast(dates), "pickup_date").repartitionById(sum(slots.values()), slot)
    dealt.select(*trips.columns).sortWithinPartitions("pickup_date", "pickup_datetime").write.partitionBy("pickup_date").parquet(out)


def _put_away(spark: SparkSession, path: str, files: list[str]) -> None:
    for file in files:
        publish(spark, f"{path}/{file}", f"{path}/_replaced/{file}")


def _commit(spark: SparkSession, path: str, run: str, added: list[str], replaced: list[str]) -> None:
    """Name the files that come and go; the last step, a rename, makes it count."""
    rows = [(f, True) for f in added] + [(f, False) for f in replaced]
    entry = f"{path}/_compaction/new/run={run}"
    spark.createDataFrame(rows, "file string, added boolean").coalesce(1).write.parquet(entry)
    publish(spark, entry, f"{path}/{JOURNAL}/run={run}")


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES, schema: StructType = PREPARED_FARE_SCHEMA) -> DataFrame:
    """Merge the files of each date that are smaller than ``target_bytes``.

    Returns a row for each date: ``pickup_date``, ``rows``, ``files_before`` and
    ``files_after``. Dates without new small files stay as they are, so a second
    run rewrites nothing. Streams may go on writing meanwhile; only one
    compaction of a table may run at a time. Read the table with ``read_live``.
    """
    use_micros_timestamps(spark)
    live, leftovers = _files(spark, path, schema)
    _put_away(spark, path, leftovers)
    files = defaultdict(list)
    if live:
        # One row for each file, as many as the driver lists anyway.
        for file in _file_sizes(_read(spark, path, schema, live)).collect():
            files[file.pickup_date].append(file)
    old, slots, files_after = [], {}, {day: len(of_day) for day, of_day in files.items()}
    for day, of_day in sorted(files.items()):
        small = [f for f in of_day if f.size < target_bytes]
        needed = -(-sum(f.size for f in small) // target_bytes)
        if len(small) > needed and not all(f.file.startswith(MERGED) for f in small):
            slots[day] = needed
            old += [f"pickup_date={day}/{f.file}" for f in small]
            files_after[day] -= len(small)
    if old:
        run = uuid.uuid4().hex
        staged = f"{path}/_compaction/staged/{run}"
        source = _read(spark, path, schema, old)
        _merge(source, slots, staged)
        merged = spark.read.schema(schema).parquet(staged)
        if _digest(source) != _digest(merged):
            raise RuntimeError(f"merged files of {path} do not hold the rows of the old ones; nothing was replaced")
        new = []
        for file in map(_relative, merged.inputFiles()):
            folder, name = file.split("/")
            new.append(f"{folder}/{MERGED}{run}-{name}")
            publish(spark, f"{staged}/{file}", f"{path}/{new[-1]}")
            files_after[date.fromisoformat(folder.partition("=")[2])] += 1
        _commit(spark, path, run, new, old)
        _put_away(spark, path, old)
    # The check above has found every row of the old files in the new ones.
    report = [(day, sum(f.rows for f in of_day), len(of_day), files_after[day]) for day, of_day in sorted(files.items())]
    return spark.createDataFrame(report, "pickup_date date, rows bigint, files_before bigint, files_after bigint")
