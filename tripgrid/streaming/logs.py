"""Per-micro-batch output logs that survive retries and restarts.

``foreachBatch`` may run a batch again after a failure. Each batch therefore
writes its rows to a staging folder and publishes it by one rename as
``<root>/batch_id=<n>``; a batch whose folder already exists was published
by an earlier attempt and is skipped. Readers of ``<root>`` see whole batches
only (folders starting with ``_`` are ignored by Spark's file readers).

Logs of mergeable partials are compacted now and then: the batches up to
``n`` are folded into one snapshot ``<root>/_compacted/upto=<n>``, published
the same way. Readers take the newest snapshot plus the batches after it,
which Spark prunes by the ``batch_id`` folder names, so the work per read
stays bounded by the live data rather than by the history of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from collections.abc import Callable

from tripgrid.sources.writers import list_folders, path_exists, publish, remove_folder, use_micros_timestamps


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Publish one micro-batch's rows as ``<root>/batch_id=<batch_id>``, once."""
    _publish_once(df, root, f"{root.rstrip('/')}/batch_id={batch_id}", str(batch_id))


def _publish_once(df: DataFrame, root: str, final: str, tag: str) -> None:
    spark = df.sparkSession
    if path_exists(spark, final):
        return
    staging = f"{root.rstrip('/')}/_staging/{tag}-{uuid.uuid4().hex}"
    use_micros_timestamps(spark)
    df.write.mode("error").parquet(staging)
    if not publish(spark, staging, final):
        remove_folder(spark, staging)


def read_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All published batches of a log (with ``batch_id``), or an empty frame."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", IntegerType())])
    return spark.read.schema(with_batch).parquet(root)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the latest batch that wrote it (an upserted table).

    A grouped ``max_by`` with a partial phase per task: no key's history is
    gathered in one place.
    """
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_batch_rows(log: DataFrame, key: str) -> DataFrame:
    """All rows of the latest batch per ``key`` (for rankings emitted per anchor)."""
    age = F.rank().over(Window.partitionBy(key).orderBy(F.desc("batch_id")))
    return log.where(F.col(key).isNotNull()).withColumn("_age", age).where("_age = 1").drop("_age", "batch_id")



def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}/_compacted"


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Highest batch id folded into a published snapshot, if any."""
    ids = [int(n.split("=", 1)[1]) for n in list_folders(spark, _snapshots(root)) if n.startswith("upto=")]
    return max(ids) if ids else None


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest snapshot (as batch ``upto``) plus every batch published after it."""
    upto = latest_snapshot(spark, root)
    log = read_log(spark, root, schema)
    if upto is None:
        return log
    snap = spark.read.schema(schema).parquet(f"{_snapshots(root)}/upto={upto}")
    return snap.withColumn("batch_id", F.lit(upto)).unionByName(log.where(F.col("batch_id") > F.lit(upto)))


def compact(
    spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], upto: int
) -> None:
    """Fold everything up to batch ``upto`` into one snapshot, published once.

    ``merge`` turns rows with ``batch_id`` into merged rows of ``schema``
    (sums of counts, maxima of states, the newest ranking per anchor).
    """
    merged = merge(read_current(spark, root, schema).where(F.col("batch_id") <= F.lit(upto)))
    _publish_once(merged.select(*schema.fieldNames()), root, f"{_snapshots(root)}/upto={upto}", f"upto-{upto}")
