"""Place rows on shards through a lookup table that changes little when shards come or go."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot of a table of prime size, the number of the shard that claimed it.

    Every shard prefers the slots in an order of its own. They take turns, each
    claiming the first free slot of its order, until the table is full; so
    their shares differ by one slot at most, and a shard that leaves gives up
    little more than its own slots.
    """
    if not shards or len(set(shards)) < len(shards) or slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("needs different shard names and a prime number of slots, at least one for each")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while owner[at[k]] >= 0:
            at[k] = (at[k] + skip[k]) % slots
        owner[at[k]] = k
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard`` (a name)."""
    owner = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    rows = spark.range(1).select(F.posexplode(owner).alias("slot", "k"))
    return rows.select("slot", F.element_at(names, F.col("k").cast("int") + 1).alias("shard"))


def shard_names(count: int) -> list[str]:
    return [f"shard-{k:05d}" for k in range(count)]


def place_on_shards(df: DataFrame, key: str = "doc_id", shards: int | list[str] = 64, slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` to every row, by a hash of ``key``; a column of that name is replaced.

    Rows with equal keys share a shard; null keys do too. No row is moved: the
    slot table has ``slots`` rows whatever the input, and goes to every executor.
    """
    names = shard_names(shards) if isinstance(shards, int) else shards
    table = slot_table(df.sparkSession, names, slots).toDF("placed slot", "placed shard")
    slot = F.pmod(F.xxhash64(df[key]), F.lit(slots)).cast("int")
    found = df.join(F.broadcast(table), slot == F.col("placed slot"), "left")
    return found.select(*[df[c] for c in df.columns if c.lower() != "shard"], F.col("placed shard").alias("shard"))
