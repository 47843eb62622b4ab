"""Per-taxi state: last drop-off, last pickup, free or occupied, and timelines.

The latest row per taxi is taken with a ``max`` over one number that holds the
time and the cell, not with a sort: such a ``max`` runs as a hash aggregate with
a map-side phase, so a taxi holding a large share of all rows collapses to one
row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import micros, to_micros
from tripgrid.operators.anchors import floor_div
from tripgrid.operators.joins import broadcast_if_small

# Offsets tables up to this many rows are broadcast in the timeline numbering.
MAX_OFFSET_ROWS = 2_000_000


# Microseconds from year 0 to 1970, so that packed times are never negative.
_YEAR_ZERO = 62_167_219_200_000_000
# Cell numbers lie well within this distance of 0 (a grid has a few hundred a side).
_CELL_LIMIT = 500_000_000


def packed_drop() -> Column:
    """A drop-off's time and cell as one number: the largest is the latest, then the smallest x and y."""
    when = (F.unix_micros("dropoff_datetime") + F.lit(_YEAR_ZERO)).cast("decimal(18,0)")
    cell = (F.lit(_CELL_LIMIT) - F.col("dropoff_x")) * (2 * _CELL_LIMIT) + F.lit(_CELL_LIMIT) - F.col("dropoff_y")
    return (when * F.lit(10**18).cast("decimal(19,0)") + cell.cast("decimal(18,0)")).cast("decimal(38,0)")


def unpack_drop(packed: str) -> list[Column]:
    """last_dropoff, dropoff_x and dropoff_y of a packed drop-off."""
    cell = F.expr(f"CAST({packed} % CAST(1000000000000000000 AS DECIMAL(19,0)) AS BIGINT)")
    when = F.expr(f"{packed} div CAST(1000000000000000000 AS DECIMAL(19,0))") - F.lit(_YEAR_ZERO)
    return [
        F.timestamp_micros(when).alias("last_dropoff"),
        (F.lit(_CELL_LIMIT) - F.expr(f"CAST({packed} % CAST(1000000000000000000 AS DECIMAL(19,0)) AS BIGINT) div {2 * _CELL_LIMIT}")).cast("bigint").alias("dropoff_x"),
        (F.lit(_CELL_LIMIT) - F.pmod(cell, F.lit(2 * _CELL_LIMIT))).cast("bigint").alias("dropoff_y"),
    ]


def latest_positions(rows: DataFrame, is_drop: Column, is_pick: Column, by: Sequence[str]) -> DataFrame:
    """Last drop-off (with its cell) and last pickup per group of ``by``.

    ``is_drop`` marks rows that may be the last drop-off, ``is_pick`` rows
    that may be the last pickup. The last drop-off is the latest
    ``dropoff_datetime``, ties broken by the smaller ``dropoff_x`` and then
    ``dropoff_y``. Only groups with a drop-off are returned. Columns: ``by``,
    last_dropoff, dropoff_x, dropoff_y, last_pickup.
    """
    agg = rows.where(is_drop | is_pick).groupBy(*by).agg(
        F.max(F.when(is_drop, packed_drop())).alias("_d"),
        F.max(F.when(is_pick, F.col("pickup_datetime"))).alias("last_pickup"),
    )
    return agg.where(F.col("_d").isNotNull()).select(
        *by,
        *unpack_drop("_d"),
        "last_pickup",
    )


def drop_and_pick_events(trips: DataFrame, drop_key: Column, pick_key: Column, name: str) -> DataFrame:
    """Every trip's drop-off and its pickup as candidate events, from one pass over the trips.

    Used when drops and picks belong to different anchors; the result carries the
    event's key as ``name``, and ``_is_drop`` and ``_is_pick`` flags for ``latest_positions``.
    """
    drop = F.struct(drop_key.alias(name), F.lit(True).alias("_is_drop"), F.lit(False).alias("_is_pick"))
    pick = F.struct(pick_key.alias(name), F.lit(False).alias("_is_drop"), F.lit(True).alias("_is_pick"))
    return trips.withColumn("_event", F.explode(F.array(drop, pick))).select("*", "_event.*").drop("_event")


def occupied(status: DataFrame) -> Column:
    """Last pickup strictly after the last drop-off; a missing pickup is free."""
    return F.coalesce(F.col("last_pickup") > F.col("last_dropoff"), F.lit(False))


def free_taxis(status: DataFrame) -> DataFrame:
    """Taxis whose last pickup is not after their last drop-off (null is free).

    A bare negation of ``pickup > dropoff`` would drop the null rows.
    """
    return status.where(~occupied(status))


def taxi_activity_flags(status: DataFrame, at: Column) -> DataFrame:
    """Add ``occupied`` and ``in_use`` (last pickup strictly before ``at``)."""
    return status.withColumns(
        {
            "occupied": occupied(status),
            "in_use": F.coalesce(F.col("last_pickup") < at, F.lit(False)),
        }
    )


def taxi_timeline(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every trip numbered per taxi from its latest pickup backwards (``seq`` from 1).

    Order: pickup descending, drop-off descending, then the four cells
    ascending; fully equal rows take consecutive numbers in any order.

    A window partitioned by taxi would put each taxi's whole history into one
    task. Instead rows are range-partitioned on the full sort key (plus a row
    id, so even identical rows spread), numbered by position inside each
    partition, and shifted by the number of the same taxi's rows in earlier
    partitions. The offsets table has at most one row per (taxi, partition)
    a taxi spans. Needs a reliable checkpoint folder on the session.
    """
    cols = ["medallion", "pickup_datetime", "dropoff_datetime", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
    order = [
        F.col("medallion").asc(),
        F.col("pickup_datetime").desc(),
        F.col("dropoff_datetime").desc(),
        F.col("pickup_x").asc(),
        F.col("pickup_y").asc(),
        F.col("dropoff_x").asc(),
        F.col("dropoff_y").asc(),
        F.col("_tb").asc(),
    ]
    rows = trips.select(*cols).withColumn("_tb", F.monotonically_increasing_id())
    n = partitions or int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Stored once (reliable checkpoint): both the offsets and the numbering
    # read the same positions, and the lineage back to the scan is cut.
    pos = (
        ranged.withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_pos", 33))
        .checkpoint()
    )
    spans = pos.groupBy("medallion", "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("medallion").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per (taxi, partition) a taxi spans: broadcast when counted small,
    # so the numbered rows are joined where they lie.
    numbered = pos.join(broadcast_if_small(offsets, MAX_OFFSET_ROWS), ["medallion", "_pid"])
    return numbered.select(
        "medallion",
        (F.col("_pos") - F.col("_first") + F.col("_off") + 1).cast("int").alias("seq"),
        *cols[1:],
    )


# A span of time is so many times as long as the longest free period: the longer it is,
# the fewer trips belong to two spans, and the more trips a late one makes work for.
_PERIODS_A_SPAN = 4


def _span(at: Column, limit: timedelta) -> Column:
    return floor_div(at, _PERIODS_A_SPAN * to_micros(limit))


def taxi_events(trips: DataFrame, limit: timedelta) -> DataFrame:
    """Trips dealt by taxi and span of time, a few times as long as ``limit``.

    Whatever ends a free period lies within ``limit`` after its drop-off. A trip
    therefore goes to the spans of its pickup and drop-off, and to the span before
    if one of them lies that near to its end. Columns: taxi, span and trip
    (picked_up, dropped_off, cell_x, cell_y), with times in microseconds.
    """
    pickup, dropoff = micros("pickup_datetime"), micros("dropoff_datetime")
    spans = [_span(at - F.lit(back), limit) for at in (pickup, dropoff) for back in (0, to_micros(limit))]
    trip = F.struct(
        pickup.alias("picked_up"), dropoff.alias("dropped_off"), F.col("dropoff_x").alias("cell_x"), F.col("dropoff_y").alias("cell_y")
    )
    # Under a name of its own, Spark still knows after a stream's state that rows lie dealt by taxi.
    return trips.select(F.col("medallion").alias("taxi"), trip.alias("trip"), F.explode(F.array_distinct(F.array(*spans))).alias("span"))


def free_periods_of_spans(spans: DataFrame, limit: timedelta) -> DataFrame:
    """When and where taxis stand free, from all ``trips`` of a ``taxi`` in a ``span``.

    One row per taxi and time of a drop-off, at the smallest cell if several tie.
    A period ends with the taxi's next pickup or drop-off after it, or after
    ``limit``; of ends at the same time, ``ended_by`` names the first in this order.
    Columns: medallion, free_from, cell_x, cell_y, free_until, ended_by.
    """
    trips = spans.select("taxi", "span", F.explode("trips").alias("trip")).select("taxi", "span", "trip.*")

    def event(at: str, picked: bool) -> Column:
        # A drop-off outside the span only ends periods, as a pickup does.
        home = F.lit(not picked) & (_span(F.col(at), limit) == F.col("span"))
        return F.struct(F.col(at).alias("at"), F.lit(picked).alias("picked"), *[F.when(home, F.col(c)).alias(c) for c in ("cell_x", "cell_y")])

    events = trips.select("taxi", "span", F.explode(F.array(event("picked_up", True), event("dropped_off", False))).alias("e")).select("taxi", "span", "e.*")
    # Of the events at one time, the first tells whether it has a pickup, the last the smallest cell of a drop-off.
    order = Window.partitionBy("taxi", "span").orderBy("at", F.desc("picked"), F.desc_nulls_first("cell_x"), F.desc_nulls_first("cell_y"))
    followed = events.withColumns({"next": F.lead("at").over(order), "next_picked": F.lead("picked").over(order)})
    ended = followed.where("cell_x IS NOT NULL AND (next IS NULL OR next > at)")
    timeout = F.col("at") + F.lit(to_micros(limit))
    ended_by = F.when(F.coalesce(F.col("next") > timeout, F.lit(True)), "timeout").when(F.col("next_picked"), "pickup").otherwise("dropoff")
    return ended.select(
        F.col("taxi").alias("medallion"),
        F.timestamp_micros("at").alias("free_from"),
        "cell_x",
        "cell_y",
        F.timestamp_micros(F.least("next", timeout)).alias("free_until"),
        ended_by.alias("ended_by"),
    )
