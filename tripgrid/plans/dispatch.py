"""Which free taxis stand nearest to a caller."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tripgrid.functions.clock import micros, to_micros
from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.plans.common import HALF_HOUR
from tripgrid.plans.ingest import PREPARED_FARE_TRIPS_SQL

CELL_METRES = 500.0
CALL = ("pickup_datetime", "pickup_longitude", "pickup_latitude")
# Coordinates have this many decimals; as whole numbers, their differences are exact.
DECIMALS = 14
# Pairs of a call and a taxi compared at once in a task.
PAIRS = 1_000_000


def free_periods(trips: DataFrame, limit: timedelta = HALF_HOUR) -> DataFrame:
    """When and where each taxi stands free after a drop-off.

    A period lasts until the taxi's next pickup or drop-off, ``limit`` at most.
    Drop-offs of one taxi at one time are one period, at the smallest cell and
    point. Columns: medallion, free_since, free_until (not included), longitude, latitude.

    Events are dealt by taxi and span of time, so no task holds a taxi's history.
    """
    length = to_micros(limit)
    span = lambda at: F.floor(at / F.lit(12 * length))
    place = F.struct("dropoff_x", "dropoff_y", "dropoff_longitude", "dropoff_latitude")
    pickup = F.struct(micros("pickup_datetime").alias("at"), F.when(F.lit(False), place).alias("place"))
    dropoff = F.struct(micros("dropoff_datetime").alias("at"), place.alias("place"))
    events = trips.select("medallion", F.explode(F.array(pickup, dropoff)).alias("e")).select("medallion", "e.*")
    # What ends a period may lie at the start of the next span, so such events go to both.
    spans = F.explode(F.array_distinct(F.array(span(F.col("at")), span(F.col("at") - length))))
    dealt = events.select("*", spans.alias("span")).withColumn("place", F.when(F.col("span") == span(F.col("at")), F.col("place")))
    seen = dealt.repartition("medallion", "span").groupBy("medallion", "span", "at").agg(F.min("place").alias("place"))
    later = F.lead("at").over(Window.partitionBy("medallion", "span").orderBy("at"))
    until = F.least(later, F.col("at") + length)
    return seen.withColumn("until", until).where("place IS NOT NULL").select(
        "medallion",
        F.timestamp_micros("at").alias("free_since"),
        F.timestamp_micros("until").alias("free_until"),
        F.col("place.dropoff_longitude").alias("longitude"),
        F.col("place.dropoff_latitude").alias("latitude"),
    )


def _pairs(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and all numbers of their ranges ``first`` to ``last`` (not included), in parts of whole rows.

    Both arrays have one row per call and one column per range.
    """
    sizes = last - first
    ends = np.cumsum(sizes.sum(axis=1))
    begin = 0
    while begin < len(ends):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        size = sizes[begin:end].ravel()
        rows = np.repeat(np.arange(begin, end), sizes[begin:end].sum(axis=1))
        starts = np.cumsum(size) - size
        yield rows, np.arange(size.sum()) + np.repeat(first[begin:end].ravel() - starts, size)
        begin = end


def _nearest(calls: pa.Table, taxis: pa.Table, k: int, lon_step: float, lat_step: float) -> tuple[np.ndarray, ...]:
    """Numbers of calls and of their ``k`` nearest free taxis, with rank and metres.

    A call looks at its own tile and the eight around it. If its last rank lies
    nearer than any taxi outside them can be, it is answered; the others look
    again in tiles twice as wide. The more taxis there are, the smaller the first tiles.
    """
    at, lon, lat = (calls[c].to_numpy() for c in ("at", "lon", "lat"))
    order = pc.sort_indices(taxis["medallion"]).to_numpy()
    since, until, taxi_lon, taxi_lat = (taxis[c].to_numpy()[order] for c in ("since", "until", "lon", "lat"))
    scale = 10.0**DECIMALS
    east, south = min(lon.min(), taxi_lon.min()), min(lat.min(), taxi_lat.min())
    place = lambda x, y: ((x - east) / scale / lon_step, (y - south) / scale / lat_step)
    (x, y), (taxi_x, taxi_y) = place(lon, lat), place(taxi_lon, taxi_lat)
    extent = max(x.max(), y.max(), taxi_x.max(), taxi_y.max())
    width = 64 / np.sqrt(len(order))
    left, found = np.arange(len(at)), []
    while len(left):
        # Tiles are numbered along columns, with an empty one between columns.
        column = int(extent / width) + 3
        tile = lambda x, y: (x // width).astype("int64") * column + (y // width).astype("int64")
        tiles = tile(taxi_x, taxi_y)
        by_tile = np.argsort(tiles, kind="stable")
        tiles = tiles[by_tile]
        own = tile(x[left], y[left])[:, None] + np.array([-column, 0, column])
        answered = np.zeros(len(left), bool)
        for row, taxi in _pairs(np.searchsorted(tiles, own - 1), np.searchsorted(tiles, own + 1, "right")):
            call, taxi = left[row], by_tile[taxi]
            free = (since[taxi] <= at[call]) & (at[call] < until[taxi])
            row, call, taxi = row[free], call[free], taxi[free]
            across, along = (lon[call] - taxi_lon[taxi]) / scale / lon_step, (lat[call] - taxi_lat[taxi]) / scale / lat_step
            metres = np.sqrt(across * across + along * along) * CELL_METRES
            best = np.lexsort((taxi, metres, row))
            row = row[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            answered[row[(rank == k - 1) & (metres[best] < width * CELL_METRES)]] = True
            if width > extent:
                answered[row] = True
            kept = (rank < k) & answered[row]
            best = best[kept]
            found.append((call[best], order[taxi[best]], rank[kept].astype("int32"), metres[best]))
        if width > extent:
            break
        left, width = left[~answered], width * 2
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest_free_taxis(trips: DataFrame, k: int = 3, limit: timedelta = HALF_HOUR, grid: Grid = NYC_GRID) -> DataFrame:
    """The ``k`` nearest free taxis for every distinct time and place of a pickup.

    Columns: pickup_datetime, pickup_longitude, pickup_latitude, rank (from 0,
    ties by medallion), medallion, free_since and metres. Calls with fewer free
    taxis have fewer rows.

    Calls and free periods meet by slot of time, as long as ``limit``. Each slot is
    searched where it lies, so only the answers leave it, never all pairs.
    """
    lon_step, lat_step = float(grid.lon_step), float(grid.lat_step)
    slot = lambda at: F.floor(at / F.lit(to_micros(limit)))

    def whole(degrees: str) -> Column:
        return (F.col(degrees) * F.lit(Decimal(10**DECIMALS))).cast("bigint")

    calls = trips.select(*CALL, slot(micros("pickup_datetime")).alias("slot")).repartition("slot").distinct()
    calls = calls.select("*", micros("pickup_datetime").alias("at"), whole("pickup_longitude").alias("lon"), whole("pickup_latitude").alias("lat"))
    since, until = micros("free_since"), micros("free_until")
    taxis = free_periods(trips, limit).select(
        "medallion", "free_since", since.alias("since"), until.alias("until"), whole("longitude").alias("lon"), whole("latitude").alias("lat"),
        F.explode(F.sequence(slot(since), slot(until - 1))).alias("slot"),
    )
    types = {field.name: field for side in (calls, taxis) for field in side.schema}
    found = [*[types[c] for c in CALL], StructField("rank", IntegerType()), types["medallion"], types["free_since"], StructField("metres", DoubleType())]
    names = [field.name for field in found]

    def answer(calls: pa.Table, taxis: pa.Table) -> pa.Table:
        none = np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "int32"), np.zeros(0)
        call, taxi, rank, metres = _nearest(calls, taxis, k, lon_step, lat_step) if len(calls) and len(taxis) else none
        asked, near = calls.select(list(CALL)).take(call), taxis.select(["medallion", "free_since"]).take(taxi)
        return pa.table([*asked.columns, pa.array(rank), *near.columns, pa.array(metres)], names=names)

    return calls.groupBy("slot").cogroup(taxis.groupBy("slot")).applyInArrow(answer, StructType(found))


# Every call against the state of all taxis at its time.
NEAREST_FREE_TAXIS_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, calls AS (SELECT DISTINCT pickup_datetime AS t, pickup_longitude AS lon, pickup_latitude AS lat FROM prepared)
, times AS (SELECT DISTINCT t FROM calls)
, drops AS (
  SELECT t, medallion, dropoff_datetime, dropoff_longitude, dropoff_latitude,
         row_number() OVER (PARTITION BY t, medallion ORDER BY dropoff_datetime DESC, dropoff_x, dropoff_y,
                            dropoff_longitude, dropoff_latitude) AS rn
  FROM times JOIN prepared ON dropoff_datetime > t - INTERVAL 30 MINUTE AND dropoff_datetime <= t
)
, picks AS (
  SELECT t, medallion, max(pickup_datetime) AS last_pickup
  FROM times JOIN prepared ON pickup_datetime > t - INTERVAL 30 MINUTE AND pickup_datetime <= t
  GROUP BY ALL
)
, free AS (
  SELECT d.* FROM drops d LEFT JOIN picks p USING (t, medallion)
  WHERE rn = 1 AND (last_pickup IS NULL OR last_pickup <= dropoff_datetime)
)
, far AS (
  SELECT c.t, c.lon, c.lat, f.medallion, f.dropoff_datetime AS free_since,
         500 * sqrt((CAST(c.lon - f.dropoff_longitude AS DOUBLE) / 0.005986e0) ** 2
                    + (CAST(c.lat - f.dropoff_latitude AS DOUBLE) / 0.004491556e0) ** 2) AS metres
  FROM calls c JOIN free f USING (t)
)
, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY t, lon, lat ORDER BY metres, medallion) - 1 AS INTEGER) AS rank FROM far
)
SELECT t AS pickup_datetime, lon AS pickup_longitude, lat AS pickup_latitude, rank, medallion, free_since, metres
FROM ranked WHERE rank < 3
"""
)

# Each drop-off with the taxi's earliest later event; the event's kind is the last digit.
LIVE_FREE_TAXIS_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, drops AS (
  SELECT medallion, dropoff_datetime AS free_from, min({'x': dropoff_x, 'y': dropoff_y}) AS cell FROM prepared GROUP BY ALL
)
, events AS (
  SELECT medallion, pickup_datetime AS at, 0 AS kind FROM prepared
  UNION SELECT medallion, dropoff_datetime, 1 FROM prepared
)
, ends AS (
  SELECT d.medallion, free_from, cell, min(epoch_us(e.at) * 10 + e.kind) AS next
  FROM drops d LEFT JOIN events e
    ON e.medallion = d.medallion AND e.at > free_from AND e.at <= free_from + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT medallion, free_from, cell.x AS cell_x, cell.y AS cell_y,
       coalesce(make_timestamp(next // 10), free_from + INTERVAL 30 MINUTE) AS free_until,
       CASE next % 10 WHEN 0 THEN 'pickup' WHEN 1 THEN 'dropoff' ELSE 'timeout' END AS ended_by
FROM ends
"""
)
