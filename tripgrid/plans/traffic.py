"""Where and at which hours traffic is slow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND, micros
from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.plans.ingest import PREPARED_FARE_TRIPS_SQL

CELL_KM = 0.5
# Speeds are first counted in bands, this many for each doubling of the speed.
BANDS = 64
PLACE = ("cell_x", "cell_y", "hour")


def crossed_cells(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Every cell on the straight line between the ends of each trip, with the trip's speed.

    Columns: cell_x, cell_y, hour (of the pickup) and kmh. Trips that do not end
    after they start have no speed and are left out.
    """
    secs = (micros("dropoff_datetime") - micros("pickup_datetime")) / F.lit(MICROS_PER_SECOND)
    east = (F.col("dropoff_longitude") - F.col("pickup_longitude")).cast("double") / F.lit(float(grid.lon_step))
    north = (F.col("dropoff_latitude") - F.col("pickup_latitude")).cast("double") / F.lit(float(grid.lat_step))
    a, b = F.col("dropoff_x") - F.col("pickup_x"), F.col("dropoff_y") - F.col("pickup_y")
    steps = F.greatest(F.abs(a), F.abs(b))
    rows = trips.where("dropoff_datetime > pickup_datetime").select(
        "pickup_x", "pickup_y", a.alias("a"), b.alias("b"), steps.alias("n"), F.hour("pickup_datetime").alias("hour"),
        (F.lit(CELL_KM) * F.sqrt(east * east + north * north) / (secs / 3600)).alias("kmh"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), steps)).alias("i"),
    )
    on_line = lambda start, along: (F.col(start) + F.floor(F.col("i") * F.col(along) / F.greatest("n", F.lit(1)) + 0.5)).cast("bigint")
    return rows.select(on_line("pickup_x", "a").alias("cell_x"), on_line("pickup_y", "b").alias("cell_y"), "hour", "kmh")


def traffic_speed_map(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Number and median speed of the trips that cross each cell, by hour of day.

    Columns: cell_x, cell_y, hour, trips and median_kmh, exact. Speeds are counted
    in narrow bands first; only the band that holds the middle is looked at closely,
    so that no task gathers all trips of a busy cell.
    """
    band = F.floor(F.log2(F.col("kmh") + 1) * BANDS).alias("band")
    speeds = crossed_cells(trips, grid).select("*", band)

    def counted(rows: DataFrame, value: str, before: Column) -> DataFrame:
        """Number of trips up to each value (``upto``) and below it (``below``)."""
        upto = F.sum("n").over(Window.partitionBy(*PLACE).orderBy(value)) + before
        return rows.withColumn("upto", upto).withColumn("below", F.col("upto") - F.col("n"))

    # With an even number of trips there are two middle ones.
    first, second = F.ceil(F.col("trips") / 2), F.floor(F.col("trips") / 2) + 1
    bands = speeds.groupBy(*PLACE, "band").agg(F.count(F.lit(1)).alias("n")).withColumn("trips", F.sum("n").over(Window.partitionBy(*PLACE)))
    middle = counted(bands, "band", F.lit(0)).where((F.col("below") < second) & (F.col("upto") >= first))
    # Two middle trips may lie in two bands; the lower one says how many are below both.
    lowest = F.min("below").over(Window.partitionBy(*PLACE)).alias("before")
    middle = middle.select(*PLACE, "band", "trips", lowest)
    near = speeds.join(middle, [*PLACE, "band"]).groupBy(*PLACE, "trips", "before", "kmh").agg(F.count(F.lit(1)).alias("n"))
    holds = lambda rank: ((F.col("below") < rank) & (F.col("upto") >= rank)).cast("int")
    found = counted(near, "kmh", F.col("before")).withColumn("middles", holds(first) + holds(second))
    return found.groupBy(*PLACE, "trips").agg((F.sum(F.col("kmh") * F.col("middles")) / 2).alias("median_kmh"))


TRAFFIC_SPEED_MAP_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, rides AS (
  SELECT pickup_x, pickup_y, dropoff_x - pickup_x AS a, dropoff_y - pickup_y AS b, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
         greatest(abs(dropoff_x - pickup_x), abs(dropoff_y - pickup_y)) AS n,
         0.5e0 * sqrt((CAST(dropoff_longitude - pickup_longitude AS DOUBLE) / 0.005986e0) ** 2
                      + (CAST(dropoff_latitude - pickup_latitude AS DOUBLE) / 0.004491556e0) ** 2)
           / ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3.6e9) AS kmh
  FROM prepared WHERE dropoff_datetime > pickup_datetime
)
, steps AS (SELECT *, unnest(range(n + 1)) AS i FROM rides)
SELECT CAST(pickup_x + floor(i * a / greatest(n, 1) + 0.5) AS BIGINT) AS cell_x,
       CAST(pickup_y + floor(i * b / greatest(n, 1) + 0.5) AS BIGINT) AS cell_y, hour, count(*) AS trips, median(kmh) AS median_kmh
FROM steps GROUP BY ALL
"""
)
