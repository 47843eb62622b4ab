"""How long taxis wait for their next passenger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND, micros, to_micros
from tripgrid.plans.common import HALF_HOUR
from tripgrid.plans.ingest import PREPARED_FARE_TRIPS_SQL


def rides_with_wait(trips: DataFrame, limit: timedelta = HALF_HOUR) -> DataFrame:
    """Trips that end after they start, with the wait for the taxi's next pickup.

    The next pickup is the taxi's earliest at or after the drop-off, also one of
    a trip that is no ride. ``wait`` is in microseconds; it is null without a
    pickup before ``limit`` is over. Columns: cell_x, cell_y, dropoff_datetime, wait.

    Time is cut into spans as long as the limit. A pickup that ends a wait lies
    in the drop-off's span or in the next one, so each pickup also joins the span
    before its own, and a task holds one span of a taxi, never its whole history.
    """
    length = to_micros(limit)
    span = lambda t: F.floor(t / F.lit(length))
    pickup, dropoff = micros("pickup_datetime"), micros("dropoff_datetime")
    ride = F.struct(dropoff.alias("at"), F.lit(True).alias("ends"), span(dropoff).alias("span"))
    picks = [F.struct(pickup.alias("at"), F.lit(False).alias("ends"), (span(pickup) - k).alias("span")) for k in (0, 1)]
    events = F.when(F.col("dropoff_datetime") > F.col("pickup_datetime"), F.array(ride, *picks)).otherwise(F.array(*picks))
    rows = trips.select("medallion", "dropoff_x", "dropoff_y", "dropoff_datetime", F.explode(events).alias("e")).select("*", "e.*")
    # From the latest event backwards; at one instant, pickups come before drop-offs.
    later = Window.partitionBy("medallion", "span").orderBy(F.desc("at"), "ends").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wait = F.min(F.when(~F.col("ends"), F.col("at"))).over(later) - F.col("at")
    found = rows.withColumn("wait", wait).where("ends")
    return found.select(
        F.col("dropoff_x").alias("cell_x"), F.col("dropoff_y").alias("cell_y"), "dropoff_datetime", F.when(F.col("wait") < length, F.col("wait")).alias("wait")
    )


def wait_for_next_pickup(trips: DataFrame, limit: timedelta = HALF_HOUR) -> DataFrame:
    """Waits per drop-off cell and hour of day: where and when a taxi soon finds a passenger.

    Columns: cell_x, cell_y, hour, rides, found (rides with a next pickup before
    ``limit`` is over) and mean_wait_secs of those, null if there are none.
    """
    by = rides_with_wait(trips, limit).groupBy("cell_x", "cell_y", F.hour("dropoff_datetime").alias("hour"))
    return by.agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("wait").alias("found"),
        (F.sum("wait") / F.count("wait") / F.lit(MICROS_PER_SECOND)).alias("mean_wait_secs"),
    )


# Each ride looks through all later pickups of its taxi.
WAIT_FOR_NEXT_PICKUP_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, picks AS (SELECT DISTINCT medallion, pickup_datetime AS next FROM prepared)
, rides AS (
  SELECT row_number() OVER () AS ride, medallion, dropoff_x AS cell_x, dropoff_y AS cell_y, dropoff_datetime
  FROM prepared WHERE dropoff_datetime > pickup_datetime
)
, waits AS (
  SELECT r.ride, min(epoch_us(p.next) - epoch_us(r.dropoff_datetime)) AS wait
  FROM rides r JOIN picks p ON p.medallion = r.medallion AND p.next >= r.dropoff_datetime
  GROUP BY r.ride
)
SELECT cell_x, cell_y, CAST(hour(dropoff_datetime) AS INTEGER) AS hour, count(*) AS rides,
       count(*) FILTER (WHERE wait < 1800000000) AS found,
       avg(wait / 1e6) FILTER (WHERE wait < 1800000000) AS mean_wait_secs
FROM rides LEFT JOIN waits USING (ride) GROUP BY ALL
"""
)
