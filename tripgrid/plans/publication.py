"""Trips as open data that exposes no single taxi or driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import day_of_week
from tripgrid.functions.scores import mean_of
from tripgrid.plans.common import stored_copy
from tripgrid.plans.ingest import PREPARED_FARE_TRIPS_SQL
from tripgrid.plans.maps import LEVELS

TILES = ("pickup_tile_x", "pickup_tile_y", "dropoff_tile_x", "dropoff_tile_y")
GROUP = ("weekday", "hour", *TILES)


def publish_anonymous_trips(trips: DataFrame, out: str, k: int = 5, levels: int = LEVELS) -> DataFrame:
    """Trip numbers and mean fares per pickup weekday, hour and tiles, as finely as ``k`` allows.

    A group is published at the first level at which it has ``k`` different taxis and
    ``k`` different drivers; the trips of smaller groups go on to the next level, where
    tiles are twice as wide. Spelling in another case or with blanks around it is no
    other taxi. What is left at the end is withheld; ``out/withheld`` holds the number
    of these trips. Columns: level, weekday, hour, the tiles, trips and mean_fare.
    """
    name = lambda c: F.lower(F.trim(c))
    tiles = [(F.col(c) - 1).alias(t) for c, t in zip(("pickup_x", "pickup_y", "dropoff_x", "dropoff_y"), TILES)]
    rows = trips.select(
        day_of_week("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour"), *tiles,
        name("medallion").alias("taxi"), name("hack_license").alias("driver"), "fare_amount",
    )
    # Trips of one taxi, driver and group stay together at every level.
    rest = rows.groupBy(*GROUP, "taxi", "driver").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").cast("decimal(20,2)").alias("fares"), F.count("fare_amount").alias("fare_count")
    )
    rest, found = stored_copy(rest, "unpublished-trips"), []
    for level in range(levels):
        if level:
            rest = rest.withColumns({t: F.shiftright(t, 1) for t in TILES})
        groups = rest.groupBy(*GROUP).agg(
            F.count_distinct("taxi").alias("taxis"), F.count_distinct("driver").alias("drivers"),
            F.sum("trips").alias("trips"), mean_of(F.sum("fares"), F.sum("fare_count")).alias("mean_fare"),
        )
        large = groups.where((F.col("taxis") >= k) & (F.col("drivers") >= k))
        large = stored_copy(large.select(F.lit(level).alias("level"), *GROUP, "trips", "mean_fare"), "published-groups")
        found.append(large)
        rest = stored_copy(rest.join(large, [*GROUP], "left_anti"), "unpublished-trips")
    rest.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")).write.parquet(f"{out}/withheld")
    return reduce(DataFrame.unionByName, found)


# One pair of steps a level: the groups large enough, and the trips outside them.
PUBLISH_ANONYMOUS_TRIPS_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, rest_0 AS MATERIALIZED (
  SELECT CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
         pickup_x - 1 AS px, pickup_y - 1 AS py, dropoff_x - 1 AS dx, dropoff_y - 1 AS dy,
         lower(trim(medallion)) AS taxi, lower(trim(hack_license)) AS driver, fare_amount
  FROM prepared
)
"""
    + "".join(
        f"""
, level_{k} AS MATERIALIZED (
  SELECT {k} AS level, weekday, hour, px // {2**k} AS tpx, py // {2**k} AS tpy, dx // {2**k} AS tdx, dy // {2**k} AS tdy,
         count(*) AS trips, avg(fare_amount) AS mean_fare
  FROM rest_{k} GROUP BY ALL HAVING count(DISTINCT taxi) >= 5 AND count(DISTINCT driver) >= 5
)
, rest_{k + 1} AS MATERIALIZED (
  SELECT r.* FROM rest_{k} r ANTI JOIN level_{k} l
    ON l.weekday = r.weekday AND l.hour = r.hour AND tpx = px // {2**k} AND tpy = py // {2**k} AND tdx = dx // {2**k} AND tdy = dy // {2**k}
)
"""
        for k in range(LEVELS)
    )
    + " UNION ALL ".join(f"SELECT * FROM level_{k}" for k in range(LEVELS))
)
