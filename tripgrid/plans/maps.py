"""Data for a map of the city that can be zoomed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import day_of_week
from tripgrid.functions.grid import NYC_GRID, Grid, grid_cells, tile_corner
from tripgrid.functions.scores import mean_of
from tripgrid.plans.common import stored_copy
from tripgrid.plans.ingest import PREPARED_FARE_TRIPS_SQL

LEVELS = 10
SUMS = ("pickups", "dropoffs", "fares", "fare_count", "tips", "tip_count")
TILE = ("tile_x", "tile_y", "weekday", "hour")
# First and last cells of a rectangle, and what is added up in it.
BOUNDS = ("west_x", "north_y", "east_x", "south_y")
TOTALS = ("pickups", "dropoffs", "fares", "tips")


def _cell_sums(trips: DataFrame) -> DataFrame:
    """Numbers and money sums of every cell, weekday and hour; each trip counts at both its ends."""

    def end(x: str, y: str, at: str, picked_up: bool) -> Column:
        money = [F.col(c) if picked_up else F.lit(None).cast("decimal(10,2)") for c in ("fare_amount", "tip_amount")]
        place = [(F.col(x) - 1).alias("tile_x"), (F.col(y) - 1).alias("tile_y"), day_of_week(at).alias("weekday"), F.hour(at).alias("hour")]
        return F.struct(*place, F.lit(int(picked_up)).alias("pickup"), money[0].alias("fare"), money[1].alias("tip"))

    ends = F.array(end("pickup_x", "pickup_y", "pickup_datetime", True), end("dropoff_x", "dropoff_y", "dropoff_datetime", False))
    return trips.select(F.explode(ends).alias("e")).select("e.*").groupBy(*TILE).agg(
        F.sum("pickup").alias("pickups"),
        F.sum(1 - F.col("pickup")).alias("dropoffs"),
        F.sum("fare").alias("fares"),
        F.count("fare").alias("fare_count"),
        F.sum("tip").alias("tips"),
        F.count("tip").alias("tip_count"),
    )


def summed_areas(trips: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Totals of all cells from the grid's north-west corner to each cell, that cell included.

    Columns: cell_x, cell_y, pickups, dropoffs, fares and tips, the last two of the
    trips picked up there. One row per cell of the grid, however many trips there are.
    """
    cell = [(F.col("tile_x") + 1).alias("cell_x"), (F.col("tile_y") + 1).alias("cell_y")]
    sums = _cell_sums(trips).groupBy(*cell).agg(*[F.sum(c).alias(c) for c in TOTALS])
    rows = grid_cells(trips.sparkSession, grid).select("cell_x", "cell_y").join(sums, ["cell_x", "cell_y"], "left").na.fill(0)
    for along, across in (("cell_x", "cell_y"), ("cell_y", "cell_x")):
        so_far = Window.partitionBy(across).orderBy(along).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({c: F.sum(c).over(so_far) for c in TOTALS})
    return rows


def rectangle_totals(areas: DataFrame, rectangles: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Trips and money in rectangles of cells, from four rows of ``summed_areas`` for each.

    ``rectangles`` has the first and last cells ``west_x``, ``north_y``, ``east_x`` and
    ``south_y``, all included; parts outside the grid hold nothing. One row per distinct
    rectangle: its bounds, pickups, dropoffs, fares and tips.
    """
    inside = lambda c: F.least(F.greatest(c, F.lit(0)), F.lit(grid.size)).cast("bigint")
    corner = lambda x, y, sign: F.struct(inside(x).alias("cell_x"), inside(y).alias("cell_y"), F.lit(sign).alias("sign"))
    west, north, east, south = F.col("west_x") - 1, F.col("north_y") - 1, F.col("east_x"), F.col("south_y")
    corners = F.array(corner(east, south, 1), corner(west, south, -1), corner(east, north, -1), corner(west, north, 1))
    asked = rectangles.select(*BOUNDS).distinct().select(*BOUNDS, F.explode(corners).alias("c")).select(*BOUNDS, "c.*")
    # Nothing lies before the first row and column, so corners there find no row.
    found = asked.join(areas, ["cell_x", "cell_y"], "left").groupBy(*BOUNDS)
    kinds = dict(zip(TOTALS, ("bigint", "bigint", "decimal(20,2)", "decimal(20,2)")))
    return found.agg(*[F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


def totals_around_cells(trips: DataFrame, reach: int = 5, grid: Grid = NYC_GRID) -> DataFrame:
    """Trips and money within ``reach`` cells of every cell with a pickup, as ``rectangle_totals``."""
    x, y = F.col("pickup_x"), F.col("pickup_y")
    around = trips.select("pickup_x", "pickup_y").distinct().select(
        (x - reach).alias("west_x"), (y - reach).alias("north_y"), (x + reach).alias("east_x"), (y + reach).alias("south_y")
    )
    return rectangle_totals(summed_areas(trips, grid), around, grid)



def trip_map_levels(trips: DataFrame, levels: int = LEVELS, grid: Grid = NYC_GRID) -> DataFrame:
    """Pickups, drop-offs and takings per tile, weekday and hour, at every zoom level.

    A tile of level L is a block of 2^L x 2^L cells. The trips are read once;
    each level adds up the sums and counts of the one below, so its cost depends
    on the number of tiles alone. ``revenue`` is mean fare plus mean tip of the
    trips picked up in the tile, null without values; ``west`` and ``north`` are
    the tile's corner.
    """
    level = stored_copy(_cell_sums(trips), "map-cells")
    found = [level.withColumn("level", F.lit(0))]
    for k in range(1, levels):
        up = [F.shiftright(c, 1).alias(c) for c in TILE[:2]]
        # Types stay as they are, so that sums do not widen from level to level.
        sums = [F.sum(c).cast(level.schema[c].dataType).alias(c) for c in SUMS]
        level = stored_copy(level.groupBy(*up, *TILE[2:]).agg(*sums), f"map-level-{k}")
        found.append(level.withColumn("level", F.lit(k)))
    revenue = mean_of(F.col("fares"), F.col("fare_count")) + mean_of(F.col("tips"), F.col("tip_count"))
    west, north = tile_corner(F.col("tile_x"), F.col("tile_y"), F.expr("shiftleft(1, level)"), grid)
    return reduce(DataFrame.unionByName, found).select(
        "level", *TILE, west.alias("west"), north.alias("north"), "pickups", "dropoffs", revenue.alias("revenue")
    )


TRIP_MAP_LEVELS_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, ends AS (
  SELECT pickup_x AS x, pickup_y AS y, pickup_datetime AS happened, 1 AS pickup, fare_amount AS fare, tip_amount AS tip FROM prepared
  UNION ALL
  SELECT dropoff_x, dropoff_y, dropoff_datetime, 0, NULL, NULL FROM prepared
)
, levels AS (SELECT CAST(l AS INTEGER) AS level, CAST(2 ** l AS BIGINT) AS size FROM range(10) AS t(l))
SELECT level, CAST(floor((x - 1) / size) AS BIGINT) AS tile_x, CAST(floor((y - 1) / size) AS BIGINT) AS tile_y,
       CAST(isodow(happened) - 1 AS INTEGER) AS weekday, CAST(hour(happened) AS INTEGER) AS hour,
       -74.916578e0 + floor((x - 1) / size) * size * 0.005986e0 AS west,
       41.477182778e0 - floor((y - 1) / size) * size * 0.004491556e0 AS north,
       CAST(sum(pickup) AS BIGINT) AS pickups, CAST(sum(1 - pickup) AS BIGINT) AS dropoffs,
       CAST(sum(fare) AS DOUBLE) / nullif(count(fare), 0) + CAST(sum(tip) AS DOUBLE) / nullif(count(tip), 0) AS revenue
FROM ends CROSS JOIN levels GROUP BY ALL
"""
)


# Every rectangle adds up its own cells.
AREA_TOTALS_BY_RECTANGLE_SQL = (
    PREPARED_FARE_TRIPS_SQL
    + """
, picks AS (
  SELECT pickup_x AS x, pickup_y AS y, count(*) AS n, sum(fare_amount) AS fares, sum(tip_amount) AS tips FROM prepared GROUP BY ALL
)
, drops AS (SELECT dropoff_x AS x, dropoff_y AS y, count(*) AS n FROM prepared GROUP BY ALL)
SELECT c.x - 5 AS west_x, c.y - 5 AS north_y, c.x + 5 AS east_x, c.y + 5 AS south_y, CAST(sum(p.n) AS BIGINT) AS pickups,
       (SELECT CAST(coalesce(sum(d.n), 0) AS BIGINT) FROM drops d WHERE abs(d.x - c.x) <= 5 AND abs(d.y - c.y) <= 5) AS dropoffs,
       coalesce(sum(p.fares), 0) AS fares, coalesce(sum(p.tips), 0) AS tips
FROM picks c JOIN picks p ON abs(p.x - c.x) <= 5 AND abs(p.y - c.y) <= 5
GROUP BY c.x, c.y
"""
)
