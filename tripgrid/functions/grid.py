"""The square grid that trips are placed on.

Cells are numbered from 1 at the north-west corner; x grows to the east and y
to the south. Cell indices are computed in double precision, in this exact
operation order, so that points on cell edges land in the same cell as in
other engines that use the same formula:

    x = floor(abs(west - longitude) / lon_step) + 1
    y = floor((north - latitude) / lat_step) + 1

The bounding-box test, on the other hand, compares the exact decimal
coordinates with the decimal bounds, edges included.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A rectangular grid of ``size`` x ``size`` cells.

    ``north``/``west`` are the outer corner of cell (1, 1); steps are the cell
    size in degrees. Bounds are kept as decimal text so that the box test is
    exact.
    """

    north: str
    south: str
    west: str
    east: str
    lat_step: str
    lon_step: str
    size: int

    @property
    def max_cells(self) -> int:
        """Upper bound on distinct cells of points inside the box.

        A point exactly on the south or east edge lands one past ``size``, so
        the bound is (size + 1) squared.
        """
        return (self.size + 1) * (self.size + 1)


# New York grid of 300 x 300 cells of about 500 m: the corner is the centre of
# cell (1, 1) at 41.474937, -74.913585 moved out by half a cell.
NYC_GRID = Grid(
    north="41.477182778",
    south="40.129715978",
    west="-74.916578",
    east="-73.120778",
    lat_step="0.004491556",
    lon_step="0.005986",
    size=300,
)


def cell_x(lon: Column | str, grid: Grid = NYC_GRID) -> Column:
    """East-west cell index of a longitude (bigint), in double arithmetic.

    Points west of the grid mirror into it through the absolute value; points
    outside the box are not clamped. A null longitude gives null.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    return (
        F.floor(F.abs(F.lit(float(grid.west)) - lon.cast("double")) / F.lit(float(grid.lon_step)))
        + F.lit(1)
    ).cast("bigint")


def cell_y(lat: Column | str, grid: Grid = NYC_GRID) -> Column:
    """North-south cell index of a latitude (bigint), in double arithmetic."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    return (
        F.floor((F.lit(float(grid.north)) - lat.cast("double")) / F.lit(float(grid.lat_step)))
        + F.lit(1)
    ).cast("bigint")


def inside_box(lon: Column | str, lat: Column | str, grid: Grid = NYC_GRID) -> Column:
    """Point inside the grid's bounding box, edges included, compared exactly.

    Null coordinates give null, which a filter treats as false.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return (
        lon.between(F.lit(Decimal(grid.west)), F.lit(Decimal(grid.east)))
        & lat.between(F.lit(Decimal(grid.south)), F.lit(Decimal(grid.north)))
    )


def tile_corner(tile_x: Column, tile_y: Column, size: Column, grid: Grid = NYC_GRID) -> tuple[Column, Column]:
    """West and north edge of a tile of ``size`` x ``size`` cells; tiles are numbered from 0."""
    west = F.lit(float(grid.west)) + tile_x * size * F.lit(float(grid.lon_step))
    north = F.lit(float(grid.north)) - tile_y * size * F.lit(float(grid.lat_step))
    return west, north


def grid_cells(spark: SparkSession, grid: Grid = NYC_GRID) -> DataFrame:
    """Catalogue of all size x size cells with their north-west corner.

    Columns: cell_x, cell_y, north_latitude, west_longitude. Generated by
    ``spark.range`` so it is distributed like any other table.
    """
    n = grid.size
    ids = spark.range(n * n)
    x = (F.col("id") % n + 1).cast("bigint")
    y = (F.floor(F.col("id") / n) + 1).cast("bigint")
    return ids.select(
        x.alias("cell_x"),
        y.alias("cell_y"),
        (F.lit(Decimal(grid.north)) - (y - 1) * F.lit(Decimal(grid.lat_step))).cast("decimal(18,9)").alias(
            "north_latitude"
        ),
        (F.lit(Decimal(grid.west)) + (x - 1) * F.lit(Decimal(grid.lon_step))).cast("decimal(18,9)").alias(
            "west_longitude"
        ),
    )
