"""Rankings over prepared trips that are stored once, and several stored datasets read as one."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.operators.prepare import prepare_plain_trips
from tripgrid.plans import areas, routes
from tripgrid.plans.ingest import ingest_fare_trips, write_by_file
from tripgrid.sources.lines import parse_trip_lines
from tripgrid.sources.readers import read_prepared, read_prepared_many
from tripgrid.sources.schemas import PREPARED_FARE_SCHEMA
from tripgrid.sources.writers import list_folders

RANKING_COLUMNS = (
    "ranking string, rank int, cell_x bigint, cell_y bigint, dropoff_x bigint, dropoff_y bigint, "
    "frequency bigint, revenue double, free_taxis bigint, score double"
)


def stored_rankings(spark: SparkSession, path: str) -> DataFrame:
    """The four rankings with their default parameters, from one stored prepared table.

    Each reads only the pickup dates that can matter to it: the dates its
    window touches, or those of its weekday. ``profitable_areas`` may need any
    date, as a trip's drop-off can lie far from its pickup.
    """
    trips = read_prepared(spark, path)
    found = {
        "frequent_routes": routes.frequent_routes(trips),
        "seasonal_frequent_routes": routes.seasonal_frequent_routes(trips),
        "profitable_areas": areas.profitable_areas(trips),
        "seasonal_profitable_areas": areas.seasonal_profitable_areas(trips),
    }

    def shaped(name: str, ranked: DataFrame) -> DataFrame:
        named = ranked.withColumnsRenamed({"pickup_x": "cell_x", "pickup_y": "cell_y"}).withColumn("ranking", F.lit(name))
        columns = (c.split() for c in RANKING_COLUMNS.split(", "))
        return named.select(*[(F.col(c) if c in named.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns])

    return reduce(DataFrame.unionByName, (shaped(name, ranked) for name, ranked in found.items()))


def store_datasets(spark: SparkSession, fare_trips_path: str, lines: DataFrame, out: str, grid: Grid = NYC_GRID) -> dict[str, str]:
    """Store prepared fare trips, and the prepared lines of each source file, as datasets of their own.

    Returns the folder of each dataset by name: ``fare_trips`` or the source file.
    """
    ingest_fare_trips(spark, fare_trips_path, f"{out}/fare_trips", grid=grid)
    write_by_file(prepare_plain_trips(parse_trip_lines(lines), grid), f"{out}/lines")
    files = {unquote(name.split("=", 1)[1]): f"{out}/lines/{name}" for name in list_folders(spark, f"{out}/lines") if name.startswith("source_file=")}
    return {"fare_trips": f"{out}/fare_trips", **files}


def unified_trips(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """All trips of several prepared datasets, named by ``dataset``; fares are null where one has none.

    Datasets may use older column names. Nothing is merged or dropped.
    """
    return read_prepared_many(spark, datasets).select("dataset", *PREPARED_FARE_SCHEMA.fieldNames())
