"""Summaries per cell and route with bounded error.

All are grouped aggregates with a partial phase per task (sketches
merge like counts), so a busy cell such as an airport costs one small sketch
per task before the shuffle, never a gathered list of its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.operators.ranking import ROUTE

# Relative standard deviation of the distinct-count sketch: about 99.7% of
# estimates fall within three deviations, i.e. 3%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000
# Stored taxi sketches have 2^12 registers: a standard deviation of 1.6%, in at most 4 KB.
TAXI_SKETCH_BITS = 12
# Days that each count of active taxis covers.
PERIODS = (1, 7, 28)


def approx_distinct_taxis_per_cell(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct medallions and exact trip count per pickup cell."""
    return trips.groupBy(F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y")).agg(
        F.approx_count_distinct("medallion", rsd).cast("double").alias("taxis"),
        F.count(F.lit(1)).alias("trips"),
    )


def approx_fare_quantiles_per_cell(
    trips: DataFrame, quantiles: tuple[float, float, float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup cell (actual fares of the cell)."""
    q = F.percentile_approx("fare_amount", list(quantiles), accuracy)
    agg = trips.where(F.col("fare_amount").isNotNull()).groupBy(
        F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y")
    ).agg(F.count("fare_amount").alias("fares"), q.alias("_q"))
    return agg.select(
        "cell_x",
        "cell_y",
        "fares",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def route_heavy_hitters(trips: DataFrame, share: float = 0.001) -> DataFrame:
    """Routes carrying at least ``share`` of all trips, with their trip counts.

    Counts are exact: a grouped count already pre-aggregates per task, and
    the number of routes is bounded by the square of the grid, not by trips.
    The total is one scalar aggregate, used as a literal threshold.
    """
    total = trips.count()
    counts = trips.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("trips"))
    return counts.where(F.col("trips") >= F.lit(share * total)).select(
        *ROUTE, F.col("trips").cast("double").alias("est_trips")
    )


def store_daily_taxis(trips: DataFrame, path: str) -> None:
    """Add one sketch of the taxis seen per pickup date and cell to the summaries at ``path``.

    Only adds files, one for each date in ``trips``. Late trips of a stored date, or
    the same trips again, add a further sketch that merges without counting a taxi twice.
    """
    by = trips.groupBy("pickup_date", F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y"))
    # A date has at most one row per grid cell, so one task can write it.
    daily = by.agg(F.hll_sketch_agg("medallion", TAXI_SKETCH_BITS).alias("taxis")).repartition("pickup_date")
    daily.write.mode("append").partitionBy("pickup_date").parquet(path)


def read_daily_taxis(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: cell_x, cell_y, taxis (a sketch) and pickup_date."""
    return spark.read.schema("cell_x long, cell_y long, taxis binary, pickup_date date").parquet(path)


def active_taxis_by_period(daily: DataFrame) -> DataFrame:
    """Estimated number of different taxis per cell in the 1, 7 and 28 days up to each day.

    ``daily`` holds stored summaries; trips are not read. One row for every day up
    to the last stored date and cell with a trip in the longest period. Columns:
    day, cell_x, cell_y, taxis_1, taxis_7, taxis_28.
    """
    last = daily.agg(F.max("pickup_date")).first()[0]
    once = daily.groupBy("cell_x", "cell_y", "pickup_date").agg(F.hll_union_agg("taxis").alias("taxis"))
    # Days without trips follow the last date with some; only that date carries its sketch.
    cell = Window.partitionBy("cell_x", "cell_y")
    following = F.date_sub(F.lead("pickup_date").over(cell.orderBy("pickup_date")), 1)
    until = F.least(F.date_add("pickup_date", max(PERIODS) - 1), following, F.lit(last).cast("date"))
    days = once.withColumn("until", until).select("*", F.explode(F.sequence("pickup_date", "until")).alias("day"))
    seen = days.withColumn("taxis", F.when(F.col("day") == F.col("pickup_date"), F.col("taxis")))
    up_to = lambda n: cell.orderBy(F.unix_date("day")).rangeBetween(1 - n, 0)
    counts = [F.hll_sketch_estimate(F.hll_union_agg("taxis").over(up_to(n))).cast("double").alias(f"taxis_{n}") for n in PERIODS]
    return seen.select("day", "cell_x", "cell_y", *counts)
