"""Quote a ride's fare before it starts, learned from past trips.

A regression tree over the pickup hour, both points and their distance cuts the
trips into groups of similar fares, such as short rides or rides from an
airport. A quote is the median fare of the ride's group, which wrong meters and
single odd fares hardly move. Tree and medians are stored and serve later quotes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.clock import day_of_week
from tripgrid.functions.grid import NYC_GRID, Grid
from tripgrid.plans.common import as_instant

DEFAULT_CUT = "2013-03-01 00:00:00"
POINTS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
FEATURES = ("east", "south", "distance", "hour", "weekday", *(f"at_{p}" for p in POINTS))
DEPTH, LEAST_TRIPS, ACCURACY = 9, 10, 1_000
KEPT = ("medallion", "pickup_datetime", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "fare_amount")


def _with_features(trips: DataFrame, grid: Grid) -> DataFrame:
    """What is known when a ride starts: its pickup time and both points; lengths are in cells."""
    east = (F.col("dropoff_longitude") - F.col("pickup_longitude")).cast("double") / float(grid.lon_step)
    south = (F.col("pickup_latitude") - F.col("dropoff_latitude")).cast("double") / float(grid.lat_step)
    points = {f"at_{p}": F.col(p).cast("double") for p in POINTS}
    when = {"hour": F.hour("pickup_datetime"), "weekday": day_of_week("pickup_datetime")}
    return trips.withColumns({"east": F.abs(east), "south": F.abs(south), "distance": F.hypot(east, south), **when, **points})


def learn_fares(trips: DataFrame, path: str, cut: str | datetime = DEFAULT_CUT, grid: Grid = NYC_GRID) -> None:
    """Store at ``path`` what prepared trips that started and ended before ``cut`` say about fares."""
    before = (F.col("pickup_datetime") < as_instant(cut)) & (F.col("dropoff_datetime") < as_instant(cut))
    past = _with_features(trips.where(before & F.col("fare_amount").isNotNull()), grid)
    past = past.withColumn("fare", F.col("fare_amount").cast("double")).select("fare", *FEATURES)
    median = F.percentile_approx("fare", 0.5, ACCURACY).alias("fare")
    medians = past.agg(median).select(F.lit(None).cast("double").alias("leaf"), "fare")
    if not past.isEmpty():
        tree = DecisionTreeRegressor(labelCol="fare", leafCol="leaf", maxDepth=DEPTH, maxBins=64, minInstancesPerNode=LEAST_TRIPS, seed=1)
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), tree]).fit(past)
        model.write().save(f"{path}/tree")
        medians = medians.unionByName(model.transform(past).groupBy("leaf").agg(median))
    # One row for each leaf of the tree, and one for all trips.
    medians.coalesce(1).write.parquet(f"{path}/medians")


def quote_fares(trips: DataFrame, path: str, grid: Grid = NYC_GRID) -> DataFrame:
    """``trips`` with ``estimated_fare`` and ``median_fare`` (that of all learning trips) from the stored model.

    Both are 0 if no trip was there to learn from.
    """
    spark = trips.sparkSession
    medians = spark.read.schema("leaf double, fare double").parquet(f"{path}/medians")
    overall = F.broadcast(medians.where("leaf IS NULL").select(F.coalesce("fare", F.lit(0.0)).alias("median_fare")))
    rides = trips.crossJoin(overall)
    if medians.where("leaf IS NOT NULL").isEmpty():
        return rides.withColumn("estimated_fare", F.col("median_fare"))
    placed = PipelineModel.load(f"{path}/tree").transform(_with_features(rides, grid))
    leaves = F.broadcast(medians.where("leaf IS NOT NULL").withColumnRenamed("fare", "leaf_fare"))
    return placed.join(leaves, "leaf", "left").select(*rides.columns, F.coalesce("leaf_fare", "median_fare").alias("estimated_fare"))


def quote_errors(quotes: DataFrame) -> DataFrame:
    """Mean absolute error of the quotes beside that of always guessing the median: ``trips``, ``error``, ``median_error``."""
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("fare_amount").cast("double")))
    return quotes.where("fare_amount IS NOT NULL").agg(F.count(F.lit(1)).alias("trips"), off("estimated_fare").alias("error"), off("median_fare").alias("median_error"))


def estimate_trip_fare(spark: SparkSession, trips: DataFrame, out: str, cut: str | datetime = DEFAULT_CUT, grid: Grid = NYC_GRID) -> DataFrame:
    """Learn from the trips before ``cut`` and quote each trip picked up from then on.

    The model is stored at ``out/model`` and the error report at ``out/errors``.
    """
    learn_fares(trips, f"{out}/model", cut, grid)
    quotes = quote_fares(trips.where(F.col("pickup_datetime") >= as_instant(cut)), f"{out}/model", grid)
    quote_errors(quotes).coalesce(1).write.parquet(f"{out}/errors")
    return quotes.select(*KEPT, "estimated_fare")
