"""Route counting: a route is the directed pair of pickup and drop-off cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.operators.ranking import ROUTE

ROUTE_COLUMNS = ROUTE + ("frequency",)


def route_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per route (``frequency``, bigint), per group of ``by``.

    A plain grouped count: Spark pre-aggregates in every task before the
    shuffle, so a busy route costs one row per task, not one per trip.
    """
    return trips.groupBy(*by, *ROUTE).agg(F.count(F.lit(1)).alias("frequency"))


def weighted_route_counts(trips: DataFrame, weight: Column, by: Sequence[str] = ()) -> DataFrame:
    """Sum of an integer weight per route (``frequency``, bigint)."""
    return trips.groupBy(*by, *ROUTE).agg(F.sum(weight).cast("bigint").alias("frequency"))
